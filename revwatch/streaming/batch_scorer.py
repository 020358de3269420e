"""Skew-safe streaming scorer: each micro-batch scored as a batch job.

The stateful scorer (:mod:`revwatch.streaming.scorer`) hands each account's
rows of a micro-batch to one Python call. When one account carries a large
share of every micro-batch, this variant keeps that work split: every
micro-batch is scored with the two-level running history of
:mod:`revwatch.operators.history` (shuffled by account and block), seeded with
each account's count and sum from before the micro-batch.

Per micro-batch ``n`` it writes ``alerts/batch=n`` and the counts and sums that the
micro-batch adds, with overwrite. A micro-batch that is re-run after a failure reads
what came before it and overwrites its own outputs, so alerts are written exactly
once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revwatch.functions.rules import FACTOR, MIN_HISTORY, usable_amount
from revwatch.operators.scoring import alerts, score
from revwatch.sources.versions import delete_version, version_path, write_version, written_versions

#: Micro-batches after which their changes are added up to one table of all accounts.
FOLD_EVERY = 16


class AccountTotals:
    """Usable count and sum of every account before each micro-batch.

    A micro-batch writes one row for each account it touches (``changes``). Every
    ``fold_every`` micro-batches these are added up for all accounts
    (``totals``), so few tables have to be read. Tables that no re-run can need
    any more are deleted by the run that wrote them; those of earlier runs stay.
    """

    def __init__(self, root: str, key: str = "account_id", amount_col: str = "amount", fold_every: int = FOLD_EVERY):
        self.changes, self.totals = f"{root}/changes", f"{root}/totals"
        self.key, self.amount_col, self.fold_every = key, amount_col, fold_every
        self._written: set[tuple[str, int]] = set()

    def start_from(self, saved: DataFrame) -> None:
        """Begin with saved counts and sums: the key, ``base_count`` and ``base_sum``."""
        if not written_versions(saved.sparkSession, self.totals):
            write_version(saved.select(self.key, F.col("base_count").cast("long"), F.col("base_sum").cast("double")), self.totals, -1)

    def before(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """The key, ``base_count`` and ``base_sum``, or None before any history. ``rows`` tells the key's type."""
        spark = rows.sparkSession
        folded = max((n for n in written_versions(spark, self.totals) if n < batch_id), default=None)
        since = -1 if folded is None else folded
        paths = [] if folded is None else [version_path(self.totals, folded)]
        paths += [version_path(self.changes, n) for n in written_versions(spark, self.changes) if since < n < batch_id]
        if not paths:
            return None
        schema = T.StructType([T.StructField(self.key, rows.schema[self.key].dataType),
                               T.StructField("base_count", T.LongType()), T.StructField("base_sum", T.DoubleType())])
        return self._added_up(spark.read.schema(schema).parquet(*paths))

    def _added_up(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(self.key).agg(F.sum("base_count").alias("base_count"), F.sum("base_sum").alias("base_sum"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write what a micro-batch adds."""
        amount = F.col(self.amount_col)
        fresh = rows.where(usable_amount(amount)).groupBy(self.key).agg(
            F.count("*").alias("base_count"), F.sum(amount).alias("base_sum"))
        self._write(fresh, self.changes, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self._write(self.before(rows, batch_id + 1), self.totals, batch_id)
            self._delete_replaced(rows.sparkSession, batch_id)

    def _write(self, rows: DataFrame, root: str, batch_id: int) -> None:
        write_version(rows, root, batch_id)
        self._written.add((root, batch_id))

    def _delete_replaced(self, spark: SparkSession, batch_id: int) -> None:
        """Delete what the totals before this micro-batch's replaced: a re-run starts from them."""
        folded = max((n for n in written_versions(spark, self.totals) if n < batch_id), default=-1)
        for root, n in sorted(self._written):
            if n < folded or (n == folded and root == self.changes):
                delete_version(spark, version_path(root, n))
                self._written.discard((root, n))


def flagged_rows(batch: DataFrame, batch_id: int, totals: AccountTotals, order_by: Sequence[str], blocks: Sequence[Column],
                 min_history: int = MIN_HISTORY, factor: float = FACTOR) -> DataFrame:
    """The alerts of one micro-batch."""
    scored = score(batch, order_by, blocks, totals.key, totals.amount_col, totals.before(batch, batch_id), min_history, factor)
    return alerts(scored).withColumn("detected_at", F.current_timestamp())


def score_batches(
    root: str,
    order_by: Sequence[str],
    blocks: Callable[[DataFrame], Sequence[Column]],
    output: Sequence[str],
    key: str = "account_id",
    amount_col: str = "amount",
    min_history: int = MIN_HISTORY,
    factor: float = FACTOR,
):
    """The ``foreachBatch`` function: score one micro-batch, write its alerts and what it adds to accounts.

    ``blocks`` gives, for a micro-batch, the cuts of its order that split hot accounts.
    """
    totals = AccountTotals(f"{root}/state", key, amount_col)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The query's own session. Blocks bound the partitions already, and adaptive
        # execution would run each stage of these many small plans as a job of its own.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
        batch = batch.persist()
        try:
            flagged = flagged_rows(batch, batch_id, totals, order_by, blocks(batch), min_history, factor)
            write_version(flagged.select(*output), f"{root}/alerts", batch_id)
            totals.add(batch, batch_id)
        finally:
            batch.unpersist()

    return process


def start_batch_scorer(
    transactions: DataFrame,
    root: str,
    checkpoint: str,
    order_by: Sequence[str],
    blocks: Callable[[DataFrame], Sequence[Column]],
    output: Sequence[str],
    trigger: dict | None = None,
    saved: DataFrame | None = None,
    **rule,
) -> StreamingQuery:
    """Start the skew-safe scorer on a transaction stream; alerts land in ``root/alerts``.

    ``saved`` gives accounts a history to start with (see :meth:`AccountTotals.start_from`).
    A query that is resumed has its own and does not look at it.
    """
    if saved is not None:
        AccountTotals(f"{root}/state", rule.get("key", "account_id")).start_from(saved)
    fn = score_batches(root, order_by, blocks, output, **rule)
    return (
        transactions.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def read_batch_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written so far (one folder per micro-batch)."""
    return spark.read.parquet(f"{root}/alerts").drop("batch")
