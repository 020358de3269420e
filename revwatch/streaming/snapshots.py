"""Revenue windows and alerts published together, micro-batch by micro-batch.

Two streaming queries commit one after the other, so a reader may find alerts of
transactions whose revenue is not there yet. Here one query works out both. Each
micro-batch writes its rows to a folder of its own in every table, and last of all
an empty file that publishes it. Readers only look at published micro-batches, so
they see both results or neither, also after a crash. A micro-batch that is run
again overwrites its folders; if it was published already, it is left alone.

Open windows need no state that is rewritten. Each micro-batch writes the sums it
adds to its windows, and a window's sums are added up once, when it closes. Windows
close, and late messages are dropped, as in the watermarked streaming rollup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revwatch.functions.rules import aggregation_id
from revwatch.operators.lateness import LATENESS_SECONDS, batch_watermarks, tag_late
from revwatch.operators.rollup import ROLLUP_KEYS
from revwatch.sources.versions import mark_version, write_version, written_versions
from revwatch.streaming.batch_scorer import AccountTotals, flagged_rows

WINDOWS, ALERTS = "windows", "alerts"


class Snapshots:
    """Tables under one folder whose micro-batches become visible together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def published(self) -> int:
        """The last published micro-batch, or -1."""
        return max(written_versions(self.spark, f"{self.root}/published", "done"), default=-1)

    def write(self, table: str, rows: DataFrame, batch_id: int) -> None:
        write_version(rows, f"{self.root}/{table}", batch_id)

    def publish(self, batch_id: int) -> None:
        mark_version(self.spark, f"{self.root}/published", batch_id, "done")

    def read(self, table: str, upto: int | None = None) -> DataFrame | None:
        """A table as of a micro-batch, by default the last published one; None before the first."""
        last = self.published() if upto is None else min(upto, self.published())
        if last < 0:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("batch") <= last).drop("batch")


def _closing(groups: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the interval that each window closes in: the first whose ``mark`` reaches the window's end."""
    ends = groups.select(F.col("window.end").alias("end")).distinct()
    marked = ends.select("end", F.lit(None).cast("long").alias("interval")).unionByName(marks.select(F.col("mark").alias("end"), "interval"))
    # Marks never fall, so the first one to reach an end is the least interval among those at or behind it.
    later = Window.orderBy("end").rangeBetween(0, Window.unboundedFollowing)
    at = marked.withColumn("closed", F.min("interval").over(later)).where("interval IS NULL AND closed IS NOT NULL").select(
        "end", F.col("closed").alias("interval"))
    return groups.join(at, groups["window.end"] == at["end"]).drop("end")


def publish_batches(root: str, order_by: Sequence[str], blocks: Callable[[DataFrame], Sequence[Column]], output: Sequence[str],
                    interval: str | None = None, lateness_seconds: int = LATENESS_SECONDS):
    """The ``foreachBatch`` function: work out, write and publish one micro-batch of decoded transactions.

    Lateness is judged by micro-batch. A replay that takes many of them at once
    names the column that tells them apart as ``interval``; no interval may be
    cut. Both tables have this number as ``interval``.
    """
    totals = AccountTotals(f"{root}/accounts")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tables = Snapshots(spark, root)
        if batch_id <= tables.published():
            return
        batch = batch.withColumn("interval", F.col(interval) if interval else F.lit(batch_id).cast("long")).persist()
        try:
            flagged = flagged_rows(batch, batch_id, totals, order_by, blocks(batch))
            tables.write(ALERTS, flagged.select("interval", *output), batch_id)
            totals.add(batch, batch_id)
            # The few rows are moved once more to one file. Coalesce would make its task set up a table for each shuffle partition.
            latest = batch.groupBy("interval").agg(F.max("event_time").alias("latest"))
            tables.write("intervals", latest.repartition(1), batch_id)
            _write_windows(tables, batch, batch_id, lateness_seconds)
            tables.publish(batch_id)
        finally:
            batch.unpersist()

    return process


def _write_windows(tables: Snapshots, batch: DataFrame, batch_id: int, lateness_seconds: int) -> None:
    """Write the sums that a micro-batch adds to its windows, then all windows that it closes."""
    spark, root = tables.spark, tables.root
    upto = F.col("batch") <= batch_id
    seen = spark.read.parquet(f"{root}/intervals").where(upto)
    cutoffs = batch_watermarks(seen, "interval", "latest", lateness_seconds)
    kept = tag_late(batch, cutoffs, "interval").where(F.col("window").isNotNull() & ~F.col("dropped_late"))
    sums = kept.groupBy("window", *ROLLUP_KEYS).agg(F.sum("amount").alias("total_amount"), F.count("transaction_id").alias("txn_count"))
    tables.write("window_sums", sums.withColumn("window_end", F.col("window.end")), batch_id)

    # A window closes in the first interval that starts with a watermark at or past its end.
    marks = batch_watermarks(seen, "interval", "latest", lateness_seconds, cutoff_lag=1).select("interval", F.col("late_cutoff").alias("mark"))
    marks = marks.join(seen.select("interval", "batch").distinct(), "interval").where("mark IS NOT NULL")
    mark = F.unix_micros("mark")
    before, now = marks.agg(F.max(F.when(F.col("batch") < batch_id, mark)), F.max(mark)).first()
    closed = F.col("window_end") <= F.timestamp_micros(F.lit(now).cast("long"))
    if before is not None:
        closed &= F.col("window_end") > F.timestamp_micros(F.lit(before))
    closing = spark.read.parquet(f"{root}/window_sums").where(upto & closed).groupBy("window", *ROLLUP_KEYS).agg(
        F.sum("total_amount").alias("total_amount"), F.sum("txn_count").alias("txn_count"))
    tables.write(WINDOWS, _closing(closing, marks.where(F.col("batch") == batch_id)).select(
        "interval", "window", *ROLLUP_KEYS, "total_amount", "txn_count",
        aggregation_id(*[F.col(k) for k in ROLLUP_KEYS], F.col("window.start")).alias("aggregation_id"),
        F.current_timestamp().alias("batch_timestamp")), batch_id)


def start_snapshots(transactions: DataFrame, root: str, checkpoint: str, order_by: Sequence[str],
                    blocks: Callable[[DataFrame], Sequence[Column]], output: Sequence[str], interval: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish the windows and alerts of a decoded stream; read them with :class:`Snapshots`."""
    return (
        transactions.writeStream.foreachBatch(publish_batches(root, order_by, blocks, output, interval))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start()
    )


def read_progress(tables: Snapshots) -> DataFrame:
    """For each published ``interval``: the ``alerts`` and closed ``windows`` that a reader sees as of it."""
    counts = [tables.read(name).groupBy("interval").agg(F.count("*").alias(name)) for name in (ALERTS, WINDOWS)]
    rows = tables.read("intervals").select("interval").distinct()
    for part in counts:
        rows = rows.join(part, "interval", "left")
    upto = Window.orderBy("interval")
    return rows.select("interval", *[F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(name) for name in (ALERTS, WINDOWS)])
