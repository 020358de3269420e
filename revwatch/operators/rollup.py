"""Windowed revenue rollups.

One definition serves backfills and streams: a tumbling event-time window
(epoch-aligned, ``[start, end)``) per group key, with net revenue and a count of
transaction ids. Rows with a NULL event time fall in no window. NULL keys form
their own group. ``sum`` skips NULL amounts, gives NaN when any amount is NaN
and NULL when none is present; ``count`` counts non-NULL ids, repeats included.

The aggregate is partial-then-final: each task pre-aggregates before the
shuffle, so even a hot account moves one row per window per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwatch.functions.rules import aggregation_id

ROLLUP_KEYS = ("account_id", "source_system")
WINDOW_SIZE = "2 minutes"
LATENESS = "3 minutes"


def windowed_rollup(
    transactions: DataFrame,
    keys: Sequence[str] = ROLLUP_KEYS,
    size: str = WINDOW_SIZE,
    time_col: str = "event_time",
    amount_col: str = "amount",
    id_col: str = "transaction_id",
    with_id: bool = True,
    with_stamp: bool = True,
) -> DataFrame:
    """Sum and count per (window, *keys).

    Output: ``window struct<start,end>``, the keys, ``total_amount``,
    ``txn_count``, then ``aggregation_id`` (when ``with_id`` and the keys are an
    account and a source) and ``batch_timestamp`` (time of the run or
    micro-batch, when ``with_stamp``). Works on a watermarked stream as is.
    """
    keys = list(keys)
    out = transactions.groupBy(F.window(F.col(time_col), size).alias("window"), *keys).agg(
        F.sum(amount_col).alias("total_amount"),
        F.count(id_col).alias("txn_count"),
    )
    if with_id:
        out = out.withColumn(
            "aggregation_id",
            aggregation_id(F.col(keys[0]), F.col(keys[1]), F.col("window.start")),
        )
    if with_stamp:
        out = out.withColumn("batch_timestamp", F.current_timestamp())
    return out


def flagged_rollup(scored: DataFrame, keys: Sequence[str] = ROLLUP_KEYS, size: str = WINDOW_SIZE) -> DataFrame:
    """Window groups that hold flagged rows, with the flagged part of each total beside the whole.

    ``scored`` has the flag ``is_anomaly`` as text. ``flagged_count`` counts
    rows, also those without a transaction id, which ``txn_count`` leaves out.
    """
    flagged = F.col("is_anomaly") == "true"
    return scored.groupBy(F.window("event_time", size).alias("window"), *keys).agg(
        F.sum("amount").alias("total_amount"),
        F.count("transaction_id").alias("txn_count"),
        F.sum(F.when(flagged, F.col("amount"))).alias("flagged_amount"),
        F.count_if(flagged).alias("flagged_count"),
    ).where("flagged_count > 0")


def flat_window(rollup: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by its ``window_start`` column."""
    cols = [F.col("window.start").alias("window_start") if c == "window" else F.col(c)
            for c in rollup.columns]
    return rollup.select(*cols)
