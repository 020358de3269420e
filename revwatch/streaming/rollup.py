"""The streaming revenue rollup.

The same windowed aggregate as the batch rollup, behind a watermark on event
time. In append mode a window is written once, when the watermark passes its
end; rows for a window that has already closed are dropped. In update mode each
micro-batch emits the current totals of every group it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.operators.rollup import LATENESS, ROLLUP_KEYS, WINDOW_SIZE, windowed_rollup


def watermarked_rollup(
    transactions: DataFrame,
    keys: Sequence[str] = ROLLUP_KEYS,
    size: str = WINDOW_SIZE,
    lateness: str = LATENESS,
    time_col: str = "event_time",
) -> DataFrame:
    """Windowed rollup of a transaction stream with a ``lateness`` watermark."""
    return windowed_rollup(transactions.withWatermark(time_col, lateness), keys, size, time_col)


def windows_in_checkpoint(spark: SparkSession, checkpoint: str, keys: Sequence[str] = ROLLUP_KEYS) -> DataFrame:
    """The windows that a stopped rollup has begun and not written, with their totals so far.

    They are read from the state that Spark keeps in the query's checkpoint, which
    stays as it is, so the query can still be resumed. If a window is to be saved
    before its checkpoint is given up, append these rows to the rollup table.
    """
    held = spark.read.format("statestore").load(checkpoint)
    return held.select("key.window", *[f"key.{k}" for k in keys], F.col("value.sum").alias("total_amount"),
                       F.col("value.count").alias("txn_count"))
