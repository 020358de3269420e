"""Stream health: what each interval of a transaction stream held, and messages dated far ahead.

The watermark of a stream follows the greatest event time it has seen. One message
dated next year therefore closes all windows of all accounts, and everything
that follows is dropped as late. Such messages are told by their event time lying
further ahead of their arrival than clocks can differ. They are held back from the
rollup and kept in a table of their own, to be corrected and sent again.

Each micro-batch writes how many messages of which kind it held, by interval of
arrival and by the window they belong to. These few rows are all that the report
needs. They add up, so it doesn't matter how the stream was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revwatch.operators.landing import decoded_nothing
from revwatch.operators.lateness import LATENESS_SECONDS, batch_watermarks, window_of
from revwatch.sources.tables import interval_index
from revwatch.sources.versions import write_version

#: How far an event time may lie ahead of the arrival.
AHEAD_SECONDS = 60
INTERVAL_SECONDS = 30


def dated_ahead(time_col: str = "event_time", arrival_col: str = "timestamp", seconds: int = AHEAD_SECONDS) -> Column:
    """Whether a message's event time lies too far ahead of its arrival; never NULL."""
    ahead = F.unix_micros(time_col) - F.unix_micros(arrival_col)
    return F.coalesce(ahead > seconds * 1_000_000, F.lit(False))


def message_counts(transactions: DataFrame, seconds: int = INTERVAL_SECONDS, ahead_seconds: int = AHEAD_SECONDS) -> DataFrame:
    """Decoded messages counted by ``interval`` of arrival and by the end of their window.

    ``latest`` is the greatest event time among those not held back.
    """
    held_back, untimed = dated_ahead(seconds=ahead_seconds), F.col("event_time").isNull()
    in_time = F.when(~held_back, F.col("event_time"))
    return transactions.groupBy(interval_index("timestamp", seconds).alias("interval"), window_of(in_time)["end"].alias("window_end")).agg(
        F.count("*").alias("messages"), F.count_if(decoded_nothing()).alias("undecodable"),
        F.count_if(untimed & ~decoded_nothing()).alias("untimed"), F.count_if(held_back).alias("held_back"), F.max(in_time).alias("latest"))


def health_report(counts: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """One row for each ``interval``: its counts, ``watermark``, ``late_cutoff``, and the messages that come too ``late``."""
    marks = batch_watermarks(counts, "interval", "latest", lateness_seconds).select("interval", "watermark", "late_cutoff")
    late = F.col("window_end") <= F.col("late_cutoff")
    return counts.join(marks, "interval").groupBy("interval", "watermark", "late_cutoff").agg(
        *[F.sum(c).alias(c) for c in ("messages", "undecodable", "untimed", "held_back")],
        F.coalesce(F.sum(F.when(late, F.col("messages"))), F.lit(0)).alias("late"))


def start_health(transactions: DataFrame, root: str, checkpoint: str, seconds: int = INTERVAL_SECONDS,
                 ahead_seconds: int = AHEAD_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Count the messages of a decoded stream and set aside those dated ahead.

    The stream needs its broker ``timestamp``. Tables are read with
    :func:`read_health` and :func:`read_held_back`.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        # Counts are few, so adaptive execution adds up many shuffle partitions in one table of one task. Merging
        # them afterwards, with coalesce, would make that task set up a table for each.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        batch = batch.persist()  # decoded once for both tables
        try:
            write_version(batch.where(dated_ahead(seconds=ahead_seconds)), f"{root}/held_back", batch_id)
            write_version(message_counts(batch, seconds, ahead_seconds), f"{root}/counts", batch_id)
        finally:
            batch.unpersist()

    return (
        transactions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
    )


def read_health(spark: SparkSession, root: str) -> DataFrame:
    """The health report of all micro-batches so far."""
    return health_report(spark.read.parquet(f"{root}/counts").drop("batch"))


def read_held_back(spark: SparkSession, root: str) -> DataFrame:
    """All messages held back so far."""
    return spark.read.parquet(f"{root}/held_back").drop("batch")
