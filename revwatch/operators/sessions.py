"""Sessions of activity: an account's transactions without a longer break between them.

In batch, transactions are first summed up by spans as long as the break. All of an
account's transactions in one span belong to one session, so the sums lose nothing, and
a hot account leaves one row for each span instead of all its transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def _totals() -> list[Column]:
    return [F.sum("amount").alias("total_amount"), F.count("transaction_id").alias("txn_count"), F.collect_set("source_system").alias("sources")]


def activity_sessions(transactions: DataFrame, key: str = "account_id", gap_seconds: int = GAP_SECONDS,
                      time_col: str = "event_time") -> DataFrame:
    """One row for each session: the key, its start and end, net amount, transactions and number of source systems."""
    gap, time = gap_seconds * 1_000_000, F.unix_micros(time_col)
    spans = transactions.where(F.col(time_col).isNotNull()).groupBy(key, F.floor(time / gap).alias("span")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"), *_totals())
    along = Window.partitionBy(key).orderBy("span")
    fresh = F.unix_micros("first") - F.unix_micros(F.lag("last").over(along)) > gap
    numbered = spans.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int")).withColumn("session", F.sum("fresh").over(along))
    return numbered.groupBy(key, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("total_amount").alias("total_amount"),
        F.sum("txn_count").alias("txn_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sources")))).cast("long").alias("source_systems")).drop("session")


def streamed_sessions(transactions: DataFrame, lateness: str, key: str = "account_id", gap_seconds: int = GAP_SECONDS,
                      time_col: str = "event_time") -> DataFrame:
    """The same sessions of a stream; a session ends for good when the watermark passes its last transaction by the break.

    Set ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition`` where
    accounts are hot: tasks then merge sessions before they are shuffled.
    """
    # The end of Spark's window is exclusive, and a break of exactly the gap ends no session.
    window = F.session_window(time_col, f"{gap_seconds * 1_000_000 + 1} microseconds")
    sessions = transactions.withWatermark(time_col, lateness).groupBy(window.alias("session"), key).agg(*_totals())
    end = F.timestamp_micros(F.unix_micros("session.end") - (gap_seconds * 1_000_000 + 1))
    return sessions.select(key, F.col("session.start").alias("session_start"), end.alias("session_end"), "total_amount", "txn_count",
                           F.size("sources").cast("long").alias("source_systems"))
