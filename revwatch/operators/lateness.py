"""Watermark and late-data analysis of a micro-batched stream, computed in batch.

A streaming rollup with a watermark drops rows that arrive too late. With
Spark's micro-batch execution the rule is:

* after micro-batch ``b`` the watermark is ``M(<= b) - lateness``, where
  ``M(<= b)`` is the greatest event time seen in batches up to ``b``; windows
  ending at or before it are final and are appended;
* a row of batch ``b`` is dropped when its window ends at or before
  ``M(<= b - 2) - lateness`` - the late cutoff trails the emit watermark by one
  batch, because the filter uses the watermark the batch started with.

Batch numbers are compared by value: for a stream triggered every 30 seconds
the number is the index of the 30-second interval. An interval without data
runs no data batch, but when the previous batch moved the watermark Spark runs
a no-data batch in its place, which carries that watermark forward; when it did
not move, the greatest event time is unchanged. Either way the cutoff for
interval ``i`` is the greatest event time up to interval ``i - 2``.

Given rows tagged with their micro-batch number, these operators reproduce that
rule exactly for backfills, audits and reports (which rows were lost, which
windows never closed, how much revenue the final table is missing) without
replaying the stream batch by batch. Spark's own progress metric
``numRowsDroppedByWatermark`` cannot serve here: it counts rows after partial
aggregation (several late rows of one group in one task count once), and it
names no rows.

The per-batch table has one row per micro-batch - its size follows the time
span divided by the trigger interval, not the data volume. It is materialized
with a reliable checkpoint, its size is counted, and it is broadcast only below
``BROADCAST_BATCH_LIMIT`` rows; beyond that the join falls back to a shuffle,
where adaptive execution splits skewed batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwatch.functions.rules import usable_amount
from revwatch.operators.rollup import ROLLUP_KEYS, windowed_rollup
from revwatch.session import checkpoint_root

WINDOW_SECONDS = 120
LATENESS_SECONDS = 180
# Micro-batches between the batch a watermark is computed in and the batch
# whose late rows it filters.
CUTOFF_LAG = 2
BROADCAST_BATCH_LIMIT = 2_000_000


def window_of(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """The epoch-aligned tumbling window holding ``ts``, as ``struct<start,end>``.

    NULL for a NULL time. Same boundaries as ``F.window``, written as plain
    arithmetic so it can be used on single rows without dropping NULLs.
    """
    us = seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(us)).cast("bigint") * F.lit(us))
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(us))
    return F.when(ts.isNotNull(), F.struct(start.alias("start"), end.alias("end")))


def _minus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(seconds * 1_000_000))


def batch_watermarks(
    rows: DataFrame,
    batch_col: str,
    time_col: str = "event_time",
    lateness_seconds: int = LATENESS_SECONDS,
    cutoff_lag: int = CUTOFF_LAG,
) -> DataFrame:
    """One row per micro-batch: row counts, watermark and late cutoff.

    Columns: ``batch_col``, ``rows``, ``null_time_rows``, ``max_event_time``
    (greatest event time up to this batch), ``watermark`` and ``late_cutoff``
    (greatest event time up to batch ``b - cutoff_lag``, minus the lateness;
    NULL when there is none). Batch numbers are compared by value.
    """
    per = rows.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(time_col).isNull()).alias("null_time_rows"),
        F.max(time_col).alias("_batch_max"),
    )
    upto = Window.orderBy(batch_col).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy(batch_col).rangeBetween(Window.unboundedPreceding, -cutoff_lag)
    m = F.max("_batch_max").over(upto)
    cut = F.max("_batch_max").over(before)
    return per.select(
        batch_col,
        "rows",
        "null_time_rows",
        m.alias("max_event_time"),
        _minus_seconds(m, lateness_seconds).alias("watermark"),
        _minus_seconds(cut, lateness_seconds).alias("late_cutoff"),
    )


@dataclass
class LatenessReport:
    """Rows tagged with their fate, plus the per-batch table and final watermark."""

    rows: DataFrame
    batches: DataFrame
    final_watermark_micros: int | None
    batch_col: str

    def dropped(self) -> DataFrame:
        return self.rows.where(F.col("dropped_late")).drop("dropped_late")

    def kept(self) -> DataFrame:
        return self.rows.where(~F.col("dropped_late")).drop("dropped_late")

    def final_watermark(self) -> Column:
        if self.final_watermark_micros is None:
            return F.lit(None).cast("timestamp")
        return F.timestamp_micros(F.lit(self.final_watermark_micros))


def _sized_broadcast(small: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(small) if small.count() <= limit else small


def tag_late(rows: DataFrame, batches: DataFrame, batch_col: str, time_col: str = "event_time",
             window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window`` and ``dropped_late`` by the late cutoff of each row's micro-batch.

    ``rows`` may be a stream, as the table of micro-batches is a plain one.
    """
    cut = _sized_broadcast(batches.select(batch_col, "late_cutoff"), BROADCAST_BATCH_LIMIT)
    tagged = rows.withColumn("window", window_of(F.col(time_col), window_seconds)).join(cut, batch_col, "left")
    dropped = F.col(time_col).isNotNull() & (F.col("window.end") <= F.col("late_cutoff"))
    return tagged.withColumn("dropped_late", F.coalesce(dropped, F.lit(False))).drop("late_cutoff")


def lateness(
    rows: DataFrame,
    batch_col: str,
    time_col: str = "event_time",
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    cutoff_lag: int = CUTOFF_LAG,
) -> LatenessReport:
    """Tag every row with ``dropped_late`` (boolean) and its ``window``.

    Rows with a NULL event time are never ``dropped_late`` (they fall in no
    window and are simply not aggregated).
    """
    checkpoint_root(rows.sparkSession)
    batches = batch_watermarks(rows, batch_col, time_col, lateness_seconds, cutoff_lag).checkpoint()
    final = batches.agg(F.max(F.unix_micros("max_event_time"))).first()[0]
    final_wm = None if final is None else int(final) - lateness_seconds * 1_000_000
    return LatenessReport(
        rows=tag_late(rows, batches, batch_col, time_col, window_seconds),
        batches=batches,
        final_watermark_micros=final_wm,
        batch_col=batch_col,
    )


def watermark_trace(report: LatenessReport) -> DataFrame:
    """Per micro-batch: rows, watermark, late cutoff and rows dropped as late."""
    b = report.batch_col
    dropped = report.dropped().groupBy(b).agg(F.count(F.lit(1)).alias("dropped_rows"))
    t = report.batches
    j = t.join(dropped, b, "left")
    return j.select(
        b, "rows", "max_event_time", "watermark", "late_cutoff",
        F.coalesce(F.col("dropped_rows"), F.lit(0)).cast("bigint").alias("dropped_rows"),
        F.col("null_time_rows").cast("bigint").alias("null_time_rows"),
    )


def finalized_rollup(report: LatenessReport, keys: Sequence[str] = ROLLUP_KEYS,
                     with_stamp: bool = True) -> DataFrame:
    """The windows an append-mode streaming rollup writes: kept rows, windows
    ending at or before the final watermark."""
    r = windowed_rollup(report.kept(), keys, with_stamp=with_stamp)
    return r.where(F.col("window.end") <= report.final_watermark())


def open_rollup(report: LatenessReport, keys: Sequence[str] = ROLLUP_KEYS) -> DataFrame:
    """Groups with kept rows whose window the final watermark never closed."""
    r = windowed_rollup(report.kept(), keys, with_stamp=False)
    return r.where(
        report.final_watermark().isNull() | (F.col("window.end") > report.final_watermark())
    )


def latest_updates(report: LatenessReport, keys: Sequence[str] = ROLLUP_KEYS) -> DataFrame:
    """The last value an update-mode feed emits per group: every group of kept
    rows, closed or open."""
    return windowed_rollup(report.kept(), keys)


def late_gap(report: LatenessReport, keys: Sequence[str] = ROLLUP_KEYS,
             amount_col: str = "amount", id_col: str = "transaction_id") -> DataFrame:
    """Complete batch totals next to what the streaming rollup finalized.

    One aggregate gives both: the final totals leave out late rows, and are
    NULL where the stream wrote no such group.
    """
    kept = ~F.col("dropped_late")
    closed = (F.col("_kept") > 0) & (F.col("window.end") <= report.final_watermark())
    totals = report.rows.where(F.col("window").isNotNull()).groupBy("window", *keys).agg(
        F.sum(amount_col).alias("total_amount_all"),
        F.count(id_col).alias("txn_count_all"),
        F.sum(F.when(kept, F.col(amount_col))).alias("_amount"),
        F.count(F.when(kept, F.col(id_col))).alias("_count"),
        F.count_if(kept).alias("_kept"),
    )
    return totals.select(
        "window", *keys, "total_amount_all", "txn_count_all",
        F.when(closed, F.col("_amount")).alias("total_amount_final"),
        F.when(closed, F.col("_count")).alias("txn_count_final"),
    )


def delay_study(rows: DataFrame, batch_col: str, delays: Sequence[int], keys: Sequence[str] = ROLLUP_KEYS,
                time_col: str = "event_time", amount_col: str = "amount") -> DataFrame:
    """What a streaming rollup would drop as late under each watermark delay, in minutes.

    One pass serves all delays: how far a row's window end lies behind the
    greatest event time its micro-batch is judged by says which of them would drop it.
    There is a row for every delay, also where nothing is dropped. Dropped
    amounts leave out NULL and NaN.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    latest = batch_watermarks(rows, batch_col, time_col, lateness_seconds=0).select(
        batch_col, F.col("late_cutoff").alias("_latest")).checkpoint()
    timed = rows.where(F.col(time_col).isNotNull()).withColumn("window", window_of(F.col(time_col)))
    behind = F.unix_micros("_latest") - F.unix_micros("window.end")
    choices = F.array(*[F.lit(int(d)) for d in delays])
    late = timed.join(_sized_broadcast(latest, BROADCAST_BATCH_LIMIT), batch_col).withColumn(
        "delay_minutes", F.explode(F.filter(choices, lambda d: behind >= d.cast("long") * 60_000_000)))
    amount = F.col(amount_col)
    totals = (
        late.groupBy("delay_minutes", "window", *keys)
        .agg(F.count("*").alias("n"), F.sum(F.when(usable_amount(amount), amount)).alias("total"))
        .groupBy("delay_minutes")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count("*").alias("groups"))
    )
    return spark.range(1).select(F.explode(choices).alias("delay_minutes")).join(totals, "delay_minutes", "left").select(
        "delay_minutes", F.coalesce("n", F.lit(0)).alias("dropped_messages"),
        F.coalesce("total", F.lit(0.0)).alias("dropped_amount"), F.coalesce("groups", F.lit(0)).alias("affected_groups"))
