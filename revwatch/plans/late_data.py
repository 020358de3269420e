"""Late-data reports for the landing stream, computed in batch.

The landing folder is streamed one hourly load per micro-batch, so a row's
micro-batch is its ``load_id``. These jobs show what the watermarked rollup
keeps, drops and finalizes (see :mod:`revwatch.operators.lateness`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revwatch.operators.lateness import (
    LatenessReport,
    finalized_rollup,
    late_gap,
    latest_updates,
    lateness,
    open_rollup,
    watermark_trace as batch_trace,
)
from revwatch.session import use_utc
from revwatch.sources.tables import read_landing

ROLLUP_INPUT = ["ingest_seq", "load_id", "transaction_id", "account_id", "source_system",
                "amount", "event_time"]


def landing_lateness(spark: SparkSession, folder: str) -> LatenessReport:
    use_utc(spark)
    return lateness(read_landing(spark, folder, ROLLUP_INPUT), "load_id")


def late_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows the streaming rollup drops as too late."""
    return landing_lateness(spark, folder).dropped().select(
        "ingest_seq", "load_id", "account_id", "source_system", "amount", "event_time", "window")


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows, watermark, late cutoff, rows dropped and rows without a time."""
    return batch_trace(landing_lateness(spark, folder))


def open_windows_at_end(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accepted rows whose window never closed before input ended."""
    return open_rollup(landing_lateness(spark, folder))


def rollup_late_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Complete batch totals beside the finalized streaming totals, per group."""
    return late_gap(landing_lateness(spark, folder))


def landing_final_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill form of the landing stream's appended rollup."""
    return finalized_rollup(landing_lateness(spark, folder))


def landing_latest_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill form of the landing stream's update feed (last value per group)."""
    return latest_updates(landing_lateness(spark, folder))


# DuckDB: each landed row with its window end and whether the stream drops it.
_TAGGED = """
WITH t AS (
  SELECT *, to_timestamp((epoch_us(event_time) // 120000000) * 120) AS wstart,
            to_timestamp((epoch_us(event_time) // 120000000) * 120 + 120) AS wend
  FROM txn_landing
), b AS (
  SELECT load_id, count(*) AS rows, max(event_time) AS bmax,
         count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows
  FROM t GROUP BY load_id
), c AS (
  SELECT *, max(bmax) OVER (ORDER BY load_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx,
            max(bmax) OVER (ORDER BY load_id RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
              - INTERVAL 3 MINUTE AS cutoff
  FROM b
), tagged AS (
  SELECT t.*, coalesce(t.event_time IS NOT NULL AND t.wend <= c.cutoff, false) AS dropped
  FROM t JOIN c USING (load_id)
), fin AS (SELECT max(event_time) - INTERVAL 3 MINUTE AS wm FROM txn_landing)
"""

_KEPT_ROLLUP = """
SELECT {'start': wstart, 'end': wend} AS window, account_id, source_system,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count,
       account_id || '_' || source_system || '_' || strftime(timezone('UTC', wstart), '%Y%m%d%H%M%S')
         AS aggregation_id
FROM tagged WHERE NOT dropped AND event_time IS NOT NULL
GROUP BY ALL
"""

LATE_DROPPED_ROWS_SQL = _TAGGED + """
SELECT ingest_seq, load_id, account_id, source_system, amount, event_time,
       {'start': wstart, 'end': wend} AS window
FROM tagged WHERE dropped
"""

WATERMARK_TRACE_SQL = _TAGGED + """
SELECT c.load_id, c.rows, c.mx AS max_event_time, c.mx - INTERVAL 3 MINUTE AS watermark,
       c.cutoff AS late_cutoff,
       (SELECT count(*) FROM tagged x WHERE x.load_id = c.load_id AND x.dropped) AS dropped_rows,
       c.null_time_rows
FROM c
"""

LANDING_FINAL_ROLLUP_SQL = _TAGGED + f"""
SELECT r.*, now() AS batch_timestamp FROM ({_KEPT_ROLLUP}) r, fin WHERE r.window['end'] <= fin.wm
"""

LANDING_LATEST_UPDATES_SQL = _TAGGED + f"""
SELECT r.*, now() AS batch_timestamp FROM ({_KEPT_ROLLUP}) r
"""

OPEN_WINDOWS_AT_END_SQL = _TAGGED + f"""
SELECT r.* FROM ({_KEPT_ROLLUP}) r, fin WHERE r.window['end'] > fin.wm
"""

ROLLUP_LATE_GAP_SQL = _TAGGED + f"""
, allr AS (
  SELECT {{'start': wstart, 'end': wend}} AS window, account_id, source_system,
         sum(amount) AS total_amount_all, count(transaction_id) AS txn_count_all
  FROM t WHERE event_time IS NOT NULL GROUP BY ALL
), finr AS (
  SELECT r.* FROM ({_KEPT_ROLLUP}) r, fin WHERE r.window['end'] <= fin.wm
)
SELECT a.*, f.total_amount AS total_amount_final, f.txn_count AS txn_count_final
FROM allr a LEFT JOIN finr f
  ON a.window = f.window AND a.account_id IS NOT DISTINCT FROM f.account_id
 AND a.source_system IS NOT DISTINCT FROM f.source_system
"""
