"""Batch jobs over the topic as a consumer reads it (``txn_messages``).

Every message is decoded with the fixed six-field schema; undecodable payloads
become all-NULL rows and are kept. Arrival order is ``(timestamp, partition,
offset)`` and the scorer's blocks are runs of broker time sized so each holds
a bounded number of messages, so a hot account is spread over many tasks.

The streaming rollup on this topic runs on 30-second micro-batches. Reports on
it - what it drops as late, its per-batch watermark and the revenue lost - are
computed here in batch from the broker time of each message, without replaying
thousands of micro-batches. The streams themselves are in :mod:`revwatch.plans.streams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.codec import TRANSACTION_FIELDS, decode_transactions, encode_transactions
from revwatch.operators.history import time_blocks
from revwatch.operators.landing import dead_letters, decoded_nothing, landed_transactions
from revwatch.operators.lateness import (
    delay_study,
    late_gap,
    lateness,
    watermark_trace,
)
from revwatch.operators.rollup import windowed_rollup
from revwatch.operators.scoring import alerts, score
from revwatch.operators.state import state_snapshot
from revwatch.session import use_utc, work_dir
from revwatch.sources.kafka import write_topic
from revwatch.sources.sinks import append_table
from revwatch.sources.tables import interval_index, interval_start, read_landing, read_messages

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
TRIGGER_SECONDS = 30
#: Watermark delays to compare, in minutes.
STUDIED_DELAYS = (1, 3, 5, 8, 10, 30, 60)
ALERT_OUTPUT = ["partition", "offset", "account_id", "transaction_id", "amount",
                "running_mean_before", "is_anomaly", "detected_at"]


def arrival_blocks(messages: DataFrame):
    """Runs of broker time cut at its quantiles: they never decrease along the
    arrival order, and hold a bounded number of messages each, also in a burst."""
    return [time_blocks(messages, "timestamp")]


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    msgs = read_messages(spark, folder, ["value", "partition", "offset", "timestamp"])
    return decode_transactions(msgs, keep=["partition", "offset", "timestamp"])


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its decoded transaction fields and position."""
    return decoded_messages(spark, folder)


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload yields no field at all, with the raw payload text."""
    use_utc(spark)
    msgs = read_messages(spark, folder, ["value", "partition", "offset", "timestamp"])
    d = decode_transactions(msgs, keep=["partition", "offset", "timestamp", "value"])
    return d.where(decoded_nothing()).select("partition", "offset", "timestamp",
                                 F.col("value").cast("string").alias("payload"))


def land_topic_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a typed table without re-sent messages.

    Messages that yield no field go to a dead-letter table beside it, payload included.
    """
    use_utc(spark)
    msgs = read_messages(spark, folder, ["value", "partition", "offset", "timestamp"])
    run = work_dir(spark, "landed_topic")
    append_table(dead_letters(msgs), f"{run}/dead_letters")
    return append_table(landed_transactions(msgs), f"{run}/transactions")


def topic_backfill_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Two-minute revenue windows over every message, no late cutoff."""
    return windowed_rollup(decoded_messages(spark, folder))


def _topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    d = decoded_messages(spark, folder).select(
        "partition", "offset", "timestamp", "account_id", "transaction_id", "amount")
    return score(d, ARRIVAL_ORDER, arrival_blocks(d))


def topic_backfill_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the whole topic scored in arrival order (what the stream flags)."""
    out = alerts(_topic_scores(spark, folder))
    return out.withColumn("detected_at", F.current_timestamp()).select(*ALERT_OUTPUT)


def topic_account_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account count and mean once the whole topic is consumed."""
    return state_snapshot(decoded_messages(spark, folder))


def publish_transactions(spark: SparkSession, folder: str,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Publish landed rows as keyed JSON messages and return what was sent.

    They go to Kafka when servers are given, else to a Parquet copy of the topic.
    """
    use_utc(spark)
    rows = read_landing(spark, folder, list(TRANSACTION_FIELDS))
    messages = encode_transactions(rows)
    if bootstrap_servers:
        write_topic(messages, bootstrap_servers)
        return messages
    return append_table(messages, work_dir(spark, "topic"))


def _by_trigger(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_messages(spark, folder).withColumn("interval", interval_index("timestamp", TRIGGER_SECONDS))


def topic_lateness(spark: SparkSession, folder: str):
    """Decoded messages tagged with their 30-second micro-batch and late fate."""
    return lateness(_by_trigger(spark, folder), "interval")


def watermark_delay_study(spark: SparkSession, folder: str) -> DataFrame:
    """What the 30-second streaming rollup would drop as late under several watermark delays."""
    return delay_study(_by_trigger(spark, folder), "interval", STUDIED_DELAYS)


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the streaming rollup drops as too late."""
    return topic_lateness(spark, folder).dropped().select(
        "partition", "offset", "timestamp", "account_id", "source_system", "amount",
        "event_time", "window")


def stream_watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second micro-batch: messages, watermark, late cutoff, drops."""
    t = watermark_trace(topic_lateness(spark, folder))
    return t.select(
        interval_start("interval", TRIGGER_SECONDS).alias("interval_start"),
        F.col("rows").alias("messages"), "max_event_time", "watermark", "late_cutoff",
        F.col("dropped_rows").alias("dropped_messages"),
        F.col("null_time_rows").alias("null_time_messages"),
    )


def stream_late_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per window group of the topic: complete batch totals beside what the
    30-second streaming rollup finalized (NULL when it finalized nothing)."""
    return late_gap(topic_lateness(spark, folder))


# DuckDB: every message decoded by the same rules (undecodable payloads give NULLs).
_DECODED = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp", value, decode(value) AS txt FROM txn_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS o FROM raw
), f AS (
  SELECT *, json_extract_string(o, '$.event_time') AS et,
            json_type(json_extract(o, '$.amount')) AS amount_type,
            json_extract_string(o, '$.amount') AS amount_text
  FROM obj
), decoded AS (
  SELECT "partition", "offset", "timestamp", value,
         json_extract_string(o, '$.transaction_id') AS transaction_id,
         json_extract_string(o, '$.account_id') AS account_id,
         json_extract_string(o, '$.source_system') AS source_system,
         CASE WHEN amount_type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(amount_text AS DOUBLE)
              WHEN amount_type = 'VARCHAR' AND amount_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
         END AS amount,
         json_extract_string(o, '$.currency') AS currency,
         CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(et, '(Z|[+-]\d{2}:\d{2})$') THEN et ELSE et || 'Z' END
                            AS TIMESTAMPTZ) END AS event_time
  FROM f
)
"""

_FIELDS = "transaction_id, account_id, source_system, amount, currency, event_time"

DECODE_MESSAGES_SQL = _DECODED + f'SELECT "partition", "offset", "timestamp", {_FIELDS} FROM decoded'

UNDECODABLE_MESSAGES_SQL = _DECODED + """
SELECT "partition", "offset", "timestamp", decode(value) AS payload FROM decoded
WHERE transaction_id IS NULL AND account_id IS NULL AND source_system IS NULL
  AND amount IS NULL AND currency IS NULL AND event_time IS NULL
"""

_WSTART = "to_timestamp((epoch_us(event_time) // 120000000) * 120)"
_WEND = "to_timestamp((epoch_us(event_time) // 120000000) * 120 + 120)"
_ROLLUP_OVER = """
SELECT {{'start': {ws}, 'end': {we}}} AS window, account_id, source_system,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count,
       account_id || '_' || source_system || '_' || strftime(timezone('UTC', {ws}), '%Y%m%d%H%M%S')
         AS aggregation_id,
       now() AS batch_timestamp
FROM {src} WHERE event_time IS NOT NULL
GROUP BY ALL
"""

TOPIC_BACKFILL_ROLLUP_SQL = _DECODED + _ROLLUP_OVER.format(ws=_WSTART, we=_WEND, src="decoded")

TOPIC_ACCOUNT_STATE_SQL = _DECODED + """
SELECT account_id, count(*)::DOUBLE AS running_count, avg(amount) AS running_mean
FROM decoded WHERE amount IS NOT NULL AND NOT isnan(amount)
GROUP BY account_id
"""

_ALERTS_OVER = """
, h AS (
  SELECT *, (amount IS NOT NULL AND NOT isnan(amount)) AS ok FROM {src}
), s AS (
  SELECT *,
    coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w, 0) AS n,
    coalesce(sum(CASE WHEN ok THEN amount END) OVER w, 0) AS sm
  FROM h
  WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), m AS (SELECT *, CASE WHEN n > 0 THEN sm / n ELSE amount END AS mb FROM s)
SELECT "partition", "offset", account_id, transaction_id, amount, mb AS running_mean_before,
       'true' AS is_anomaly, now() AS detected_at
FROM m WHERE ok AND n >= 5 AND abs(amount) > 4 * abs(mb)
"""

TOPIC_BACKFILL_ALERTS_SQL = _DECODED + _ALERTS_OVER.format(src="decoded")

# A new version joining at the restart instant sees only later messages.
VERSIONED_FRESH_START_SQL = _DECODED + (
    ", visible AS (SELECT * FROM decoded WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-03 00:00:00+00')"
    + _ALERTS_OVER.format(src="visible"))

# The 30-second stream: each message's interval, the late cutoff, and its fate.
_TAGGED = _DECODED + f"""
, t AS (
  SELECT *, epoch_us("timestamp") // 30000000 AS iv, {_WSTART} AS wstart, {_WEND} AS wend FROM decoded
), b AS (
  SELECT iv, count(*) AS messages, max(event_time) AS bmax,
         count(*) FILTER (WHERE event_time IS NULL) AS null_time_messages
  FROM t GROUP BY iv
), c AS (
  SELECT *, max(bmax) OVER (ORDER BY iv RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx,
            max(bmax) OVER (ORDER BY iv RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
              - INTERVAL 3 MINUTE AS cutoff
  FROM b
), tagged AS (
  SELECT t.*, coalesce(t.event_time IS NOT NULL AND t.wend <= c.cutoff, false) AS dropped
  FROM t JOIN c USING (iv)
), kept AS (SELECT * FROM tagged WHERE NOT dropped)
, fin AS (SELECT max(event_time) - INTERVAL 3 MINUTE AS wm FROM decoded)
"""

STREAM_LATE_MESSAGES_SQL = _TAGGED + """
SELECT "partition", "offset", "timestamp", account_id, source_system, amount, event_time,
       {'start': wstart, 'end': wend} AS window
FROM tagged WHERE dropped
"""

STREAM_WATERMARK_TRACE_SQL = _TAGGED + """
SELECT to_timestamp(c.iv * 30) AS interval_start, c.messages, c.mx AS max_event_time,
       c.mx - INTERVAL 3 MINUTE AS watermark, c.cutoff AS late_cutoff,
       (SELECT count(*) FROM tagged x WHERE x.iv = c.iv AND x.dropped) AS dropped_messages,
       c.null_time_messages
FROM c
"""

STREAM_ROLLUP_UPDATES_SQL = _TAGGED + _ROLLUP_OVER.format(ws="wstart", we="wend", src="kept")

STREAM_REVENUE_ROLLUP_SQL = _TAGGED + (
    ", r AS (" + _ROLLUP_OVER.format(ws="wstart", we="wend", src="kept") + ")"
    " SELECT r.* FROM r, fin WHERE r.window['end'] <= fin.wm")

STREAM_LATE_GAP_SQL = _TAGGED + f"""
, allr AS (
  SELECT {{'start': wstart, 'end': wend}} AS window, account_id, source_system,
         sum(amount) AS total_amount_all, count(transaction_id) AS txn_count_all
  FROM t WHERE event_time IS NOT NULL GROUP BY ALL
), finr AS (
  SELECT r.* FROM ({_ROLLUP_OVER.format(ws="wstart", we="wend", src="kept")}) r, fin
  WHERE r.window['end'] <= fin.wm
)
SELECT a.*, f.total_amount AS total_amount_final, f.txn_count AS txn_count_final
FROM allr a LEFT JOIN finr f
  ON a.window = f.window AND a.account_id IS NOT DISTINCT FROM f.account_id
 AND a.source_system IS NOT DISTINCT FROM f.source_system
"""

WATERMARK_DELAY_STUDY_SQL = _TAGGED + """
, seen AS (
  SELECT t.*, c.cutoff + INTERVAL 3 MINUTE AS latest FROM t JOIN c USING (iv) WHERE t.event_time IS NOT NULL
), delays AS (SELECT unnest([1, 3, 5, 8, 10, 30, 60]) AS d)
SELECT d::INT AS delay_minutes, count(wend) AS dropped_messages,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0) AS dropped_amount,
       count(DISTINCT {'w': wstart, 'a': account_id, 's': source_system}) FILTER (WHERE wend IS NOT NULL)
         AS affected_groups
FROM delays LEFT JOIN seen ON wend <= latest - to_minutes(d)
GROUP BY d
"""

LAND_TOPIC_TRANSACTIONS_SQL = _DECODED + f"""
SELECT "partition", "offset", "timestamp", {_FIELDS} FROM decoded
WHERE NOT (transaction_id IS NULL AND account_id IS NULL AND source_system IS NULL
           AND amount IS NULL AND currency IS NULL AND event_time IS NULL)
QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
"""

_NO_FIELD = """(transaction_id IS NULL AND account_id IS NULL AND source_system IS NULL
                AND amount IS NULL AND currency IS NULL AND event_time IS NULL)"""

# Messages dated over a minute ahead of their arrival move no watermark and are never late.
STREAM_HEALTH_SQL = _DECODED + f"""
, g AS (
  SELECT *, epoch_us("timestamp") // 30000000 AS iv, {_NO_FIELD} AS nothing,
         coalesce(event_time > "timestamp" + INTERVAL 1 MINUTE, false) AS held, {_WEND} AS wend
  FROM decoded
), b AS (
  SELECT iv, count(*) AS messages, count(*) FILTER (WHERE nothing) AS undecodable_messages,
         count(*) FILTER (WHERE event_time IS NULL AND NOT nothing) AS untimed_messages,
         count(*) FILTER (WHERE held) AS held_back_messages, max(event_time) FILTER (WHERE NOT held) AS bmax
  FROM g GROUP BY iv
), c AS (
  SELECT *, max(bmax) OVER (ORDER BY iv) - INTERVAL 3 MINUTE AS watermark,
         max(bmax) OVER (ORDER BY iv RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 3 MINUTE AS cutoff
  FROM b
)
SELECT to_timestamp(c.iv * 30) AS interval_start, messages, undecodable_messages, untimed_messages, held_back_messages, watermark,
       (SELECT count(*) FROM g WHERE g.iv = c.iv AND NOT g.held AND g.event_time IS NOT NULL AND g.wend <= c.cutoff) AS late_messages
FROM c
"""

MONITOR_COMMON_SNAPSHOT_SQL = _TAGGED + f"""
, alerts AS (
  SELECT epoch_us("timestamp") // 30000000 AS iv FROM (
    SELECT a."timestamp" FROM decoded a SEMI JOIN (SELECT * FROM (WITH x AS (SELECT 1) {_ALERTS_OVER.format(src="decoded")})) f
      ON a."partition" = f."partition" AND a."offset" = f."offset")
), final AS (
  SELECT wend FROM kept WHERE wend IS NOT NULL GROUP BY wend, account_id, source_system
), marks AS (
  SELECT iv, max(bmax) OVER (ORDER BY iv RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 MINUTE AS mark FROM b
)
SELECT to_timestamp(iv * 30) AS interval_start, (SELECT count(*) FROM alerts WHERE alerts.iv <= marks.iv) AS alerts,
       (SELECT count(*) FROM final WHERE wend <= mark) AS final_windows
FROM marks
"""

CHECKPOINT_OPEN_WINDOWS_SQL = _TAGGED + (
    ", r AS (" + _ROLLUP_OVER.format(ws="wstart", we="wend", src="kept") + ")"
    " SELECT r.* EXCLUDE (aggregation_id, batch_timestamp) FROM r, fin WHERE r.window['end'] > fin.wm")

# One uninterrupted run, from the instant on at which the new version takes over.
VERSIONED_WARM_START_SQL = (
    f"SELECT f.* FROM ({TOPIC_BACKFILL_ALERTS_SQL}) f JOIN txn_messages m ON m.\"partition\" = f.\"partition\" AND m.\"offset\" = f.\"offset\""
    " WHERE m.\"timestamp\" >= TIMESTAMPTZ '2026-03-03 00:00:00+00'")

SILENT_ACCOUNTS_SQL = _DECODED + """
, t AS (
  SELECT account_id, "timestamp" AS ts, row_number() OVER w AS n,
         coalesce(lead("timestamp") OVER w, (SELECT max("timestamp") FROM txn_messages)) - "timestamp" > INTERVAL 30 MINUTE AS silent
  FROM decoded WHERE account_id IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", "partition", "offset")
)
SELECT account_id, ts AS last_seen, n - lag(n, 1, 0) OVER (PARTITION BY account_id ORDER BY n) AS messages, now() AS reported_at
FROM t WHERE silent
"""
