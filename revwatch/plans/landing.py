"""Batch jobs over the landed transactions (``txn_landing``).

Arrival order is ``(load_id, ingest_seq)``; the scorer's blocks are the load and
``ingest_seq`` in runs of 2^20, so a hot account is spread over many tasks.
Each ``*_SQL`` constant states the same result in DuckDB's dialect over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.operators.baselines import score_by_decayed_mean, score_by_median, threshold_study
from revwatch.operators.compaction import upsert_latest
from revwatch.operators.overlap import hourly_summaries, source_overlaps
from revwatch.operators.refunds import match_refunds
from revwatch.operators.rollup import flagged_rollup, windowed_rollup
from revwatch.operators.scoring import (
    alerts,
    saved_state_base,
    score,
    score_with_idle_reset,
)
from revwatch.operators.sessions import activity_sessions
from revwatch.operators.state import merge_state, state_after_each, state_snapshot
from revwatch.session import use_utc, work_dir
from revwatch.sources.sinks import append_table
from revwatch.sources.tables import read_landing, read_table

ARRIVAL_ORDER = ["load_id", "ingest_seq"]
#: Settings of the spike rule to compare.
STUDIED_FACTORS, STUDIED_HISTORIES = (2, 3, 4, 6, 8, 10), (5, 20, 100)
BLOCK_BITS = 20
SCORE_OUTPUT = ["ingest_seq", "account_id", "transaction_id", "amount",
                "running_mean_before", "is_anomaly", "detected_at"]


def arrival_blocks():
    """Coarse, never decreasing cuts of the arrival order."""
    return [F.col("load_id"), F.shiftright(F.col("ingest_seq"), BLOCK_BITS)]


def _scores(spark: SparkSession, folder: str, base: DataFrame | None = None, after_load: int | None = None) -> DataFrame:
    use_utc(spark)
    rows = read_landing(spark, folder, ["ingest_seq", "account_id", "transaction_id", "amount", "load_id"])
    if after_load is not None:
        rows = rows.where(F.col("load_id") > after_load)
    out = score(rows, ARRIVAL_ORDER, arrival_blocks(), base=base)
    return out.withColumn("detected_at", F.current_timestamp()).select(*SCORE_OUTPUT)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Two-minute net revenue and count per account and source, all landed rows."""
    use_utc(spark)
    rows = read_landing(spark, folder, ["transaction_id", "account_id", "source_system", "amount", "event_time"])
    return windowed_rollup(rows)


def hourly_account_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly net revenue and count per account and source system."""
    use_utc(spark)
    rows = read_landing(spark, folder, ["transaction_id", "account_id", "source_system", "amount", "event_time"])
    return windowed_rollup(rows, size="1 hour")


def daily_source_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (UTC) net revenue and count per source system, all accounts."""
    use_utc(spark)
    rows = read_landing(spark, folder, ["transaction_id", "source_system", "amount", "event_time"])
    return windowed_rollup(rows, keys=["source_system"], size="1 day", with_id=False, with_stamp=False)


def currency_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Two-minute revenue per account, source and currency (never mixing currencies)."""
    use_utc(spark)
    rows = read_landing(spark, folder,
                        ["transaction_id", "account_id", "source_system", "currency", "amount", "event_time"])
    return windowed_rollup(rows, keys=["account_id", "source_system", "currency"],
                           with_id=False, with_stamp=False)


def transaction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its prior-mean baseline and spike flag."""
    return _scores(spark, folder)


def spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged landed rows, appended to a Parquet alert table, read back."""
    flagged = alerts(_scores(spark, folder))
    return append_table(flagged, work_dir(spark, "spike_alerts"))


def account_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The per-account count and mean after all landed rows."""
    rows = read_landing(spark, folder, ["account_id", "amount"])
    return state_snapshot(rows)


def scores_from_saved_state(spark: SparkSession, folder: str) -> DataFrame:
    """Scores continuing from the saved state of an earlier run."""
    state = read_table(spark, folder, "account_state", ["account_id", "running_count", "running_mean"])
    return _scores(spark, folder, base=saved_state_base(state))


def account_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Saved state upserted with the landed rows, written as a new state table."""
    state = read_table(spark, folder, "account_state", ["account_id", "running_count", "running_mean"])
    rows = read_landing(spark, folder, ["account_id", "amount"])
    return append_table(merge_state(state, rows), work_dir(spark, "account_state"))


def account_state_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The per-account state after each load, written as a table with one version per load."""
    rows = read_landing(spark, folder, ["load_id", "account_id", "amount"])
    states = state_after_each(rows, "load_id")
    path = work_dir(spark, "account_states")
    states.hint("rebalance", "load_id").write.partitionBy("load_id").parquet(path)
    return spark.read.schema(states.schema).parquet(path).select(*states.columns)


def scores_after_load(spark: SparkSession, folder: str, states: DataFrame, load_id: int) -> DataFrame:
    """Scores of the loads after ``load_id``, from the version of ``states`` saved after it."""
    saved = states.where(F.col("load_id") == load_id)
    return _scores(spark, folder, saved_state_base(saved), load_id)


def revenue_under_review(spark: SparkSession, folder: str) -> DataFrame:
    """Two-minute revenue windows that contain spike alerts, with the flagged part of each total."""
    use_utc(spark)
    rows = read_landing(spark, folder, ["ingest_seq", "load_id", "transaction_id", "account_id", "source_system",
                                        "amount", "event_time"])
    return flagged_rollup(score(rows, ARRIVAL_ORDER, arrival_blocks()))


def idle_reset_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores where 30 idle minutes of ingest time reset an account's history."""
    use_utc(spark)
    rows = read_landing(spark, folder,
                        ["ingest_seq", "account_id", "transaction_id", "amount", "load_id", "ingest_time"])
    out = score_with_idle_reset(rows, ARRIVAL_ORDER, arrival_blocks(), "ingest_time", 30 * 60)
    return out.withColumn("detected_at", F.current_timestamp()).select(*SCORE_OUTPUT)


def rollup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh rollup of the landed rows merged into the existing rollup table."""
    existing = read_table(spark, folder, "rollup_history")
    fresh = revenue_rollup(spark, folder).select(*existing.columns)
    return append_table(upsert_latest(existing, fresh), work_dir(spark, "rollup_upsert"))


def _score_input(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_landing(spark, folder, ["ingest_seq", "account_id", "transaction_id", "amount", "load_id"])


def median_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row against the median of its account's earlier amounts, which one spike doesn't move."""
    scored = score_by_median(_score_input(spark, folder), ARRIVAL_ORDER, arrival_blocks())
    return scored.select("ingest_seq", "account_id", "transaction_id", "amount", "prior_count", "running_median_before", "is_anomaly",
                         F.current_timestamp().alias("detected_at"))


def decayed_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row against a mean in which older amounts of its account count less."""
    scored = score_by_decayed_mean(_score_input(spark, folder), ARRIVAL_ORDER, arrival_blocks())
    return scored.select("ingest_seq", "account_id", "transaction_id", "amount", "decayed_mean_before", "is_anomaly",
                         F.current_timestamp().alias("detected_at"))


def alert_threshold_study(spark: SparkSession, folder: str) -> DataFrame:
    """How many alerts several factors and warm-up lengths would raise."""
    return threshold_study(_score_input(spark, folder), ARRIVAL_ORDER, arrival_blocks(), STUDIED_FACTORS, STUDIED_HISTORIES)


def account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's sessions of activity, with breaks of over 30 minutes between them."""
    use_utc(spark)
    return activity_sessions(read_landing(spark, folder, ["transaction_id", "account_id", "source_system", "amount", "event_time"]))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and transactions that source systems share per hour and day, from a written table of summaries."""
    use_utc(spark)
    rows = read_landing(spark, folder, ["transaction_id", "account_id", "source_system", "event_time"])
    return source_overlaps(append_table(hourly_summaries(rows), work_dir(spark, "source_summaries")))


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund with the earlier payment that it returns."""
    use_utc(spark)
    return match_refunds(read_landing(spark, folder, ["ingest_seq", "transaction_id", "account_id", "source_system", "amount",
                                                      "currency", "event_time"]))


# DuckDB: two-minute window of event_time as a struct, epoch-aligned.
_WINDOW_2M = ("{'start': to_timestamp((epoch_us(event_time) // 120000000) * 120), "
              "'end': to_timestamp((epoch_us(event_time) // 120000000) * 120 + 120)}")
_LABEL_2M = "strftime(timezone('UTC', to_timestamp((epoch_us(event_time) // 120000000) * 120)), '%Y%m%d%H%M%S')"

REVENUE_ROLLUP_SQL = f"""
SELECT {_WINDOW_2M} AS window, account_id, source_system,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count,
       account_id || '_' || source_system || '_' || {_LABEL_2M} AS aggregation_id,
       now() AS batch_timestamp
FROM txn_landing WHERE event_time IS NOT NULL
GROUP BY ALL
"""

HOURLY_ACCOUNT_REVENUE_SQL = """
SELECT {'start': to_timestamp((epoch_us(event_time) // 3600000000) * 3600),
        'end': to_timestamp((epoch_us(event_time) // 3600000000) * 3600 + 3600)} AS window,
       account_id, source_system,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count,
       account_id || '_' || source_system || '_' ||
         strftime(timezone('UTC', to_timestamp((epoch_us(event_time) // 3600000000) * 3600)), '%Y%m%d%H%M%S')
         AS aggregation_id,
       now() AS batch_timestamp
FROM txn_landing WHERE event_time IS NOT NULL
GROUP BY ALL
"""

DAILY_SOURCE_REVENUE_SQL = """
SELECT {'start': to_timestamp((epoch_us(event_time) // 86400000000) * 86400),
        'end': to_timestamp((epoch_us(event_time) // 86400000000) * 86400 + 86400)} AS window,
       source_system, sum(amount) AS total_amount, count(transaction_id) AS txn_count
FROM txn_landing WHERE event_time IS NOT NULL
GROUP BY ALL
"""

CURRENCY_REVENUE_ROLLUP_SQL = f"""
SELECT {_WINDOW_2M} AS window, account_id, source_system, currency,
       sum(amount) AS total_amount, count(transaction_id) AS txn_count
FROM txn_landing WHERE event_time IS NOT NULL
GROUP BY ALL
"""

# Scores by a plain running window over (load_id, ingest_seq); `base` adds saved state.
_SCORES_TEMPLATE = """
WITH t AS (
  SELECT l.*, (l.amount IS NOT NULL AND NOT isnan(l.amount)) AS ok{base_cols}
  FROM txn_landing l{base_join}
), h AS (
  SELECT *,
    {base_n}coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w, 0) AS n,
    {base_s}coalesce(sum(CASE WHEN ok THEN amount END) OVER w, 0) AS s
  FROM t
  WINDOW w AS (PARTITION BY account_id ORDER BY load_id, ingest_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), m AS (
  SELECT *, CASE WHEN n > 0 THEN s / n ELSE amount END AS mb FROM h
)
SELECT ingest_seq, account_id, transaction_id, amount, mb AS running_mean_before,
       CASE WHEN ok AND n >= 5 AND NOT isnan(mb) AND abs(amount) > 4 * abs(mb)
            THEN 'true' ELSE 'false' END AS is_anomaly,
       now() AS detected_at
FROM m
"""

TRANSACTION_SCORES_SQL = _SCORES_TEMPLATE.format(base_cols="", base_join="", base_n="", base_s="")

SPIKE_ALERTS_SQL = f"SELECT * FROM ({TRANSACTION_SCORES_SQL}) WHERE is_anomaly = 'true'"

SCORES_FROM_SAVED_STATE_SQL = _SCORES_TEMPLATE.format(
    base_cols=", coalesce(a.running_count, 0) AS bc, "
              "CASE WHEN a.account_id IS NULL THEN 0 ELSE a.running_count * a.running_mean END AS bs",
    base_join=" LEFT JOIN account_state a ON a.account_id = l.account_id",
    base_n="bc + ",
    base_s="bs + ",
)

ACCOUNT_STATE_SNAPSHOT_SQL = """
SELECT account_id, count(*)::DOUBLE AS running_count, avg(amount) AS running_mean
FROM txn_landing WHERE amount IS NOT NULL AND NOT isnan(amount)
GROUP BY account_id
"""

ACCOUNT_STATE_MERGE_SQL = """
WITH f AS (
  SELECT account_id, count(*) AS n, sum(amount) AS s
  FROM txn_landing WHERE amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY account_id
)
SELECT coalesce(a.account_id, f.account_id) AS account_id,
       CASE WHEN f.n IS NULL THEN a.running_count
            ELSE coalesce(a.running_count, 0) + f.n END AS running_count,
       CASE WHEN f.n IS NULL THEN a.running_mean
            WHEN a.running_count IS NULL THEN f.s / f.n
            ELSE (a.running_count * a.running_mean + f.s) / (a.running_count + f.n) END AS running_mean
FROM account_state a FULL OUTER JOIN f ON a.account_id IS NOT DISTINCT FROM f.account_id
"""

IDLE_RESET_SCORES_SQL = """
WITH g AS (
  SELECT *, CASE WHEN epoch_us(ingest_time) - epoch_us(lag(ingest_time) OVER
                   (PARTITION BY account_id ORDER BY load_id, ingest_seq)) > 1800000000
                 THEN 1 ELSE 0 END AS gap,
         (amount IS NOT NULL AND NOT isnan(amount)) AS ok
  FROM txn_landing
), s AS (
  SELECT *, sum(gap) OVER (PARTITION BY account_id ORDER BY load_id, ingest_seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM g
), h AS (
  SELECT *,
    coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w, 0) AS n,
    coalesce(sum(CASE WHEN ok THEN amount END) OVER w, 0) AS sm
  FROM s
  WINDOW w AS (PARTITION BY account_id, sess ORDER BY load_id, ingest_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), m AS (SELECT *, CASE WHEN n > 0 THEN sm / n ELSE amount END AS mb FROM h)
SELECT ingest_seq, account_id, transaction_id, amount, mb AS running_mean_before,
       CASE WHEN ok AND n >= 5 AND abs(amount) > 4 * abs(mb) THEN 'true' ELSE 'false' END AS is_anomaly,
       now() AS detected_at
FROM m
"""

ROLLUP_UPSERT_SQL = f"""
WITH fresh AS ({REVENUE_ROLLUP_SQL}),
old AS (
  SELECT * FROM rollup_history h
  WHERE NOT EXISTS (SELECT 1 FROM fresh f
                    WHERE f.window = h.window
                      AND f.account_id IS NOT DISTINCT FROM h.account_id
                      AND f.source_system IS NOT DISTINCT FROM h.source_system)
  QUALIFY row_number() OVER (PARTITION BY h.window, h.account_id, h.source_system
                             ORDER BY h.batch_timestamp DESC) = 1
)
SELECT * FROM old UNION ALL SELECT * FROM fresh
"""

ACCOUNT_STATE_CHECKPOINT_SQL = """
SELECT l.load_id, t.account_id, count(*)::DOUBLE AS running_count, avg(t.amount) AS running_mean
FROM (SELECT DISTINCT load_id FROM txn_landing) l JOIN txn_landing t ON t.load_id <= l.load_id
WHERE t.amount IS NOT NULL AND NOT isnan(t.amount)
GROUP BY ALL
"""

REVENUE_UNDER_REVIEW_SQL = f"""
WITH flagged AS ({SPIKE_ALERTS_SQL})
SELECT {_WINDOW_2M} AS window, t.account_id, t.source_system,
       sum(t.amount) AS total_amount, count(t.transaction_id) AS txn_count,
       sum(f.amount) AS flagged_amount, count(f.ingest_seq) AS flagged_count
FROM txn_landing t LEFT JOIN flagged f USING (ingest_seq)
WHERE t.event_time IS NOT NULL
GROUP BY ALL HAVING count(f.ingest_seq) > 0
"""

DECAYED_BASELINE_SCORES_SQL = """
WITH t AS (
  SELECT *, amount IS NOT NULL AND NOT isnan(amount) AS ok,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) OVER (
           PARTITION BY account_id ORDER BY load_id, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n
  FROM txn_landing
), m AS (
  SELECT t.ingest_seq, sum(e.amount * pow(0.98, t.n - 1 - e.n)) / sum(pow(0.98, t.n - 1 - e.n)) AS mean
  FROM t JOIN t e ON e.ok AND e.n < t.n AND e.account_id IS NOT DISTINCT FROM t.account_id
  GROUP BY t.ingest_seq
)
SELECT ingest_seq, account_id, transaction_id, amount, coalesce(mean, amount) AS decayed_mean_before,
       CASE WHEN ok AND n >= 5 AND abs(amount) > 4 * abs(mean) THEN 'true' ELSE 'false' END AS is_anomaly, now() AS detected_at
FROM t LEFT JOIN m USING (ingest_seq)
"""

ALERT_THRESHOLD_STUDY_SQL = """
WITH t AS (
  SELECT *, amount IS NOT NULL AND NOT isnan(amount) AS ok FROM txn_landing
), h AS (
  SELECT *, count(*) FILTER (WHERE ok) OVER w AS n, avg(amount) FILTER (WHERE ok) OVER w AS mean
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY load_id, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), c AS (
  SELECT f.f::DOUBLE AS factor, g.g::INT AS min_history FROM (SELECT unnest([2, 3, 4, 6, 8, 10]) AS f) f, (SELECT unnest([5, 20, 100]) AS g) g
)
SELECT factor, min_history, count(ingest_seq) AS alerts, count(*) FILTER (WHERE amount < 0) AS refund_alerts,
       count(DISTINCT account_id) + coalesce(max((ingest_seq IS NOT NULL AND account_id IS NULL)::INT), 0) AS accounts
FROM c LEFT JOIN h ON ok AND n >= min_history AND abs(amount) > factor * abs(mean)
GROUP BY factor, min_history
"""

ACCOUNT_SESSIONS_SQL = """
WITH t AS (
  SELECT *, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS fresh
  FROM txn_landing WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY event_time)
), s AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY account_id ORDER BY event_time) AS session FROM t
)
SELECT account_id, min(event_time) AS session_start, max(event_time) AS session_end, sum(amount) AS total_amount,
       count(transaction_id) AS txn_count, count(DISTINCT source_system) AS source_systems
FROM s GROUP BY account_id, session
"""

#: Exact numbers; the job estimates them.
SOURCE_OVERLAP_SQL = """
WITH t AS (
  SELECT p AS period, date_trunc(p, timezone('UTC', event_time)) AS period_start, source_system, account_id, transaction_id
  FROM txn_landing, (SELECT unnest(['hour', 'day']) AS p) WHERE event_time IS NOT NULL AND source_system IS NOT NULL
), s AS (SELECT DISTINCT period, period_start, source_system FROM t),
a AS (SELECT DISTINCT period, period_start, source_system, account_id AS id FROM t WHERE account_id IS NOT NULL),
x AS (SELECT DISTINCT period, period_start, source_system, transaction_id AS id FROM t WHERE transaction_id IS NOT NULL)
SELECT l.period, timezone('UTC', l.period_start) AS period_start, l.source_system AS source_a, r.source_system AS source_b,
       (SELECT count(*) FROM a a1 JOIN a a2 USING (period, period_start, id)
        WHERE period = l.period AND period_start = l.period_start AND a1.source_system = l.source_system AND a2.source_system = r.source_system)
         AS shared_accounts,
       (SELECT count(*) FROM x x1 JOIN x x2 USING (period, period_start, id)
        WHERE period = l.period AND period_start = l.period_start AND x1.source_system = l.source_system AND x2.source_system = r.source_system)
         AS shared_transactions
FROM s l JOIN s r ON l.period = r.period AND l.period_start = r.period_start AND l.source_system <= r.source_system
"""
