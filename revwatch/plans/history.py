"""Maintenance of the existing result tables: compaction.

The rollup and alert sinks only append. Compaction puts a table with one row per key
in the place of the old one, or beside it while a stream still appends to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revwatch.operators.compaction import first_alerts, latest_per_key
from revwatch.session import use_utc
from revwatch.sources.sinks import rewrite_table

ROLLUP_COLUMNS = ["window", "account_id", "source_system", "total_amount", "txn_count",
                  "aggregation_id", "batch_timestamp"]
ALERT_COLUMNS = ["account_id", "transaction_id", "amount", "running_mean_before", "is_anomaly",
                 "detected_at"]


def compact_rollup_table(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Keep the latest write of every (window, account, source) in the rollup table."""
    use_utc(spark)
    return rewrite_table(spark, path, lambda t: latest_per_key(t.select(*ROLLUP_COLUMNS)), target)


def compact_alert_table(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Keep the first write of every alert in the alert table."""
    use_utc(spark)
    return rewrite_table(spark, path, lambda t: first_alerts(t.select(*ALERT_COLUMNS))
                         .select(*ALERT_COLUMNS), target)


# DuckDB: the latest row per rollup key (ties: any one of them).
ROLLUP_SINK_COMPACT_SQL = """
SELECT * FROM rollup_history
QUALIFY row_number() OVER (PARTITION BY "window", account_id, source_system
                           ORDER BY batch_timestamp DESC) = 1
"""

# DuckDB: one row per alert identity with its first write time.
ALERT_SINK_COMPACT_SQL = """
SELECT account_id, transaction_id, amount, running_mean_before,
       min(is_anomaly) AS is_anomaly, min(detected_at) AS detected_at
FROM alert_history
GROUP BY account_id, transaction_id, amount, running_mean_before
"""
