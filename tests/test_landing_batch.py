"""Batch landing jobs against DuckDB SQL."""

import pytest

from revwatch.plans import landing as L
from tests.compare import assert_frames_match, assert_matches_sql

CASES = [
    ("revenue_rollup", L.revenue_rollup, L.REVENUE_ROLLUP_SQL, ["txn_landing"]),
    ("hourly_account_revenue", L.hourly_account_revenue, L.HOURLY_ACCOUNT_REVENUE_SQL, ["txn_landing"]),
    ("daily_source_revenue", L.daily_source_revenue, L.DAILY_SOURCE_REVENUE_SQL, ["txn_landing"]),
    ("currency_revenue_rollup", L.currency_revenue_rollup, L.CURRENCY_REVENUE_ROLLUP_SQL, ["txn_landing"]),
    ("transaction_scores", L.transaction_scores, L.TRANSACTION_SCORES_SQL, ["txn_landing"]),
    ("spike_alerts", L.spike_alerts, L.SPIKE_ALERTS_SQL, ["txn_landing"]),
    ("scores_from_saved_state", L.scores_from_saved_state, L.SCORES_FROM_SAVED_STATE_SQL,
     ["txn_landing", "account_state"]),
    ("account_state_snapshot", L.account_state_snapshot, L.ACCOUNT_STATE_SNAPSHOT_SQL, ["txn_landing"]),
    ("account_state_merge", L.account_state_merge, L.ACCOUNT_STATE_MERGE_SQL,
     ["txn_landing", "account_state"]),
    ("idle_reset_scores", L.idle_reset_scores, L.IDLE_RESET_SCORES_SQL, ["txn_landing"]),
    ("account_state_checkpoint", L.account_state_checkpoint, L.ACCOUNT_STATE_CHECKPOINT_SQL, ["txn_landing"]),
    ("revenue_under_review", L.revenue_under_review, L.REVENUE_UNDER_REVIEW_SQL, ["txn_landing"]),
    ("rollup_upsert", L.rollup_upsert, L.ROLLUP_UPSERT_SQL, ["txn_landing", "rollup_history"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder_name, name, job, sql, tables):
    import os
    folder = os.path.join(data_root, folder_name)
    assert_matches_sql(job(spark, folder), sql, folder, tables)


def test_scoring_resumes_from_the_state_after_any_load(spark, sf001):
    states = L.account_state_checkpoint(spark, sf001)
    loads = [r.load_id for r in states.select("load_id").distinct().orderBy("load_id").collect()]
    middle = loads[len(loads) // 2]
    later = spark.read.parquet(f"{sf001}/txn_landing.parquet").where(f"load_id > {middle}").select("ingest_seq")
    expected = L.transaction_scores(spark, sf001).join(later, "ingest_seq", "left_semi")
    assert_frames_match(L.scores_after_load(spark, sf001, states, middle).toPandas(), expected.toPandas())
