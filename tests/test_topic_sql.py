"""Topic jobs against DuckDB SQL that decodes the payloads itself."""

import os

import pytest

from revwatch.plans import streams as S
from revwatch.plans import topic as T
from tests.compare import assert_matches_sql

CASES = [
    ("decode_messages", T.decode_messages, T.DECODE_MESSAGES_SQL),
    ("undecodable_messages", T.undecodable_messages, T.UNDECODABLE_MESSAGES_SQL),
    ("topic_backfill_rollup", T.topic_backfill_rollup, T.TOPIC_BACKFILL_ROLLUP_SQL),
    ("topic_account_state", T.topic_account_state, T.TOPIC_ACCOUNT_STATE_SQL),
    ("topic_backfill_alerts", T.topic_backfill_alerts, T.TOPIC_BACKFILL_ALERTS_SQL),
    ("stream_late_messages", T.stream_late_messages, T.STREAM_LATE_MESSAGES_SQL),
    ("stream_watermark_trace", T.stream_watermark_trace, T.STREAM_WATERMARK_TRACE_SQL),
    ("stream_rollup_updates", S.stream_rollup_updates, T.STREAM_ROLLUP_UPDATES_SQL),
    ("stream_revenue_rollup", S.stream_revenue_rollup, T.STREAM_REVENUE_ROLLUP_SQL),
    ("stream_late_gap", T.stream_late_gap, T.STREAM_LATE_GAP_SQL),
    ("watermark_delay_study", T.watermark_delay_study, T.WATERMARK_DELAY_STUDY_SQL),
    ("land_topic_transactions", T.land_topic_transactions, T.LAND_TOPIC_TRANSACTIONS_SQL),
    ("versioned_fresh_start", S.versioned_fresh_start, T.VERSIONED_FRESH_START_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder_name, name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_matches_sql(job(spark, folder), sql, folder, ["txn_messages"])
