"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import os
import re

from revwatch.plans import landing, topic


@contextlib.contextmanager
def no_broadcast_no_aqe(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorer_never_groups_rows_by_account_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    with no_broadcast_no_aqe(spark):
        plan = _plan(landing.transaction_scores(spark, folder))
    lines = plan.splitlines()
    row_windows = [ln for ln in lines if "Window [" in ln and "ingest_seq" in ln]
    assert row_windows, plan
    for ln in row_windows:
        spec = re.search(r"windowspecdefinition\(([^)]*)\)", ln).group(1)
        assert "_blkv" in spec, ln
    assert not any("hashpartitioning(account_id" in ln for ln in lines)
    # Rows once by (account, block); per-block totals and offsets on the same keys.
    assert sum("Exchange hashpartitioning(_kv0" in ln and "_blkv1" in ln for ln in lines) == 3
    scans = [ln for ln in lines if "FileScan parquet" in ln]
    assert all("source_system" not in s and "event_time" not in s for s in scans)


def test_idle_resets_move_rows_by_account_and_block_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    with no_broadcast_no_aqe(spark):
        lines = _plan(landing.idle_reset_scores(spark, folder)).splitlines()
    # By (account, block): the rows, the narrow copy that block summaries are made from, and the summaries.
    assert sum("Exchange hashpartitioning(_kv0" in ln and "_blkv1" in ln for ln in lines) == 3
    assert sum("Exchange hashpartitioning" in ln for ln in lines) == 4
    assert sum("SortMergeJoin" in ln for ln in lines) == 1


def test_rollup_prunes_and_pushes_down(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(landing.revenue_rollup(spark, folder))
    scan = next(ln for ln in plan.splitlines() if "FileScan parquet" in ln)
    assert "IsNotNull(event_time)" in scan
    assert "currency" not in scan and "ingest_time" not in scan
    assert "partial_sum" in plan


def test_topic_decode_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(topic.topic_account_state(spark, folder))
    scan = next(ln for ln in plan.splitlines() if "FileScan parquet" in ln)
    assert "ReadSchema: struct<value:binary>" in scan
