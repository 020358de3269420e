"""Late-data reports of the landing stream against DuckDB SQL."""

import os

import pytest

from revwatch.plans import late_data as D
from tests.compare import assert_matches_sql

CASES = [
    ("late_dropped_rows", D.late_dropped_rows, D.LATE_DROPPED_ROWS_SQL),
    ("watermark_trace", D.watermark_trace, D.WATERMARK_TRACE_SQL),
    ("landing_final_rollup", D.landing_final_rollup, D.LANDING_FINAL_ROLLUP_SQL),
    ("landing_latest_updates", D.landing_latest_updates, D.LANDING_LATEST_UPDATES_SQL),
    ("open_windows_at_end", D.open_windows_at_end, D.OPEN_WINDOWS_AT_END_SQL),
    ("rollup_late_gap", D.rollup_late_gap, D.ROLLUP_LATE_GAP_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder_name, name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_matches_sql(job(spark, folder), sql, folder, ["txn_landing"])
