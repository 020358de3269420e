"""Estimated overlaps of source systems against exact counts."""

from revwatch.operators.overlap import hourly_summaries, source_overlaps
from revwatch.plans import landing
from tests.compare import duck


def _by_pair(frame):
    return {(r.period, str(r.period_start)[:19], r.source_a, r.source_b): (r.shared_accounts, r.shared_transactions) for r in frame.itertuples()}


def test_overlaps_of_landed_rows(spark, odd):
    got = _by_pair(landing.source_overlap(spark, odd).toPandas())
    want = _by_pair(duck(landing.SOURCE_OVERLAP_SQL, odd, ["txn_landing"]))
    assert got.keys() == want.keys()
    for (period, start, a, b), shared in want.items():
        for k in range(2):
            either = want[period, start, a, a][k] + want[period, start, b, b][k] - shared[k]
            assert abs(got[period, start, a, b][k] - shared[k]) <= 0.05 * either


def test_large_sets_and_repeats(spark):
    rows = spark.range(200_000).selectExpr(
        "timestamp'2024-01-01 10:00:00' + make_interval(0, 0, 0, 0, int(id % 2), 0, 0) event_time", "if(id % 4 < 2, 'a', 'b') source_system",
        "cast(id % 60000 as string) account_id", "cast(null as string) transaction_id")
    once, twice = (source_overlaps(hourly_summaries(r)).toPandas() for r in (rows, rows.union(rows)))
    assert _by_pair(once) == _by_pair(twice)
    day = _by_pair(once)["day", "2024-01-01 00:00:00", "a", "b"]
    exact = len({i % 60000 for i in range(200_000) if i % 4 < 2} & {i % 60000 for i in range(200_000) if i % 4 >= 2})
    assert abs(day[0] - exact) <= 0.05 * 60_000 and day[1] == 0
