"""Median and decayed baselines against plain Python over every row's own history."""

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from revwatch.operators.baselines import score_by_decayed_mean, score_by_median, threshold_study
from revwatch.plans import landing
from tests.compare import assert_matches_sql

ROWS = "seq long, account_id string, amount double"


def _check_medians(rows):
    """``rows`` in order: account, amount, prior count, median, flag."""
    histories = {}
    for account, amount, count, median, flag in rows:
        earlier = histories.setdefault(account, [])
        ok = amount is not None and not math.isnan(amount)
        assert count == len(earlier)
        if earlier:
            assert bisect.bisect_left(earlier, median) <= 0.52 * count
            assert count - bisect.bisect_right(earlier, median) <= 0.52 * count
            assert flag == ("true" if ok and count >= 5 and abs(amount) > 4 * abs(median) else "false")
        else:
            assert flag == "false" and (median == amount or not ok)
        if ok:
            bisect.insort(earlier, amount)


def test_medians_of_a_long_rising_history(spark):
    rng = random.Random(1)
    amounts = [None if k % 97 == 0 else float("nan") if k % 89 == 0 else round(rng.gauss(100 + k / 50, 30), 2) for k in range(30_000)]
    rows = spark.createDataFrame([(k, "hot" if k % 10 else None, a) for k, a in enumerate(amounts)], ROWS)
    scored = score_by_median(rows, ["seq"], [F.shiftright("seq", 12)]).orderBy("seq").collect()
    _check_medians([(r.account_id, r.amount, r.prior_count, r.running_median_before, r.is_anomaly) for r in scored])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_medians_of_landed_rows(spark, data_root, name):
    folder = f"{data_root}/{name}"
    order = spark.read.parquet(f"{folder}/txn_landing.parquet").select("ingest_seq", "load_id")
    scored = landing.median_baseline_scores(spark, folder).join(order, "ingest_seq").orderBy("load_id", "ingest_seq").collect()
    assert len(scored) == order.count()
    _check_medians([(r.account_id, r.amount, r.prior_count, r.running_median_before, r.is_anomaly) for r in scored])


def test_one_spike_does_not_hide_the_next(spark):
    rows = spark.createDataFrame([(k, "A", 5000.0 if k in (8, 9) else 10.0) for k in range(12)], ROWS)
    scored = score_by_median(rows, ["seq"], [F.lit(0)])
    assert [r.seq for r in scored.where("is_anomaly = 'true'").orderBy("seq").collect()] == [8, 9]


@pytest.mark.parametrize("decay", [0.98, 0.6])
def test_decayed_means_equal_a_plain_loop(spark, decay):
    rng = random.Random(2)
    amounts = [float("nan") if k % 50 == 0 else round(rng.gauss(0, 1000), 2) for k in range(9000)]
    rows = spark.createDataFrame(list(zip(range(9000), ["A"] * 9000, amounts)), ROWS)
    got = score_by_decayed_mean(rows, ["seq"], [F.shiftright("seq", 10)], decay=decay).orderBy("seq").collect()
    total = weight = 0.0
    for r in got:
        if weight:
            assert r.decayed_mean_before == pytest.approx(total / weight, rel=1e-9, abs=1e-6)
        if not math.isnan(r.amount):
            total, weight = total * decay + r.amount, weight * decay + 1
    with pytest.raises(ValueError):
        score_by_decayed_mean(rows, ["seq"], [F.lit(0)], decay=1.0)


def test_decayed_scores_and_threshold_study_of_landed_rows(spark, odd):
    assert_matches_sql(landing.decayed_baseline_scores(spark, odd), landing.DECAYED_BASELINE_SCORES_SQL, odd, ["txn_landing"])
    assert_matches_sql(landing.alert_threshold_study(spark, odd), landing.ALERT_THRESHOLD_STUDY_SQL, odd, ["txn_landing"])


def test_threshold_study_lists_settings_that_flag_nothing(spark):
    rows = spark.createDataFrame([(0, "A", 1.0)], ROWS)
    got = threshold_study(rows, ["seq"], [F.lit(0)], [2, 3], [5]).collect()
    assert [tuple(r) for r in got] == [(2.0, 5, 0, 0, 0), (3.0, 5, 0, 0, 0)]
