"""Topic jobs against straightforward pandas recomputations of the same rules."""

import math

import numpy as np
import pandas as pd
import pytest

from revwatch.plans import topic as T


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    return T.decode_messages(spark, sf001).toPandas()


def _sequential_alerts(pdf):
    pdf = pdf.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
    state = {}
    flagged = {}
    for r in pdf.itertuples():
        key = r.account_id if isinstance(r.account_id, str) else None
        n, s = state.get(key, (0, 0.0))
        a = r.amount
        ok = a is not None and not (isinstance(a, float) and math.isnan(a))
        m = s / n if n > 0 else a
        if ok and n >= 5 and abs(a) > 4 * abs(m):
            flagged[(r.partition, r.offset)] = m
        if ok:
            state[key] = (n + 1, s + a)
    return flagged


def test_backfill_alerts_equal_sequential_scan(spark, sf001, decoded):
    expected = _sequential_alerts(decoded)
    got = T.topic_backfill_alerts(spark, sf001).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert abs(r.running_mean_before - expected[(r.partition, r.offset)]) < 1e-6


def test_stream_alerts_equal_backfill(spark, sf001):
    from revwatch.plans.streams import stream_spike_alerts
    a = T.topic_backfill_alerts(spark, sf001).toPandas()
    b = stream_spike_alerts(spark, sf001).toPandas()
    ka = set(zip(a.partition, a.offset))
    kb = set(zip(b.partition, b.offset))
    assert ka == kb and len(b) == len(ka)


def test_watermark_trace_equals_recount(spark, sf001, decoded):
    d = decoded.copy()
    us = d["timestamp"].astype("datetime64[us]").astype("int64")
    d["interval"] = us // 30_000_000
    et = d["event_time"].astype("datetime64[us]")
    d["et"] = et.astype("int64").where(et.notna(), np.nan)
    per = d.groupby("interval")["et"].max()
    idx = sorted(d["interval"].unique())
    cut = {}
    for i in idx:
        prior = per[[j for j in idx if j <= i - 2]]
        prior = prior.dropna()
        cut[i] = prior.max() - 180_000_000 if len(prior) else None
    wend = (d["et"] // 120_000_000) * 120_000_000 + 120_000_000
    d["dropped"] = [c is not None and not math.isnan(w) and w <= c
                    for w, c in zip(wend, d["interval"].map(cut))]
    got = T.stream_watermark_trace(spark, sf001).toPandas()
    assert len(got) == len(idx)
    exp_dropped = d.groupby("interval")["dropped"].sum()
    got_i = (got["interval_start"].astype("datetime64[us]").astype("int64") // 30_000_000)
    for i, r in zip(got_i, got.itertuples()):
        assert r.dropped_messages == exp_dropped[i]
        assert r.messages == (d["interval"] == i).sum()
    late = T.stream_late_messages(spark, sf001).count()
    assert late == int(d["dropped"].sum())


def test_undecodable_are_exactly_the_all_null_rows(spark, sf001, decoded):
    fields = ["transaction_id", "account_id", "source_system", "amount", "currency", "event_time"]
    expected = decoded[decoded[fields].isna().all(axis=1)]
    got = T.undecodable_messages(spark, sf001).toPandas()
    assert len(got) == len(expected) > 0
    assert set(zip(got.partition, got.offset)) == set(zip(expected.partition, expected.offset))


def test_decode_keeps_every_message(spark, sf001, decoded):
    total = spark.read.parquet(f"{sf001}/txn_messages.parquet").count()
    assert len(decoded) == total


def test_publish_round_trips_landing(spark, sf001):
    from pyspark.sql import functions as F

    from revwatch.functions.codec import decode_transactions

    msgs = T.publish_transactions(spark, sf001)
    back = decode_transactions(msgs).groupBy(*[F.col(c) for c in
        ["transaction_id", "account_id", "source_system", "amount", "currency", "event_time"]]).count()
    land = spark.read.parquet(f"{sf001}/txn_landing.parquet").groupBy(
        "transaction_id", "account_id", "source_system", "amount", "currency", "event_time").count()
    assert back.exceptAll(land).count() == 0 and land.exceptAll(back).count() == 0
