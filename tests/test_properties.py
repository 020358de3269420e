"""Properties on generated rows: decode inverts encode; rollups conserve totals."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revwatch.functions.codec import decode_transactions, encode_transactions
from revwatch.operators.rollup import windowed_rollup

SCHEMA = ("transaction_id string, account_id string, source_system string, amount double, "
          "currency string, event_time timestamp")

text = st.one_of(st.none(), st.text(min_size=0, max_size=8))
amount = st.one_of(st.none(), st.just(float("nan")),
                   st.integers(-2_000_000, 2_000_000).map(lambda c: c / 100))
moment = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1),
                                           max_value=dt.datetime(2100, 1, 1)))
row = st.tuples(text, text, text, amount, text, moment)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, min_size=1, max_size=15))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("i", F.monotonically_increasing_id())
    back = decode_transactions(encode_transactions(df, keep=["i"]), keep=["i", "key"])
    got = {r["i"]: r for r in back.collect()}
    for src in df.collect():
        r = got[src["i"]]
        assert r["key"] == (None if src["account_id"] is None else bytearray(src["account_id"].encode()))
        for c in ("transaction_id", "account_id", "source_system", "currency", "event_time"):
            assert r[c] == src[c], c
        a, b = src["amount"], r["amount"]
        assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["t1", "t2", None]), st.sampled_from(["A", "a", None]),
                          st.sampled_from(["s", None]), st.integers(-10**6, 10**6).map(lambda c: c / 100),
                          st.just("USD"), moment), min_size=1, max_size=30))
def test_rollup_conserves_count_and_sum(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    r = windowed_rollup(df).agg(F.sum("txn_count"), F.sum("total_amount")).first()
    timed = [x for x in rows if x[5] is not None]
    assert (r[0] or 0) == sum(1 for x in timed if x[0] is not None)
    assert abs((r[1] or 0.0) - sum(x[3] for x in timed)) < 1e-6


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]),
                          st.one_of(st.none(), st.just(float("nan")),
                                    st.integers(-10**5, 10**5).map(lambda c: c / 100))),
                min_size=1, max_size=40),
       st.integers(0, 4))
def test_running_history_equals_sequential(spark, rows, bits):
    from revwatch.operators.history import running_history

    data = [(k, a, i, i // 7) for i, (k, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "account_id string, amount double, seq long, grp long")
    got = {r["seq"]: r for r in running_history(
        df, ["account_id"], ["grp", "seq"], [F.col("grp"), F.shiftright("seq", bits)]).collect()}
    state = {}
    for k, a, i, _ in data:
        n, s = state.get(k, (0, 0.0))
        assert got[i]["prior_count"] == n
        assert math.isclose(got[i]["prior_sum"], s, rel_tol=1e-9, abs_tol=1e-6)
        if a is not None and not math.isnan(a):
            state[k] = (n + 1, s + a)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 40 * 60))),
                min_size=1, max_size=40))
def test_lateness_matches_the_rule(spark, rows):
    from revwatch.operators.lateness import lateness

    base = dt.datetime(2024, 1, 1)
    data = [(i, b, None if s is None else base + dt.timedelta(seconds=s)) for i, (b, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, batch long, event_time timestamp")
    dropped = {r["id"] for r in lateness(df, "batch").dropped().collect()}
    expected = set()
    for i, b, t in data:
        if t is None:
            continue
        prior = [u for _, c, u in data if c <= b - 2 and u is not None]
        if prior:
            cutoff = max(prior) - dt.timedelta(minutes=3)
            wstart = base + dt.timedelta(seconds=((t - base).seconds // 120) * 120)
            if wstart + dt.timedelta(minutes=2) <= cutoff:
                expected.add(i)
    assert dropped == expected
