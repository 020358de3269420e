"""Watermark behaviour: a hand trace through a real stream and the batch form."""

import datetime as dt

from pyspark.sql import functions as F

from revwatch.operators.lateness import finalized_rollup, lateness, watermark_trace
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.sources.sinks import start_parquet_sink
from revwatch.streaming.monitor import await_all
from revwatch.streaming.rollup import watermarked_rollup

D0 = dt.datetime(2024, 1, 1)


def t(mm, ss=0):
    return D0 + dt.timedelta(minutes=mm, seconds=ss)


# (batch, minute, second, amount): amounts are powers of two, so a total shows its rows.
TRACE = [
    (0, 0, 30, 1.0), (0, 2, 0, 2.0), (0, 10, 0, 4.0),
    (1, 1, 0, 8.0),
    (2, 1, 30, 16.0), (2, 5, 59, 64.0), (2, 6, 30, 32.0),
    (3, 15, 0, 128.0),
]
EXPECTED_FINAL = {(t(0), 9.0), (t(2), 2.0), (t(6), 32.0), (t(10), 4.0)}


def _trace_df(spark):
    rows = [(b, f"id{i}", "ACC", "src", a, t(m, s)) for i, (b, m, s, a) in enumerate(TRACE)]
    return spark.createDataFrame(
        rows, "batch_no long, transaction_id string, account_id string, source_system string, "
              "amount double, event_time timestamp")


def test_stream_finalizes_the_hand_trace(spark, scratch):
    df = _trace_df(spark)
    stage_batches(df, "batch_no", f"{scratch}/src", f"{scratch}/staging")
    stream = replay_stream(spark, f"{scratch}/src", df.schema)
    q = start_parquet_sink(watermarked_rollup(stream), f"{scratch}/out", f"{scratch}/ck",
                           trigger={"availableNow": True})
    await_all([q], 300)
    got = {(r["window"]["start"], r["total_amount"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == EXPECTED_FINAL


def test_batch_form_matches_the_hand_trace(spark):
    rep = lateness(_trace_df(spark), "batch_no")
    got = {(r["window"]["start"], r["total_amount"]) for r in finalized_rollup(rep).collect()}
    assert got == EXPECTED_FINAL
    dropped = {r["amount"] for r in rep.dropped().collect()}
    assert dropped == {16.0, 64.0}
    trace = {r["batch_no"]: r for r in watermark_trace(rep).collect()}
    assert trace[0]["late_cutoff"] is None and trace[1]["late_cutoff"] is None
    assert trace[2]["late_cutoff"] == t(7) and trace[2]["dropped_rows"] == 2
    assert trace[3]["watermark"] == t(12)


def test_rollup_edge_cases(spark):
    from revwatch.operators.rollup import windowed_rollup

    rows = [
        ("dup", "A", "s", 10.0, "USD", t(0, 1)),
        ("dup", "A", "s", 10.0, "USD", t(0, 2)),
        (None, "A", "s", 5.0, "EUR", t(0, 3)),
        ("n1", "B", "s", None, "USD", t(0, 4)),
        ("n2", "B", "s", None, "USD", t(0, 5)),
        ("k1", None, "s", 1.0, "USD", t(0, 6)),
        ("k2", "C", None, 1.0, "USD", t(0, 7)),
        ("nt", "A", "s", 99.0, "USD", None),
        ("nan", "D", "s", float("nan"), "USD", t(0, 8)),
        ("nan2", "D", "s", 3.0, "USD", t(0, 9)),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, source_system string, "
                                     "amount double, currency string, event_time timestamp")
    out = {(r["account_id"], r["source_system"]): r for r in windowed_rollup(df).collect()}
    assert len(out) == 5
    assert out[("A", "s")]["total_amount"] == 25.0 and out[("A", "s")]["txn_count"] == 2
    assert out[("B", "s")]["total_amount"] is None and out[("B", "s")]["txn_count"] == 2
    assert out[(None, "s")]["aggregation_id"] is None
    assert out[("C", None)]["aggregation_id"] is None
    assert out[("A", "s")]["aggregation_id"] == "A_s_20240101000000"
    import math
    assert math.isnan(out[("D", "s")]["total_amount"])


def test_scorer_sees_rows_the_rollup_drops(spark, scratch):
    from revwatch.streaming.scorer import stateful_scores

    df = _trace_df(spark).withColumn("seq", F.monotonically_increasing_id())
    stage_batches(df, "batch_no", f"{scratch}/src", f"{scratch}/staging")
    stream = replay_stream(spark, f"{scratch}/src", df.schema).withWatermark("event_time", "3 minutes")
    q = (stateful_scores(stream, ["batch_no", "seq"]).writeStream.format("parquet")
         .option("path", f"{scratch}/scores").option("checkpointLocation", f"{scratch}/ck2")
         .trigger(availableNow=True).start())
    await_all([q], 300)
    assert {r["amount"] for r in spark.read.parquet(f"{scratch}/scores").collect()} == {
        a for *_, a in TRACE}
