"""The spike rule on hand-sized accounts, in batch and in a stream."""

import pytest
from pyspark.sql import functions as F

from revwatch.operators.scoring import score
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming.monitor import await_all
from revwatch.streaming.scorer import stateful_scores

CASES = {
    "first": ([100], []),
    "warmup": ([100, 100, 100, 100, 10000, 100], []),
    "threshold": ([100, 100, 100, 100, 100, 400], []),
    "just_over": ([100, 100, 100, 100, 100, 400.01], [6]),
    "refund": ([100, 100, 100, 100, 100, -1000, 400], [6, 7]),
    "masking": ([100, 100, 100, 100, 100, 10000, 5000], [6]),
    "zero_mean": ([100, -100, 100, -100, 0, 0.01], [6]),
    "null_amount": ([100, 100, 100, 100, 100, None, 1000], [7]),
    "nan_amount": ([100, 100, 100, 100, 100, float("nan"), 1000], [7]),
}


def _rows():
    out = []
    seq = 0
    for acct, (amounts, _) in CASES.items():
        for pos, a in enumerate(amounts, start=1):
            seq += 1
            out.append((acct, f"{acct}-{pos}", None if a is None else float(a), seq, seq % 3))
    return out


SCHEMA = "account_id string, transaction_id string, amount double, seq long, batch_no long"


def _flagged(rows):
    return {r["transaction_id"] for r in rows if r["is_anomaly"] == "true"}


def _expected():
    return {f"{acct}-{p}" for acct, (_, flags) in CASES.items() for p in flags}


@pytest.mark.parametrize("block_bits", [0, 1, 20])
def test_batch_rule(spark, block_bits):
    df = spark.createDataFrame(_rows(), SCHEMA)
    out = score(df, ["seq"], [F.shiftright("seq", block_bits)]).collect()
    assert _flagged(out) == _expected()
    by_id = {r["transaction_id"]: r for r in out}
    assert by_id["first-1"]["running_mean_before"] == 100
    assert abs(by_id["refund-7"]["running_mean_before"] - (-500 / 6)) < 1e-9
    assert by_id["masking-7"]["running_mean_before"] == 1750


def test_stream_rule_matches_batch(spark, scratch):
    df = spark.createDataFrame(_rows(), SCHEMA).withColumn("order_batch", F.col("seq") % 4)
    df = df.withColumn("batch_no", F.col("seq"))
    stage_batches(df, "batch_no", f"{scratch}/src", f"{scratch}/staging")
    stream = replay_stream(spark, f"{scratch}/src", df.schema)
    q = (stateful_scores(stream, ["seq"]).writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    await_all([q], 300)
    out = spark.read.parquet(f"{scratch}/out").collect()
    assert len(out) == len(_rows())
    assert _flagged(out) == _expected()
    assert {r["detected_at"] is not None for r in out} == {True}
