"""The opt-in processing-time idle timeout evicts state; without it state stays.

Processing-time timeouts make Spark keep running no-data batches to expire
state, so these queries run on a processing-time trigger, the test waits until
the sink holds the expected rows, and then stops them.
"""

import time

from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming.scorer import stateful_scores

SCHEMA = "account_id string, transaction_id string, amount double, seq long, batch_no long"


def _batch(b, accounts, amount=100.0):
    return [(a, f"{a}-{b}-{i}", amount, b * 10 + i, b) for a in accounts for i in range(3)]


def _wait_rows(spark, path, n, deadline_s=120):
    end = time.time() + deadline_s
    while time.time() < end:
        try:
            if spark.read.parquet(path).count() >= n:
                return
        except Exception:
            pass
        time.sleep(0.5)
    raise TimeoutError(f"{path} did not reach {n} rows")


def _run(spark, scratch, name, idle_ms, pause_s, stop=False):
    src, staging = f"{scratch}/{name}-src", f"{scratch}/{name}-staging"
    first = _batch(0, "AB") + _batch(1, "AB")
    df = spark.createDataFrame(first, SCHEMA)
    stage_batches(df, "batch_no", src, staging, files=1)
    stream = replay_stream(spark, src, df.schema, files=1)
    sink = (stateful_scores(stream, ["batch_no", "seq"], idle_timeout_ms=idle_ms)
            .writeStream.format("parquet").option("path", f"{scratch}/{name}")
            .option("checkpointLocation", f"{scratch}/{name}-ck")
            .trigger(processingTime="200 milliseconds"))
    q = sink.start()
    out = f"{scratch}/{name}"
    try:
        _wait_rows(spark, out, 12)
        if stop:
            q.stop()
        time.sleep(pause_s)
        # After the pause, account A sends a spike: 1000 against a history of 100s.
        stage_batches(spark.createDataFrame(_batch(2, "A", 1000.0), SCHEMA), "batch_no", src, staging, files=1)
        if stop:
            q = sink.start()
        _wait_rows(spark, out, 15)
    finally:
        q.stop()
    return {r["transaction_id"]: r for r in spark.read.parquet(f"{scratch}/{name}").collect()}


def test_idle_timeout_restarts_warm_up(spark, scratch):
    kept = _run(spark, scratch, "no-timeout", None, 4)
    evicted = _run(spark, scratch, "timeout", 3000, 4)
    spike = "A-2-0"
    assert kept[spike]["is_anomaly"] == "true" and kept[spike]["running_mean_before"] == 100.0
    # Idle for longer than the timeout: A's state was evicted, its warm-up restarts.
    assert evicted[spike]["is_anomaly"] == "false"
    assert evicted[spike]["running_mean_before"] == 1000.0
    assert len(kept) == len(evicted) == 15


def test_stop_longer_than_the_timeout_restarts_warm_up(spark, scratch):
    spike = _run(spark, scratch, "stopped", 30_000, 32, stop=True)["A-2-0"]
    assert (spike["is_anomaly"], spike["running_mean_before"]) == ("false", 1000.0)
