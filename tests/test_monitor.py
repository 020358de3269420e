"""The monitor's fan-out and versioned folders on a small replayed topic."""

import datetime as dt
import os

from pyspark.sql import functions as F

from revwatch.functions.codec import decode_transactions, encode_transactions
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming.monitor import MonitorPaths, await_all, start_monitor

ORDER = ["timestamp", "partition", "offset"]


def _topic(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(60):
        amount = 100.0 if i % 13 else 9000.0
        rows.append((f"t{i}", f"A{i % 2}", "src", amount, "USD", base + dt.timedelta(seconds=20 * i),
                     0, i, base + dt.timedelta(seconds=20 * i + 1), i // 20))
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, source_system string, "
                                     "amount double, currency string, event_time timestamp, partition int, "
                                     "offset long, timestamp timestamp, slice long")
    return encode_transactions(df, keep=["partition", "offset", "timestamp", "slice"])


def _run(spark, scratch, version, feed, split_blocks=None):
    src = f"{scratch}/{version}-src"
    msgs = _topic(spark)
    stage_batches(msgs, "slice", src, f"{scratch}/staging")
    txns = decode_transactions(replay_stream(spark, src, msgs.schema),
                               keep=["partition", "offset", "timestamp"])
    paths = MonitorPaths(f"{scratch}/monitor", version)

    def collect(batch, batch_id):
        batch.write.mode("append").parquet(feed)

    qs = start_monitor(txns, paths, ORDER, carry=["partition", "offset"],
                       trigger={"availableNow": True}, updates_sink=collect,
                       split_blocks=split_blocks)
    assert set(qs) == {"rollup", "alerts", "updates"}
    await_all(qs, 300)
    return paths


def test_fan_out_and_versions(spark, scratch):
    v2 = _run(spark, scratch, "v2", f"{scratch}/feed-v2")
    before = sorted(os.listdir(v2.alerts))
    alerts = spark.read.parquet(v2.alerts)
    assert alerts.count() == 4
    assert alerts.where(F.col("amount") != 9000.0).count() == 0
    assert spark.read.parquet(v2.rollup).count() > 0
    assert spark.read.parquet(f"{scratch}/feed-v2").count() > 0
    v3 = _run(spark, scratch, "v3", f"{scratch}/feed-v3")
    assert v3.alerts != v2.alerts and v3.checkpoint("alerts") != v2.checkpoint("alerts")
    assert sorted(os.listdir(v2.alerts)) == before
    assert spark.read.parquet(v3.alerts).count() == 4


def test_skew_safe_alerts_option(spark, scratch):
    from revwatch.streaming.batch_scorer import read_batch_alerts

    paths = _run(spark, scratch, "v9", f"{scratch}/feed-v9",
                 split_blocks=lambda _: [F.floor(F.unix_micros("timestamp") / 60_000_000)])
    assert sorted(os.listdir(f"{paths.alerts}/state/changes")) == ["batch=0", "batch=1", "batch=2"]
    got = read_batch_alerts(spark, paths.alerts)
    assert got.count() == 4
    assert got.where(F.col("amount") != 9000.0).count() == 0
    assert set(got.columns) >= {"partition", "offset", "running_mean_before", "detected_at"}


def test_restarted_monitor_finalizes_each_window_once(spark, scratch):
    msgs, src, paths = _topic(spark), f"{scratch}/restart-src", MonitorPaths(f"{scratch}/restarted")
    for part in (F.col("slice") < 2, F.col("slice") >= 2):
        stage_batches(msgs.where(part), "slice", src, f"{scratch}/staging")
        txns = decode_transactions(replay_stream(spark, src, msgs.schema), keep=["partition", "offset", "timestamp"])
        await_all(start_monitor(txns, paths, ORDER, trigger={"availableNow": True}, alerts=False), 300)
    rollup = spark.read.parquet(paths.rollup)
    # Events end 19:40 past midnight: with 3 minutes of lateness, the windows up to minute 16 are final.
    assert sorted((r.account_id, r.window.start.minute, r.txn_count) for r in rollup.collect()) == [
        (account, minute, 3) for account in ("A0", "A1") for minute in range(0, 16, 2)]
