"""Messages dated far ahead close no window, and each interval's messages are counted by kind."""

import datetime as dt
import os

from pyspark.sql import functions as F

from revwatch.functions.codec import decode_transactions
from revwatch.plans import streams, topic
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming import health
from revwatch.streaming.health import read_health, read_held_back, start_health
from revwatch.streaming.monitor import MonitorPaths, await_all, start_monitor
from tests.compare import assert_matches_sql

T0 = dt.datetime(2024, 1, 1)


def _messages(spark, ahead):
    """A made-up topic of one message every 30 seconds, the tenth of them dated ``ahead``."""
    rows = []
    for i in range(40):
        event = T0 + dt.timedelta(seconds=30 * i) + (ahead if i == 10 else dt.timedelta())
        rows.append((f'{{"transaction_id":"t{i}","account_id":"A","source_system":"s","amount":1,"event_time":"{event.isoformat()}"}}',
                     0, i, T0 + dt.timedelta(seconds=30 * i), i // 10))
    rows += [("{}", 0, 40, T0, 0), ('{"account_id":"A"}', 0, 41, T0, 0)]
    return spark.createDataFrame(rows, "value string, partition int, offset long, timestamp timestamp, slice long").withColumn(
        "value", F.col("value").cast("binary"))


def _run(spark, folder, ahead, guard):
    msgs = _messages(spark, ahead)
    stage_batches(msgs, "slice", f"{folder}/source", f"{folder}/staging")
    txns = decode_transactions(replay_stream(spark, f"{folder}/source", msgs.schema), keep=["partition", "offset", "timestamp"])
    now = {"availableNow": True}
    queries = start_monitor(txns, MonitorPaths(folder), ["timestamp"], trigger=now, alerts=False, ahead_seconds=guard)
    await_all([*queries.values(), start_health(txns, f"{folder}/health", f"{folder}/log", trigger=now)], 300)
    return spark.read.parquet(MonitorPaths(folder).rollup).agg(F.sum("txn_count")).first()[0]


def test_one_message_dated_next_year_closes_no_window(spark, scratch):
    ahead = dt.timedelta(days=366)
    usual = _run(spark, f"{scratch}/usual", dt.timedelta(), None)
    assert _run(spark, f"{scratch}/unguarded", ahead, None) < usual
    assert _run(spark, f"{scratch}/guarded", ahead, 60) == usual - 1

    held = read_held_back(spark, f"{scratch}/guarded/health").collect()
    assert [r.transaction_id for r in held] == ["t10"]
    report = read_health(spark, f"{scratch}/guarded/health").orderBy("interval").collect()
    assert len(report) == 40 and [r.held_back for r in report] == [int(i == 10) for i in range(40)]
    assert (report[0].messages, report[0].undecodable, report[0].untimed, report[0].watermark) == (3, 1, 1, T0 - dt.timedelta(minutes=3))
    # However far ahead the message is dated, no figure changes.
    nearer = _run(spark, f"{scratch}/nearer", dt.timedelta(seconds=61), 60)
    assert nearer == usual - 1 and read_health(spark, f"{scratch}/nearer/health").orderBy("interval").collect() == report


def test_no_task_holds_a_table_of_counts_for_each_shuffle_partition(spark, scratch, monkeypatch):
    plans, write = {}, health.write_version

    def noted(rows, root, batch_id):
        plans[os.path.basename(root)] = rows._jdf.queryExecution().executedPlan().toString()
        return write(rows, root, batch_id)

    monkeypatch.setattr(health, "write_version", noted)
    _run(spark, scratch, dt.timedelta(), None)
    assert "HashAggregate" in plans["counts"] and "Coalesce" not in plans["counts"]
    files = [f for f in os.listdir(f"{scratch}/health/counts/batch=0") if f.endswith(".parquet")]
    assert len(files) == 1


def test_health_of_the_topic(spark, odd):
    assert_matches_sql(streams.stream_health(spark, odd), topic.STREAM_HEALTH_SQL, odd, ["txn_messages"])
