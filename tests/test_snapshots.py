"""Readers see the windows and alerts of a micro-batch together, also around a crash."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revwatch.plans import streams, topic
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming import snapshots
from revwatch.streaming.monitor import await_all
from revwatch.streaming.snapshots import Snapshots, read_progress, start_snapshots
from tests.compare import assert_matches_sql

T0 = dt.datetime(2024, 1, 1)
OUTPUT = ["offset", "account_id", "amount", "running_mean_before"]


def _start(spark, folder, rows):
    stream = replay_stream(spark, f"{folder}/source", rows.schema)
    return start_snapshots(stream, f"{folder}/tables", f"{folder}/log", ["offset"], lambda _: [F.col("offset")], OUTPUT,
                           trigger={"availableNow": True})


@pytest.fixture()
def transactions(spark):
    rows = [(i, f"t{i}", f"A{i % 2}", "s", 9000.0 if i % 13 == 12 else 100.0, T0 + dt.timedelta(seconds=20 * i), i // 12) for i in range(72)]
    return spark.createDataFrame(rows, "offset long, transaction_id string, account_id string, source_system string, amount double, "
                                       "event_time timestamp, slice long")


def test_a_crash_between_the_tables_shows_neither(spark, scratch, transactions, monkeypatch):
    for run in ("whole", "broken"):
        stage_batches(transactions, "slice", f"{scratch}/{run}/source", f"{scratch}/{run}/staging")
    await_all([_start(spark, f"{scratch}/whole", transactions)], 300)
    whole = Snapshots(spark, f"{scratch}/whole/tables")

    write_windows = snapshots._write_windows

    def crash(tables, batch, batch_id, lateness):
        if batch_id == 3:
            raise OSError("made-up failure of the storage")
        write_windows(tables, batch, batch_id, lateness)

    monkeypatch.setattr(snapshots, "_write_windows", crash)
    with pytest.raises(Exception, match="made-up failure"):
        await_all([_start(spark, f"{scratch}/broken", transactions)], 300)
    broken = Snapshots(spark, f"{scratch}/broken/tables")
    assert broken.published() == 2 and whole.published() == 5
    assert spark.read.parquet(f"{broken.root}/alerts").where("batch = 3").count() > 0
    for table in ("alerts", "windows"):
        assert broken.read(table).drop("batch_timestamp").exceptAll(whole.read(table, upto=2).drop("batch_timestamp")).count() == 0
        assert broken.read(table).count() == whole.read(table, upto=2).count()

    monkeypatch.undo()
    await_all([_start(spark, f"{scratch}/broken", transactions)], 300)
    assert read_progress(broken).collect() == read_progress(whole).collect()
    # Events end 23:40 past midnight. The last micro-batch starts with a watermark of 19:40 - 3 minutes.
    assert sorted((r.account_id, r.window.start.minute, r.txn_count) for r in broken.read("windows").collect()) == [
        (account, minute, 3) for account in ("A0", "A1") for minute in range(0, 16, 2)]
    assert sorted(r.offset for r in broken.read("alerts").collect()) == [12, 25, 38, 51, 64]


def test_no_task_holds_a_table_of_intervals_for_each_shuffle_partition(spark, scratch, transactions, monkeypatch):
    plans, write = {}, snapshots.write_version

    def noted(rows, root, batch_id):
        plans[os.path.basename(root)] = rows._jdf.queryExecution().executedPlan().toString()
        return write(rows, root, batch_id)

    monkeypatch.setattr(snapshots, "write_version", noted)
    stage_batches(transactions.where("slice = 0"), "slice", f"{scratch}/source", f"{scratch}/staging")
    await_all([_start(spark, scratch, transactions)], 300)
    assert "HashAggregate" in plans["intervals"] and "Coalesce" not in plans["intervals"]
    files = [f for f in os.listdir(f"{scratch}/tables/intervals/batch=0") if f.endswith(".parquet")]
    assert len(files) == 1


def test_snapshots_of_the_topic(spark, odd):
    assert_matches_sql(streams.monitor_common_snapshot(spark, odd), topic.MONITOR_COMMON_SNAPSHOT_SQL, odd, ["txn_messages"])
