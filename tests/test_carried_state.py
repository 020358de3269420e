"""Streams that carry small tables from one micro-batch to the next: silences and landing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revwatch.plans import streams, topic
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.sources.versions import CarriedTable
from revwatch.streaming.landing import read_landed, start_landing
from revwatch.streaming.monitor import await_all
from revwatch.streaming.silence import read_silences, start_silence_watch
from tests.compare import assert_matches_sql

T0 = dt.datetime(2024, 1, 1)
NOW = {"availableNow": True}


def _in_steps(spark, folder, rows, start, steps):
    """Run a query on ``rows`` split by ``batch``, stopped and started again between steps."""
    for low, high in steps:
        stage_batches(rows.where(F.col("batch").between(low, high)), "batch", f"{folder}/source", f"{folder}/staging")
        await_all([start(replay_stream(spark, f"{folder}/source", rows.schema), f"{folder}/out", f"{folder}/log", trigger=NOW)], 300)
    return f"{folder}/out"


def test_each_silence_is_reported_once_and_while_it_lasts(spark, scratch):
    minutes = {"A": [0, 10, 50, 51, 200], "B": [0, 30, 60, 90, 120, 150, 180, 205], "C": [20], None: [230]}
    rows = spark.createDataFrame([(a, T0 + dt.timedelta(minutes=m), m // 40) for a, times in minutes.items() for m in times],
                                 "account_id string, timestamp timestamp, batch int")
    # A is silent after minutes 10, 51 and no more: at 230, exactly 30 minutes have passed since 200.
    want = {("A", 10, 2), ("A", 51, 2), ("C", 20, 1)}
    for name, steps in {"whole": [(0, 9)], "restarted": [(0, 1), (2, 4), (5, 9)]}.items():
        found = read_silences(spark, _in_steps(spark, f"{scratch}/{name}", rows, start_silence_watch, steps)).collect()
        assert sorted((r.account_id, (r.last_seen - T0).seconds // 60, r.messages) for r in found) == sorted(want)
    reported = spark.read.parquet(f"{scratch}/whole/out/silent").where("account_id = 'C'").first()
    assert reported.batch == 1  # minutes 40 to 79: the message of minute 60 shows that C is silent, long before the end


def _plain_landing(rows):
    landed, out = {}, []
    for value, partition, offset, timestamp, _ in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        if value not in landed or timestamp - landed[value] > dt.timedelta(minutes=10):
            landed[value] = timestamp
            out.append((partition, offset))
    return sorted(out)


def test_copies_are_dropped_for_ten_minutes(spark, scratch):
    rows = [(f'{{"transaction_id":"t{k % 7}"}}'.encode(), k % 3, k, T0 + dt.timedelta(seconds=k * k * 7 % 7200)) for k in range(300)]
    rows += [(b"junk", 0, 900, T0), (None, 0, 901, T0)]
    rows = [(*row, (row[3] - T0).seconds // 1000) for row in rows]
    table = spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp, batch int")
    want = _plain_landing([row for row in rows if row[0] not in (None, b"junk")])
    for name, steps in {"whole": [(0, 9)], "restarted": [(0, 3), (4, 9)]}.items():
        landed = read_landed(spark, _in_steps(spark, f"{scratch}/{name}", table, start_landing, steps))
        assert sorted((r.partition, r.offset) for r in landed.collect()) == want
    # What is remembered covers ten minutes, not the whole stream.
    kept = os.listdir(f"{scratch}/whole/out/remembered")
    assert sorted(kept) == ["batch=6", "batch=7"] and spark.read.parquet(f"{scratch}/whole/out/remembered/batch=7").count() <= 7


def test_carried_table_survives_reruns(spark, scratch):
    table = CarriedTable(scratch)
    for batch_id in (0, 1, 1, 1, 2, 2):
        before = table.before(spark, batch_id)
        assert (before.first().n if before else None) == (batch_id - 1 if batch_id else None)
        table.write(spark.createDataFrame([(batch_id,)], "n int"), batch_id)
    assert sorted(os.listdir(scratch)) == ["batch=1", "batch=2"]


@pytest.mark.parametrize("job, sql", [
    (streams.silent_accounts, topic.SILENT_ACCOUNTS_SQL), (streams.checkpoint_open_windows, topic.CHECKPOINT_OPEN_WINDOWS_SQL),
    (streams.versioned_warm_start, topic.VERSIONED_WARM_START_SQL), (streams.stream_land_transactions, topic.LAND_TOPIC_TRANSACTIONS_SQL)])
def test_jobs_over_the_topic(spark, odd, job, sql):
    """All copies in this topic come within ten minutes, so both ways of landing it agree."""
    assert_matches_sql(job(spark, odd), sql, odd, ["txn_messages"])
