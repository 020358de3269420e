"""Compaction and upsert on hand-made rows with NULL and NaN identities."""

import datetime as dt
import math
import os

from revwatch.operators.compaction import first_alerts, latest_per_key, upsert_latest
from revwatch.plans.history import ALERT_COLUMNS, compact_alert_table
from revwatch.sources.sinks import rewrite_table, start_parquet_sink

T0 = dt.datetime(2026, 3, 1, 12, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


ALERTS = "account_id string, transaction_id string, amount double, running_mean_before double, " \
         "is_anomaly string, detected_at timestamp"


def test_first_alerts_identity_and_earliest_write(spark):
    nan = float("nan")
    rows = [
        ("A", "t1", 900.0, 100.0, "true", at(5)),
        ("A", "t1", 900.0, 100.0, "true", at(1)),   # same alert written earlier
        ("A", "t1", 900.0, 100.0, "true", at(9)),
        ("A", "t1", 900.0, 101.0, "true", at(2)),   # other baseline: another alert
        (None, "t2", 500.0, nan, "true", at(4)),
        (None, "t2", 500.0, nan, "true", at(3)),    # NULL and NaN match themselves
        ("B", None, 700.0, 0.0, "true", at(7)),
    ]
    out = first_alerts(spark.createDataFrame(rows, ALERTS)).collect()
    assert len(out) == 4
    by = {(r["account_id"], r["transaction_id"], r["running_mean_before"] if not
           (isinstance(r["running_mean_before"], float) and math.isnan(r["running_mean_before"]))
           else "nan"): r for r in out}
    assert by[("A", "t1", 100.0)]["detected_at"] == at(1)
    assert by[("A", "t1", 101.0)]["detected_at"] == at(2)
    assert by[(None, "t2", "nan")]["detected_at"] == at(3)
    assert by[("B", None, 0.0)]["is_anomaly"] == "true"


def test_alert_table_is_compacted_in_place_or_to_a_target(spark, scratch):
    table = f"{scratch}/alerts"
    rows = [("A", "t1", 900.0, 100.0, "true", at(5)), ("A", "t1", 900.0, 100.0, "true", at(1)), (None, "t2", 500.0, 0.0, "true", at(4))]
    spark.createDataFrame(rows, ALERTS).write.parquet(table)
    out = compact_alert_table(spark, table, f"{scratch}/compacted")
    assert out.columns == ALERT_COLUMNS and {tuple(r) for r in out.collect()} == set(rows[1:])
    assert spark.read.parquet(f"{scratch}/compacted").count() == 2 and spark.read.parquet(table).count() == 3
    out = compact_alert_table(spark, table)
    assert {tuple(r) for r in out.collect()} == set(rows[1:]) and spark.read.parquet(table).count() == 2
    aside = [f for f in os.listdir(scratch) if f.startswith("alerts-")]
    assert len(aside) == 1 and spark.read.parquet(f"{scratch}/{aside[0]}").count() == 3


ROLLUP = "window struct<start:timestamp,end:timestamp>, account_id string, source_system string, " \
         "total_amount double, txn_count long, aggregation_id string, batch_timestamp timestamp"


def _w(m):
    return (at(m), at(m + 2))


def test_latest_per_key_and_upsert(spark):
    existing = spark.createDataFrame([
        (_w(0), "A", "s", 10.0, 1, "A_s_x", at(3)),
        (_w(0), "A", "s", 10.0, 1, "A_s_x", at(3)),       # exact repeat
        (_w(0), "A", "s", 25.0, 2, "A_s_x", at(60)),      # re-emitted later
        (_w(0), None, "s", 5.0, 1, None, at(4)),
        (_w(2), "A", None, None, 0, None, at(5)),
    ], ROLLUP)
    latest = {(r["account_id"], r["source_system"]): r for r in latest_per_key(existing).collect()}
    assert len(latest) == 3 and latest[("A", "s")]["total_amount"] == 25.0

    fresh = spark.createDataFrame([
        (_w(0), None, "s", 7.0, 2, None, at(90)),
        (_w(4), "C", "s", 1.0, 1, "C_s_y", at(90)),
    ], ROLLUP)
    merged = {(r["window"]["start"], r["account_id"], r["source_system"]): r
              for r in upsert_latest(existing, fresh).collect()}
    assert len(merged) == 4
    assert merged[(at(0), None, "s")]["total_amount"] == 7.0      # fresh replaces old
    assert merged[(at(0), "A", "s")]["total_amount"] == 25.0      # latest existing kept
    assert merged[(at(2), "A", None)]["txn_count"] == 0
    assert merged[(at(4), "C", "s")]["batch_timestamp"] == at(90)


def test_streams_go_on_after_their_table_was_compacted(spark, scratch):
    source, table = f"{scratch}/source", f"{scratch}/table"
    for value in (1, 2):
        spark.createDataFrame([(value,), (value,)], "x long").write.mode("append").parquet(source)
        stream = spark.readStream.schema("x long").parquet(source)
        start_parquet_sink(stream, table, f"{scratch}/log", trigger={"availableNow": True}).awaitTermination()
        compacted = rewrite_table(spark, table, lambda t: t.distinct())
        assert sorted(r.x for r in compacted.collect()) == list(range(1, value + 1))
    assert sorted(r.x for r in spark.read.parquet(table).collect()) == [1, 1, 2, 2]
