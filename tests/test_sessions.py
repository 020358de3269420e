"""Sessions of activity, in batch and as a stream."""

import datetime as dt

from revwatch.operators.sessions import activity_sessions, streamed_sessions
from revwatch.plans import landing
from revwatch.sources.replay import replay_stream, stage_batches
from tests.compare import assert_frames_match, assert_matches_sql

T0 = dt.datetime(2024, 1, 1)
ROWS = "account_id string, transaction_id string, source_system string, amount double, event_time timestamp, batch int"


def test_a_late_row_joins_two_sessions(spark):
    def sessions(*minutes):
        rows = spark.createDataFrame([("A", "t", "s", 1.0, T0 + dt.timedelta(minutes=m), 0) for m in minutes], ROWS)
        return [((r.session_start - T0).seconds // 60, (r.session_end - T0).seconds // 60, r.txn_count)
                for r in activity_sessions(rows).orderBy("session_start").collect()]

    assert sessions(0, 10, 70, 71) == [(0, 10, 2), (70, 71, 2)]
    assert sessions(0, 10, 70, 71, 40) == [(0, 71, 5)]  # breaks of exactly 30 minutes end nothing


def test_sessions_of_landed_rows(spark, odd):
    assert_matches_sql(landing.account_sessions(spark, odd), landing.ACCOUNT_SESSIONS_SQL, odd, ["txn_landing"])


def test_streamed_sessions_equal_those_in_batch(spark, scratch):
    rows = spark.createDataFrame(
        [("ABC"[k % 3] if k % 7 else None, f"t{k}" if k % 5 else None, f"s{k % 2}", float(k),
          T0 + dt.timedelta(minutes=k * k % 1000, seconds=k), k % 4) for k in range(200)], ROWS)
    stage_batches(rows, "batch", f"{scratch}/source", f"{scratch}/staging")
    stream = streamed_sessions(replay_stream(spark, f"{scratch}/source", rows.schema), "2 days")

    def latest(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{scratch}/sessions/batch={batch_id}")

    query = stream.writeStream.outputMode("complete").foreachBatch(latest).option("checkpointLocation", f"{scratch}/log").trigger(availableNow=True).start()
    assert query.awaitTermination(200)
    streamed = spark.read.parquet(f"{scratch}/sessions/batch=3")
    assert_frames_match(streamed.toPandas(), activity_sessions(rows).toPandas())
