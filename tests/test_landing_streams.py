"""Landing streams on the odd tables (NULLs, repeats) equal their batch forms."""

from pyspark.sql import functions as F

from revwatch.plans import landing, late_data, streams
from tests.compare import assert_frames_match


def test_stream_rollup_and_updates_equal_batch_form(spark, odd):
    assert_frames_match(streams.landing_stream_rollup(spark, odd).toPandas(),
                        late_data.landing_final_rollup(spark, odd).toPandas())
    assert_frames_match(streams.landing_stream_updates(spark, odd).toPandas(),
                        late_data.landing_latest_updates(spark, odd).toPandas())


def test_resumed_alert_stream_equals_batch_alerts(spark, odd):
    resumed = streams.landing_resume_alerts(spark, odd, first_loads=24)
    batch = landing.spike_alerts(spark, odd)
    assert resumed.count() == resumed.select("ingest_seq").distinct().count()
    assert_frames_match(resumed.toPandas(), batch.toPandas())
    assert resumed.where(F.col("detected_at").isNull()).count() == 0


def test_stream_publish_sends_every_row_once_across_a_restart(spark, odd):
    from revwatch.functions.codec import decode_transactions
    from revwatch.plans import topic

    fields = ["transaction_id", "account_id", "source_system", "amount", "currency", "event_time"]
    streamed = decode_transactions(streams.stream_publish_transactions(spark, odd), keep=["key"])
    batch = decode_transactions(topic.publish_transactions(spark, odd), keep=["key"])
    assert streamed.count() == spark.read.parquet(f"{odd}/txn_landing.parquet").count()
    assert streamed.select("key", *fields).exceptAll(batch.select("key", *fields)).count() == 0
    assert batch.select("key", *fields).exceptAll(streamed.select("key", *fields)).count() == 0


def test_state_store_scorer_equals_batch_alerts_across_a_restart(spark, odd, scratch):
    from revwatch.plans.streams import ALERT_OUTPUT, AVAILABLE_NOW, LANDING_ORDER, SCORE_INPUT, Replay
    from revwatch.sources.sinks import start_parquet_sink
    from revwatch.streaming.monitor import await_all
    from revwatch.streaming.scorer import stateful_scores, stream_alerts

    r = Replay(spark, scratch, spark.read.parquet(f"{odd}/txn_landing.parquet").select(*SCORE_INPUT), "load_id")
    for part in (F.col("load_id") < 24, F.col("load_id") >= 24):
        r.stage(part)
        flagged = stream_alerts(stateful_scores(r.stream(), LANDING_ORDER, carry=["ingest_seq"]))
        await_all([start_parquet_sink(flagged.select(*ALERT_OUTPUT), f"{scratch}/alerts", f"{scratch}/ck",
                                      trigger=AVAILABLE_NOW)])
    assert_frames_match(spark.read.parquet(f"{scratch}/alerts").toPandas(), landing.spike_alerts(spark, odd).toPandas())


def test_live_landing_folder_reader(spark, odd, scratch):
    from revwatch.sources.tables import read_landing_stream
    from revwatch.streaming.monitor import await_all
    from revwatch.streaming.rollup import watermarked_rollup
    from revwatch.sources.sinks import start_parquet_sink

    rows = spark.read.parquet(f"{odd}/txn_landing.parquet")
    rows.where("load_id < 24").write.parquet(f"{scratch}/landing")
    stream = read_landing_stream(spark, f"{scratch}/landing", rows.schema, max_files_per_trigger=2)
    q = start_parquet_sink(watermarked_rollup(stream), f"{scratch}/out", f"{scratch}/ck",
                           trigger={"availableNow": True})
    await_all([q], 300)
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() > 0
    final_wm = rows.where("load_id < 24").agg(
        F.max("event_time") - F.expr("INTERVAL 3 MINUTES")).first()[0]
    assert out.agg(F.max("window.end")).first()[0] <= final_wm
    assert out.count() == out.select("window", "account_id", "source_system").distinct().count()
