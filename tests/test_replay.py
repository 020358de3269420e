"""Replayed batches are read one per trigger, from several files each."""

import os
from collections import Counter

from pyspark.sql import functions as F

from revwatch.sources import replay
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming.monitor import await_all


def test_each_trigger_reads_one_whole_batch(spark, scratch):
    rows = [(b, k) for b, n in ((0, 50), (1, 1), (7, 50), (3, 200)) for k in range(n)]
    df = spark.createDataFrame(rows, "batch long, k long")
    source, seen = f"{scratch}/source", []

    def run():
        query = (replay_stream(spark, source, df.schema, files=3).writeStream
                 .foreachBatch(lambda batch, _: seen.append(Counter(r.batch for r in batch.collect())))
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
        await_all([query], 300)

    assert stage_batches(df.where("batch < 3"), "batch", source, f"{scratch}/staging", files=3) == [0, 1]
    run()
    assert stage_batches(df.where("batch >= 3"), "batch", source, f"{scratch}/staging", files=3) == [3, 7]
    run()
    assert seen == [{0: 50}, {1: 1}, {3: 200}, {7: 50}]
    assert len([f for f in os.listdir(source) if f.endswith(".parquet")]) == 12


def test_files_follow_the_largest_batch(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    assert replay.files_needed(spark.range(100).selectExpr("id", "if(id < 75, 0, id) batch"), "batch") == 8
    assert replay.files_needed(spark.range(0).withColumn("batch", F.lit(1)), "batch") == replay.FILES_PER_BATCH
