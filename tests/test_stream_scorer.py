"""The streaming scorer on one account larger than an Arrow chunk, split in batches."""

from pyspark.sql import functions as F

from revwatch.operators.scoring import score
from revwatch.sources.replay import replay_stream, stage_batches
from revwatch.streaming import scorer
from revwatch.streaming.monitor import await_all
from revwatch.streaming.scorer import accounts_in_checkpoint, stateful_scores


def test_large_group_matches_batch(spark, scratch):
    n = 25_000
    df = (spark.range(n).select(
        F.col("id").alias("seq"),
        (F.col("id") % 3).alias("batch_no"),
        F.col("id").cast("string").alias("transaction_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.lit("HOT")).alias("account_id"),
        F.when(F.col("id") % 53 == 0, F.lit(50_000.0))
         .when(F.col("id") % 89 == 0, F.lit(float("nan")))
         .otherwise((F.col("id") * 7919) % 1000 / 10.0).alias("amount"),
    ))
    # Rows of later batches come after earlier ones: order by (batch_no, seq).
    order = ["batch_no", "seq"]
    stage_batches(df, "batch_no", f"{scratch}/src", f"{scratch}/staging")
    stream = replay_stream(spark, f"{scratch}/src", df.schema)
    q = (stateful_scores(stream, order).writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    await_all([q], 600)
    got = spark.read.parquet(f"{scratch}/out")
    exp = score(df, order, [F.col("batch_no"), F.shiftright("seq", 10)])
    assert got.count() == n
    j = got.alias("g").join(exp.alias("e"), "transaction_id")
    assert j.count() == n
    assert j.where(F.col("g.is_anomaly") != F.col("e.is_anomaly")).count() == 0
    diff = F.abs(F.col("g.running_mean_before") - F.col("e.running_mean_before"))
    assert j.where(diff > 1e-6).count() == 0
    assert got.where("is_anomaly = 'true'").count() > 100


def test_calls_and_state_rows_follow_buckets_not_accounts(spark, scratch, monkeypatch):
    monkeypatch.setattr(scorer, "BUCKETS", 3, raising=False)
    rows = [(b, k, f"t{b}-{k}", None if k % 50 == 7 else f"A{k % 50}", None if k % 9 == 0 else k + 0.25) for b in range(2) for k in range(300)]
    df = spark.createDataFrame(rows, "batch_no long, seq long, transaction_id string, account_id string, amount double")
    stage_batches(df, "batch_no", f"{scratch}/src", f"{scratch}/staging")
    q = (stateful_scores(replay_stream(spark, f"{scratch}/src", df.schema), ["batch_no", "seq"]).writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    await_all([q], 300)
    past, want = {}, {}
    for _, _, transaction, account, amount in rows:
        n, total = past.get(account, (0, 0.0))
        want[transaction] = total / n if n else amount
        past[account] = (n, total) if amount is None else (n + 1, total + amount)
    assert {r.transaction_id: r.running_mean_before for r in spark.read.parquet(f"{scratch}/out").collect()} == want
    assert {r.account_id: (r.base_count, r.base_sum) for r in accounts_in_checkpoint(spark, f"{scratch}/ck").collect()} == past
    assert spark.read.format("statestore").load(f"{scratch}/ck").count() <= 4  # and one for rows without an account
