"""The two-level running history equals a plain running window, for any blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revwatch.functions.rules import usable_amount
from revwatch.operators.history import idle_history, running_history, time_blocks


def _plain(df, keys, order_by):
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    use = usable_amount(F.col("amount"))
    return df.select(
        "ingest_seq",
        F.coalesce(F.sum(F.when(use, 1).otherwise(0)).over(w), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(use, F.col("amount"))).over(w), F.lit(0.0)).alias("s"),
    )


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_history_equals_plain_window(spark, odd, bits):
    rows = spark.read.parquet(f"{odd}/txn_landing.parquet")
    order = ["load_id", "ingest_seq"]
    got = running_history(rows, ["account_id"], order,
                          [F.col("load_id"), F.shiftright("ingest_seq", bits)])
    exp = _plain(rows, ["account_id"], order)
    j = got.join(exp, "ingest_seq")
    assert j.count() == rows.count()
    bad = j.where((F.col("prior_count") != F.col("n")) |
                  (F.abs(F.col("prior_sum") - F.col("s")) > 1e-6 * (1 + F.abs(F.col("s")))))
    assert bad.count() == 0


@pytest.mark.parametrize("bits", [0, 2, 20])
def test_idle_history_equals_plain_windows_over_sessions(spark, odd, bits):
    rows = spark.read.parquet(f"{odd}/txn_landing.parquet")
    order = ["load_id", "ingest_seq"]
    got = idle_history(rows, ["account_id"], order,
                       [F.col("load_id"), F.shiftright("ingest_seq", bits)], "ingest_time", 1800)
    w = Window.partitionBy("account_id").orderBy(*order)
    gap = F.coalesce(
        (F.unix_micros("ingest_time") - F.unix_micros(F.lag("ingest_time").over(w))) > 1800 * 10**6,
        F.lit(False)).cast("int")
    sessions = rows.withColumn("g", gap).withColumn("sess", F.sum("g").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sessions.agg(F.max("sess")).first()[0] >= 1
    j = got.join(_plain(sessions, ["account_id", "sess"], order), "ingest_seq")
    assert j.count() == rows.count()
    bad = j.where((F.col("prior_count") != F.col("n")) |
                  (F.abs(F.col("prior_sum") - F.col("s")) > 1e-6 * (1 + F.abs(F.col("s")))))
    assert bad.count() == 0


@pytest.mark.parametrize("target", [1, 50, 10**9])
def test_history_over_time_blocks_equals_plain_window(spark, odd, target):
    rows = spark.read.parquet(f"{odd}/txn_landing.parquet")
    order = ["ingest_time", "ingest_seq"]
    got = running_history(rows, ["account_id"], order, [time_blocks(rows, "ingest_time", target)])
    exp = _plain(rows, ["account_id"], order)
    j = got.join(exp, "ingest_seq")
    assert j.count() == rows.count()
    bad = j.where((F.col("prior_count") != F.col("n")) |
                  (F.abs(F.col("prior_sum") - F.col("s")) > 1e-6 * (1 + F.abs(F.col("s")))))
    assert bad.count() == 0


def test_a_burst_is_cut_into_blocks_of_bounded_size(spark):
    """9,000 rows within a second, 1,000 over the 100 days around it, and some without a time."""
    second = F.when(F.col("id") < 9000, 50 * 86400 + F.col("id") / 9000).when(F.col("id") < 10_000, (F.col("id") - 9000) * 8640)
    rows = spark.range(10_010).select("id", F.timestamp_micros((second * 1_000_000).cast("long")).alias("at"))
    blocks = rows.withColumn("block", time_blocks(rows, "at", 500)).groupBy("block").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")).orderBy("block").collect()
    assert len(blocks) == 20 and max(b.n for b in blocks) <= 600
    assert all(a.last < b.first for a, b in zip(blocks, blocks[1:]))
