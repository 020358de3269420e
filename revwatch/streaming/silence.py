"""Report accounts that stop sending, while they are silent.

An account is silent when more than a set time passes after one of its messages
without another. Time is the broker's, so it runs on as long as anyone sends.

Each micro-batch joins its messages to the accounts that are not silent yet. It first
sums them up by spans as long as that time, which no silence fits in, so a hot account is a
row for each span. Accounts whose last message is too long ago are reported and
forgotten. Only the others are written for the next micro-batch, so what is
remembered is bounded by the accounts active in that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revwatch.sources.versions import CarriedTable, write_version

SILENCE_SECONDS = 30 * 60


def activity_until(messages: DataFrame, active: DataFrame | None, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``account_id``, ``last_seen`` and ``messages`` of each stretch of activity, and whether silence followed (``silent``).

    ``active`` holds the stretches that went on before these messages. A stretch
    without account only carries the time on.
    """
    time = F.unix_micros("timestamp")
    span = F.floor(time / (seconds * 1_000_000))
    counted = F.when(F.col("account_id").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    parts = messages.groupBy("account_id", span.alias("span")).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.sum(counted).alias("messages"))
    if active is not None:
        parts = parts.unionByName(active.withColumns({"span": F.lit(None).cast("long"), "first_seen": F.col("last_seen")}))

    def long_after(earlier, later):
        return F.unix_micros(later) - F.unix_micros(earlier) > seconds * 1_000_000

    along = Window.partitionBy("account_id").orderBy("first_seen", "last_seen")
    fresh = F.coalesce(long_after(F.lag("last_seen").over(along), F.col("first_seen")), F.lit(False)).cast("int")
    stretches = parts.withColumn("fresh", fresh).withColumn("stretch", F.sum("fresh").over(along)).groupBy("account_id", "stretch").agg(
        F.max("last_seen").alias("last_seen"), F.sum("messages").alias("messages"))
    now = parts.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    last = F.max("stretch").over(Window.partitionBy("account_id")) == F.col("stretch")
    return stretches.withColumn("last", last).select(
        "account_id", "last_seen", "messages",
        (~F.col("last") | long_after(F.col("last_seen"), F.timestamp_micros(F.lit(now or 0)))).alias("silent"))


def start_silence_watch(transactions: DataFrame, root: str, checkpoint: str, seconds: int = SILENCE_SECONDS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Watch a stream with ``account_id`` and broker ``timestamp``; read its reports with :func:`read_silences`."""
    active = CarriedTable(f"{root}/active")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        seen = batch.select("account_id", "timestamp").persist()
        found = activity_until(seen, active.before(spark, batch_id), seconds).persist()
        try:
            silent = F.col("silent") & F.col("account_id").isNotNull()
            write_version(found.where(silent).select("account_id", "last_seen", "messages", F.current_timestamp().alias("reported_at")),
                          f"{root}/silent", batch_id)
            active.write(found.where(~F.col("silent")).drop("silent"), batch_id)
        finally:
            found.unpersist()
            seen.unpersist()

    return (
        transactions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
    )


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """All silences reported so far: the account, when it was last seen, and its messages since the silence before."""
    return spark.read.parquet(f"{root}/silent").drop("batch")
