"""Land a topic continuously as typed transactions, without messages that were sent again.

A message is a copy when an equal one was landed at most ten minutes before it, by
broker time. Later ones count as new transactions. So only what was landed in the last
ten minutes has to be remembered, as checksums of payloads.

Copies are found by rounds: the first message of every payload is landed, then the
first that comes ten minutes after it, and so on until none is left. Tasks reduce
equal payloads before they are shuffled, so one sent over and over is no hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revwatch.functions.codec import decode_transactions
from revwatch.operators.landing import POSITION, decoded_nothing
from revwatch.sources.versions import CarriedTable, write_version

COPY_SECONDS = 10 * 60


def _micros_after(time: Column, seconds: int) -> Column:
    return F.unix_micros(time) + seconds * 1_000_000


def first_messages(messages: DataFrame, landed: DataFrame | None, seconds: int = COPY_SECONDS) -> list[DataFrame]:
    """Positions to land, in rounds: ``digest`` and the fields of ``POSITION``.

    ``messages`` has the same columns; ``landed`` has the ``digest`` and
    ``timestamp`` of messages landed before. The result's parts are persisted.
    """
    def after(rows: DataFrame, last: DataFrame, keep_new: bool) -> DataFrame:
        """Rows that come too late to be copies of the last landed message."""
        joined = rows.join(last.select("digest", F.col("timestamp").alias("last")), "digest", "left" if keep_new else "inner")
        late = F.unix_micros("timestamp") > _micros_after(F.col("last"), seconds)
        return joined.where(F.col("last").isNull() | late).drop("last")

    rows, rounds = messages if landed is None else after(messages, landed, True), []
    while True:
        first = rows.groupBy("digest").agg(F.min(F.struct(*POSITION)).alias("at")).select("digest", "at.*").persist()
        if first.isEmpty():
            first.unpersist()
            return rounds
        rounds.append(first)
        rows = after(rows, first, False)


def start_landing(messages: DataFrame, root: str, checkpoint: str, seconds: int = COPY_SECONDS,
                  trigger: dict | None = None) -> StreamingQuery:
    """Land a stream of messages (``value`` and position); read the table with :func:`read_landed`."""
    remembered = CarriedTable(f"{root}/remembered")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        decoded = decode_transactions(batch.withColumn("digest", F.sha2("value", 256)), keep=["partition", "offset", "timestamp", "digest"])
        decoded = decoded.where(~decoded_nothing()).persist()
        before = remembered.before(spark, batch_id)
        rounds = first_messages(decoded.select("digest", *POSITION), before, seconds)
        try:
            kept = reduce(DataFrame.unionByName, rounds, decoded.select("digest", *POSITION).limit(0))
            write_version(decoded.join(kept.select("partition", "offset"), ["partition", "offset"], "left_semi").select(
                "partition", "offset", "timestamp", *[c for c in decoded.columns if c not in (*POSITION, "digest")]), f"{root}/transactions", batch_id)
            known = kept.select("digest", "timestamp")
            known = known if before is None else known.unionByName(before)
            now = decoded.agg(F.max(F.unix_micros("timestamp"))).first()[0]
            recent = _micros_after(F.col("timestamp"), seconds) >= F.lit(now or 0)
            remembered.write(known.where(recent).groupBy("digest").agg(F.max("timestamp").alias("timestamp")), batch_id)
        finally:
            for part in (*rounds, decoded):
                part.unpersist()

    return (
        messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """All transactions landed so far."""
    return spark.read.parquet(f"{root}/transactions").drop("batch")
