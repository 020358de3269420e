"""Match refunds to the payments they return.

Refunds of one account, currency and size take that group's payments first come, first
served. So the k-th refund that finds a payment takes the k-th payment, and it is enough to
count: a refund finds none exactly when refunds run further ahead of payments than ever
before. Counts and this lead are worked out in blocks of time and joined by a scan over
blocks, so a group as common as a monthly fee is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwatch.functions.codec import TRANSACTION_FIELDS
from revwatch.functions.rules import usable_amount
from revwatch.operators.history import time_blocks
from revwatch.session import checkpoint_root

GROUP = ["account_id", "currency", "size"]


def match_refunds(transactions: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """One row for each refund: its fields, and ``payment_seq`` and ``payment_time`` of its payment, or NULL.

    Rows that agree in all transaction fields are one transaction, known by its least ``seq``.
    """
    checkpoint_root(transactions.sparkSession)
    amount = F.col("amount")
    once = transactions.where(usable_amount(amount) & (amount != 0)).groupBy(*TRANSACTION_FIELDS).agg(F.min(seq).alias("seq"))
    rows = once.select("seq", "account_id", "currency", "amount", "event_time", F.abs("amount").alias("size"),
                       (amount < 0).cast("long").alias("refund")).checkpoint()
    comparable = F.col("account_id").isNotNull() & F.col("currency").isNotNull() & F.col("event_time").isNotNull()
    known = rows.where(comparable)

    block = [*GROUP, "block"]
    upto = Window.partitionBy(*block).orderBy("event_time", "seq")
    counted = known.withColumn("block", time_blocks(known, "event_time")).withColumn("refunds", F.sum("refund").over(upto)).withColumn(
        "payments", F.sum(1 - F.col("refund")).over(upto)).withColumn("lead", F.when(F.col("refund") == 1, F.col("refunds") - F.col("payments")))
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("lead_before", F.max("lead").over(before)).withColumn("lead", F.greatest("lead", "lead_before"))

    along = Window.partitionBy(*GROUP).orderBy("block")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy(*block).agg(F.sum("refund").alias("r"), F.sum(1 - F.col("refund")).alias("p"), F.max("lead").alias("peak"))
    blocks = blocks.withColumn("r_before", F.coalesce(F.sum("r").over(earlier), F.lit(0))).withColumn(
        "p_before", F.coalesce(F.sum("p").over(earlier), F.lit(0)))
    missing = F.max(F.col("r_before") - F.col("p_before") + F.col("peak")).over(earlier)
    blocks = blocks.select(*block, "r_before", "p_before", F.greatest(F.lit(0), F.coalesce(missing, F.lit(0))).alias("missing_before"))

    def missed(lead: str):
        """Refunds so far that found no payment."""
        return F.greatest("missing_before", F.coalesce(F.col("r_before") - F.col("p_before") + F.col(lead), F.lit(0)))

    placed = counted.join(blocks, block).select(
        "seq", *GROUP, "amount", "event_time", "refund", (F.col("p_before") + F.col("payments")).alias("payment_number"),
        F.when(missed("lead") == missed("lead_before"), F.col("r_before") + F.col("refunds") - missed("lead")).alias("takes")).checkpoint()
    payments = placed.where("refund = 0").select(
        *GROUP, F.col("payment_number").alias("takes"), F.col("seq").alias("payment_seq"), F.col("event_time").alias("payment_time"))
    columns = [F.col("seq").alias("refund_seq"), "account_id", "currency", "amount", "event_time"]
    matched = placed.where("refund = 1").join(payments, [*GROUP, "takes"], "left").select(*columns, "payment_seq", "payment_time")
    alone = rows.where((F.col("refund") == 1) & ~comparable).select(
        *columns, F.lit(None).cast("long").alias("payment_seq"), F.lit(None).cast("timestamp").alias("payment_time"))
    return matched.unionByName(alone)
