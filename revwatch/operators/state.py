"""Per-account scorer state: the lifetime count and mean of usable amounts.

The state a scorer holds after a set of transactions is an ordinary grouped
aggregate (order does not matter for it), so it is computed with partial
aggregation and never gathers an account's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwatch.functions.rules import usable_amount
from revwatch.operators.history import null_safe_on

STATE_COLUMNS = ("account_id", "running_count", "running_mean")


def state_snapshot(transactions: DataFrame, key: str = "account_id",
                   amount_col: str = "amount") -> DataFrame:
    """One row per key with at least one usable amount: count (double) and mean."""
    return (
        transactions.where(usable_amount(F.col(amount_col)))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("double").alias("running_count"),
            F.avg(amount_col).alias("running_mean"),
        )
    )


def merge_state(saved: DataFrame, transactions: DataFrame, key: str = "account_id",
                amount_col: str = "amount") -> DataFrame:
    """Fold new transactions into saved state (an upsert keyed by account).

    Accounts only in ``saved`` keep their values unchanged; accounts only in
    the transactions get their own count and mean; accounts in both get the
    combined count and mean. A NaN saved mean stays NaN.
    """
    fresh = (
        transactions.where(usable_amount(F.col(amount_col)))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(amount_col).alias("_s"))
    )
    s = saved.select(key, "running_count", "running_mean")
    j = s.join(fresh, null_safe_on(s, fresh, [key]), "full_outer")
    n = F.coalesce(s["running_count"], F.lit(0.0)) + F.coalesce(fresh["_n"].cast("double"), F.lit(0.0))
    mean = (
        F.when(fresh["_n"].isNull(), s["running_mean"])
        .when(s["running_count"].isNull(), fresh["_s"] / fresh["_n"])
        .otherwise((s["running_count"] * s["running_mean"] + fresh["_s"]) / n)
    )
    return j.select(
        F.coalesce(s[key], fresh[key]).alias(key),
        F.when(fresh["_n"].isNull(), s["running_count"]).otherwise(n).alias("running_count"),
        mean.alias("running_mean"),
    )


def state_after_each(transactions: DataFrame, batch_col: str, key: str = "account_id",
                     amount_col: str = "amount") -> DataFrame:
    """The state after every batch: ``batch_col``, the key, ``running_count`` and ``running_mean``.

    A key without rows in a batch keeps its state and is listed again. Rows are
    summed up per key and batch first, so the running totals of a hot key are
    over its batches, not its rows.
    """
    place = Window.orderBy("_batch")
    batches = transactions.select(F.col(batch_col).alias("_batch")).distinct().select(
        "_batch", F.row_number().over(place).alias("_at"), F.count("*").over(Window.partitionBy()).alias("_last"))
    changes = (
        transactions.where(usable_amount(F.col(amount_col)))
        .groupBy(key, F.col(batch_col).alias("_batch"))
        .agg(F.count("*").alias("_n"), F.sum(amount_col).alias("_s"))
        .join(batches, "_batch")
    )
    upto = Window.partitionBy(key).orderBy("_at")
    n, until = F.sum("_n").over(upto), F.lead("_at").over(upto) - 1
    states = changes.select(
        key, n.cast("double").alias("running_count"), (F.sum("_s").over(upto) / n).alias("running_mean"),
        F.sequence(F.col("_at").cast("long"), F.coalesce(until, "_last")).alias("_valid"))
    return states.withColumn("_at", F.explode("_valid")).join(batches, "_at").select(
        F.col("_batch").alias(batch_col), key, "running_count", "running_mean")
