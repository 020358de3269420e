"""How much source systems overlap, from small summaries that are stored once and merged at will.

A theta sketch stands for a set of ids. Sketches of hours merge to days, and two of them
intersect, so questions about shared accounts need no second look at the transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Logarithm of the ids that a sketch keeps. Errors are about one percent of the two sets together.
SKETCH_BITS = 14
SETS = {"accounts": "account_id", "transactions": "transaction_id"}


def hourly_summaries(transactions: DataFrame) -> DataFrame:
    """The sets of ids of each hour (``period_start``) and source system, as sketches."""
    known = F.col("event_time").isNotNull() & F.col("source_system").isNotNull()
    return transactions.where(known).groupBy(F.date_trunc("hour", "event_time").alias("period_start"), "source_system").agg(
        *[F.theta_sketch_agg(column, SKETCH_BITS).alias(name) for name, column in SETS.items()])


def daily_summaries(hourly: DataFrame) -> DataFrame:
    """Hourly summaries merged to days."""
    return hourly.groupBy(F.date_trunc("day", "period_start").alias("period_start"), "source_system").agg(
        *[F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in SETS])


def _shared(name: str) -> Column:
    both = F.theta_sketch_estimate(F.theta_intersection(f"a.{name}", f"b.{name}"))
    return F.coalesce(both, F.lit(0)).cast("long").alias(f"shared_{name}")


def source_overlaps(hourly: DataFrame) -> DataFrame:
    """Estimated numbers of ids that two source systems share, by hour and by day; each system is also paired with itself."""
    periods = hourly.withColumn("period", F.lit("hour")).unionByName(daily_summaries(hourly).withColumn("period", F.lit("day")))
    a, b = periods.alias("a"), periods.alias("b")
    same = (F.col("a.period") == F.col("b.period")) & (F.col("a.period_start") == F.col("b.period_start"))
    return a.join(b, same & (F.col("a.source_system") <= F.col("b.source_system"))).select(
        "a.period", "a.period_start", F.col("a.source_system").alias("source_a"), F.col("b.source_system").alias("source_b"),
        *[_shared(name) for name in SETS])
