"""Comparison of a finalized rollup with a complete one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("window", "account_id", "source_system")
#: Amounts are whole cents, so a smaller difference is rounding.
ROUNDING = 0.005


def differing_groups(final: DataFrame, complete: DataFrame) -> DataFrame:
    """Window groups whose totals or counts differ between two rollups, with both sides' values.

    NULL keys match each other. A side without the group has NULL values. NULL
    totals equal only NULL, and NaN only NaN.
    """
    a = final.select(*[F.col(k).alias(f"_{k}") for k in KEYS],
                     F.col("total_amount").alias("total_amount_final"), F.col("txn_count").alias("txn_count_final"))
    b = complete.select(*KEYS, F.col("total_amount").alias("total_amount_all"), F.col("txn_count").alias("txn_count_all"))
    total, other = F.col("total_amount_final"), F.col("total_amount_all")
    same_total = total.eqNullSafe(other) | F.coalesce(F.abs(total - other) <= ROUNDING, F.lit(False))
    same_count = F.col("txn_count_final").eqNullSafe(F.col("txn_count_all"))
    return a.join(b, [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in KEYS], "full").filter(~(same_total & same_count)).select(
        *[F.coalesce(k, f"_{k}").alias(k) for k in KEYS],
        "total_amount_final", "txn_count_final", "total_amount_all", "txn_count_all")
