"""Compaction and upsert of the append-only result tables.

A streaming sink only appends, so over time the rollup table gathers
provisional rows, exact repeats and re-emitted keys, and the alert table
gathers repeats. These operators reduce each to one row per key with built-in
partial aggregates (``max_by``/``min_by``), so a hot key is pre-aggregated in
every task before the shuffle and no key's rows are ever collected together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_KEY = ("window", "account_id", "source_system")
ALERT_KEY = ("account_id", "transaction_id", "amount", "running_mean_before")


def latest_per_key(table: DataFrame, keys: Sequence[str] = ROLLUP_KEY,
                   stamp_col: str = "batch_timestamp") -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the greatest stamp."""
    cols = table.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (
        table.groupBy(*keys)
        .agg(F.max_by(row, F.col(stamp_col)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def first_alerts(alerts: DataFrame, keys: Sequence[str] = ALERT_KEY,
                 stamp_col: str = "detected_at") -> DataFrame:
    """One row per alert identity with its earliest write time.

    NaN matches NaN and NULL matches NULL in the identity, as in any Spark
    grouping.
    """
    return alerts.groupBy(*keys).agg(
        F.min_by(F.col("is_anomaly"), F.col(stamp_col)).alias("is_anomaly"),
        F.min(stamp_col).alias(stamp_col),
    )


def upsert_latest(existing: DataFrame, fresh: DataFrame, keys: Sequence[str] = ROLLUP_KEY,
                  stamp_col: str = "batch_timestamp") -> DataFrame:
    """Merge ``fresh`` rows into ``existing``: a key present in ``fresh`` takes
    the fresh row; other keys keep their latest existing row.

    Written as one grouped aggregate over the union, ranked by (source,
    stamp), instead of an anti-join plus union: one shuffle, map-side
    combined.
    """
    cols = existing.columns
    tagged = existing.select(*cols, F.lit(0).alias("_src")).unionByName(
        fresh.select(*cols, F.lit(1).alias("_src"))
    )
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(F.col("_src"), F.col(stamp_col))
    return (
        tagged.groupBy(*keys)
        .agg(F.max_by(row, rank).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )
