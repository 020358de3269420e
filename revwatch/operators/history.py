"""Skew-safe running history per key: count and sum of earlier usable amounts.

The spike rule needs, for every row, the count and sum of the usable amounts
of the same key's earlier rows in a given order. A single window
``PARTITION BY key ORDER BY ...`` would put a hot account - a third of all rows
in the worst case - into one task. Instead the history is computed in two
levels:

1. rows are cut into *blocks*: contiguous runs of the order (for example
   ``(load_id, ingest_seq div 2^20)``), so a block holds a bounded number of rows;
2. per (key, block) the usable count and sum are pre-aggregated (partial
   aggregation before the shuffle), and an exclusive running total over the
   key's blocks gives each block's offset - one small row per block;
3. inside each (key, block) partition a running window adds the earlier rows
   of the same block; the block offset is joined on (key, block).

Every shuffle is keyed by (key, block), so a hot key is spread over as many
tasks as it has blocks, and no group larger than one block is held anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revwatch.functions.rules import usable_amount


#: Most blocks that a table is cut into; a larger table has larger blocks.
MOST_BLOCKS = 10_000


def time_blocks(rows: DataFrame, ts_col: str, target_rows: int = 100_000) -> Column:
    """A block expression over a timestamp: consecutive runs of about ``target_rows`` rows each.

    Runs are cut at quantiles of the timestamp, so a burst is split into as many
    blocks as its rows need. Only rows of the same microsecond always stay
    together. A row's run is found by halving the list of cuts.
    """
    micros = F.unix_micros(F.col(ts_col))
    n = rows.agg(F.count(ts_col)).first()[0]
    blocks = min(-(-n // target_rows), MOST_BLOCKS)
    if blocks <= 1:
        return F.lit(0)
    shares = [k / blocks for k in range(1, blocks)]
    found = rows.agg(F.percentile_approx(micros, shares, 10 * blocks)).first()[0]
    cuts = sorted(set(found))
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    halves = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(F.lit(halves), F.lit(0), lambda at, half: at + F.when(
        F.try_element_at(listed, at + half) < micros, half).otherwise(0))


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition matching ``cols`` with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def encoded_keys(df: DataFrame, keys: Sequence[str], prefix: str) -> list[tuple[str, Column]]:
    """Non-NULL stand-ins for grouping keys: a value column and an is-NULL flag.

    Joining on these with a plain equi-join matches NULL with NULL, and - unlike
    a null-safe join condition - lets the join reuse the hash partitioning of
    the side already shuffled by them.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for i, k in enumerate(keys):
        dt = types[k]
        filler = F.lit("") if isinstance(dt, T.StringType) else F.lit(0).cast(dt)
        out.append((f"{prefix}v{i}", F.coalesce(F.col(k), filler)))
        out.append((f"{prefix}n{i}", F.col(k).isNull()))
    return out


def _encoded_blocks(blocks: Sequence[Column], prefix: str) -> list[tuple[str, Column]]:
    """Non-NULL block columns: a NULL block sorts first, as NULL order values do."""
    out = []
    for i, b in enumerate(blocks):
        out.append((f"{prefix}n{i}", b.isNotNull()))
        out.append((f"{prefix}v{i}", F.coalesce(b.cast("bigint"), F.lit(0).cast("bigint"))))
    return out


def running_history(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column],
    amount_col: str = "amount",
    base: DataFrame | None = None,
) -> DataFrame:
    """Add ``prior_count`` (bigint) and ``prior_sum`` (double) to every row.

    ``prior_count``/``prior_sum`` are the count and sum of the usable amounts
    (neither NULL nor NaN) of the same key's rows that come earlier in
    ``order_by``. ``blocks`` are expressions that never decrease along
    ``order_by``; they only bound partition sizes and never change results.

    ``base`` optionally seeds each key with earlier history: a DataFrame with
    the key columns plus ``base_count`` and ``base_sum`` (NULL keys match NULL).

    Plan: the rows are shuffled once, by (key, block), for the in-block
    running window. Block totals come from a narrow second scan with partial
    aggregation, so their shuffle carries one row per block and task. The
    small per-block offsets are joined back on the same non-NULL columns the
    rows are partitioned by, so the rows are never shuffled again (and the
    offsets are broadcast when the optimizer finds them small).
    """
    keys = list(keys)
    kcols = encoded_keys(rows, keys, "_k")
    knames = [n for n, _ in kcols]
    bcols = _encoded_blocks(blocks, "_blk")
    bnames = [n for n, _ in bcols]
    group = knames + bnames
    use = usable_amount(F.col(amount_col))
    x = rows.select(
        "*",
        *[c.alias(n) for n, c in kcols],
        *[c.alias(n) for n, c in bcols],
        F.when(use, F.lit(1)).otherwise(F.lit(0)).alias("_uc"),
        F.when(use, F.col(amount_col)).alias("_ua"),
    )
    before = Window.partitionBy(*group).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scored = x.select(
        "*",
        F.coalesce(F.sum("_uc").over(before), F.lit(0)).alias("_wc"),
        F.coalesce(F.sum("_ua").over(before), F.lit(0.0)).alias("_ws"),
    )

    per_block = x.groupBy(*group).agg(F.sum("_uc").alias("_bc"), F.sum("_ua").alias("_bs"))
    over_blocks = Window.partitionBy(*knames).orderBy(*bnames).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_block.select(
        *group,
        F.coalesce(F.sum("_bc").over(over_blocks), F.lit(0)).alias("_pc"),
        F.coalesce(F.sum("_bs").over(over_blocks), F.lit(0.0)).alias("_ps"),
    )
    if base is not None:
        b = base.select(*[c.alias(n) for n, c in encoded_keys(base, keys, "_k")],
                        "base_count", "base_sum")
        offsets = offsets.join(b, knames, "left").select(
            *group,
            (F.col("_pc") + F.coalesce(F.col("base_count"), F.lit(0))).alias("_pc"),
            (F.col("_ps") + F.coalesce(F.col("base_sum"), F.lit(0.0))).alias("_ps"),
        )

    joined = scored.join(offsets, group, "inner")
    return joined.select(
        *[F.col(c) for c in rows.columns],
        (F.col("_pc") + F.col("_wc")).cast("bigint").alias("prior_count"),
        (F.col("_ps") + F.col("_ws")).alias("prior_sum"),
    )


def idle_history(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column],
    time_col: str,
    gap_seconds: int,
    amount_col: str = "amount",
) -> DataFrame:
    """As :func:`running_history`, but a key forgets its history after each idle gap.

    A gap opens when more than ``gap_seconds`` of ``time_col`` separate a row
    from the key's previous row in ``order_by``. Gaps cut a block into parts,
    and only its first part can continue history from earlier blocks. So one
    small row per block - its outer times and the history of its last part -
    is enough to work out what each block starts with, and the rows are only
    ever partitioned by (key, block).
    """
    kcols, bcols = encoded_keys(rows, keys, "_k"), _encoded_blocks(blocks, "_blk")
    knames, bnames = [n for n, _ in kcols], [n for n, _ in bcols]
    group = knames + bnames
    use = usable_amount(F.col(amount_col))

    def idle(since: Column, until: Column) -> Column:
        return F.coalesce(F.unix_micros(until) - F.unix_micros(since) > gap_seconds * 1_000_000, F.lit(False))

    in_block = Window.partitionBy(*group).orderBy(*order_by)
    parts = rows.select(
        "*", *[c.alias(n) for n, c in [*kcols, *bcols]],
        F.when(use, F.lit(1)).otherwise(F.lit(0)).alias("_uc"), F.when(use, F.col(amount_col)).alias("_ua"),
    ).withColumn("_gap", idle(F.lag(time_col).over(in_block), F.col(time_col)).cast("int")).withColumn(
        "_part", F.sum("_gap").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy(*group, "_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    scored = parts.select(
        "*", F.coalesce(F.sum("_uc").over(before), F.lit(0)).alias("_wc"),
        F.coalesce(F.sum("_ua").over(before), F.lit(0.0)).alias("_ws"))

    place = F.struct(*order_by)
    per_block = (
        parts.groupBy(*group, "_part")
        .agg(F.sum("_uc").alias("n"), F.sum("_ua").alias("s"),
             F.min_by(time_col, place).alias("first"), F.max_by(time_col, place).alias("last"))
        .groupBy(*group)
        .agg(F.max_by("n", "_part").alias("n"), F.max_by("s", "_part").alias("s"), F.min_by("first", "_part").alias("first"),
             F.max_by("last", "_part").alias("last"), (F.max("_part") > 0).alias("cut"))
    )
    along = Window.partitionBy(*knames).orderBy(*bnames)
    chained = per_block.withColumn("fresh", idle(F.lag("last").over(along), F.col("first"))).withColumn(
        "run", F.sum((F.col("fresh") | F.col("cut")).cast("int")).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    in_run = Window.partitionBy(*knames, "run").orderBy(*bnames).rowsBetween(Window.unboundedPreceding, 0)
    left = chained.withColumn("n", F.sum("n").over(in_run)).withColumn("s", F.sum("s").over(in_run))
    offsets = left.select(
        *group,
        F.when(~F.col("fresh"), F.lag("n").over(along)).alias("_pc"),
        F.when(~F.col("fresh"), F.lag("s").over(along)).alias("_ps"),
    )
    goes_on = F.col("_part") == 0
    return scored.join(offsets, group).select(
        *rows.columns,
        (F.col("_wc") + F.coalesce(F.when(goes_on, F.col("_pc")), F.lit(0))).cast("bigint").alias("prior_count"),
        (F.col("_ws") + F.coalesce(F.when(goes_on, F.col("_ps")), F.lit(0.0))).alias("prior_sum"),
    )
