"""Training shards that each hold the whole corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A row's rank
divided by the size of its source says how far through the source it is, and
sorting all rows by that fraction interleaves the sources in proportion. Equal
cuts of this order are shards whose row counts differ by one at most and whose
sources are mixed alike.

No task ranks a whole source. Ranks come from the counts of narrow hash ranges,
summed up, and a row number within each range; ranges hold ``ROWS_PER_RANGE``
rows on average, however large a source is.

Cases: rows without a source are a source of their own; repeated rows are rows
of their own and take places next to each other; with fewer rows than shards
some shards are empty; texts, null, long or none at all, do not matter; other columns
are kept; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwatch.session import checkpoint_root

SEED = 17
ROWS_PER_RANGE = 20_000


def _unit(h: Column) -> Column:
    """A hash as a fraction of its range, below one."""
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def _numbered(rows: DataFrame, place: Column, ranges: int, order: list[str], within: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) by ``order`` within the groups, and the group's ``total``.

    ``place``, in [0, 1), must rise with ``order``.
    """
    rows = rows.withColumn("_range", F.least(F.floor(place * ranges), F.lit(ranges - 1)))
    keys = [*within, "_range"]
    group = Window.partitionBy(*within)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"), F.sum("_n").over(group).alias("total"))
    same = [rows[k].eqNullSafe(counts[f"_of_{k}"]) for k in keys]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_number", number).join(counts, same).withColumn(
        "rank", F.col("_before") + F.col("_number") - 1).drop("_range", "_number", "_before", *[f"_of_{k}" for k in keys])


def interleave(docs: DataFrame, shards: int, source: str = "source", seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the place within the shard, to every row, in place of columns of these names."""
    checkpoint_root(docs.sparkSession)
    row = F.struct(*[c for c in docs.columns if c.lower() not in ("shard", "slot")])
    packed = docs.select(row.alias("row"), F.col(source).alias("part")).withColumn("h", F.xxhash64(F.lit(seed), "row")).checkpoint()
    n = packed.count()
    ranges = n // ROWS_PER_RANGE + 1
    packed = packed.withColumn("u", _unit(F.col("h")))
    ranked = _numbered(packed, F.col("u"), ranges, ["u", "h"], ["part"])
    # Each source starts at an offset of its own, else the first rows of all would meet at one point.
    offset = _unit(F.xxhash64(F.lit(seed), "part"))
    through = ranked.select("row", "h", ((F.col("rank") + offset) / F.col("total")).alias("through")).checkpoint()
    placed = _numbered(through, F.col("through"), ranges, ["through", "h"], [])
    shard = F.floor(F.col("rank") * shards / F.lit(max(n, 1))).cast("int")
    return placed.withColumn("shard", shard).select(
        "row.*", "shard", (F.col("rank") - F.ceil(F.col("shard") * F.lit(n).cast("long") / shards)).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in slot order within and across files."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The shard and slot of each document, with the size and checksum of its text."""
    narrow = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                         F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(narrow, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
