"""Mixes of sources at target weights, by pivotal dependent rounding.

Each source is given a target of words, and so a rate at which its documents are
taken, say 1.3 times. Every document is taken once, and three in ten a second
time. Which ones is settled in pairs: two documents move words of their chances
from one to the other, in a random direction, until one of them is surely taken
or surely not. That keeps the words that a source is expected to give, and every
document its chance, while only one document of the pair stays open.

The pairs form a tree. Documents of one source and about one length are dealt into
chunks of about ``CHUNK``; each chunk leaves one open document, these are dealt
into chunks again, and so on, until each source has one for each length. These
few, from long to short, are taken or not so that the source's words come nearest
to its target. Only ids and word counts are moved, never texts, and only built-in
functions are used, so nothing runs in Python.

Cases: a null or empty text has no words, is taken at its source's whole rate and
adds nothing; rows without a source are a source of their own; repeated rows are
rows of their own; ids may be null; texts are read whole; other columns do not
matter; an empty table gives an empty table. There is one row for each source in
the table of targets, which one task ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwatch.session import work_dir
from revwatch.sources.sinks import append_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words, and the most often a document is taken.
SHARE, MOST = 1.5, 2.0
CHUNK = 256
SEED = 23
WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size`` (one row for each source).

    ``share`` of all sizes is dealt by weight. No source gets more than ``most``
    times its size; what is above goes to the others by weight.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(names) - 1) % len(weights) + 1)
    # Sources reach their limits in this order. If those before have theirs, the rest share a level, which is greatest
    # where the first source stays below its limit.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("source_size").over(order) - F.col("source_size")
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - most * before) / left
    return (
        sizes.withColumn("weight", weight).withColumn("level", level)
        .select("source", "source_size",
                F.least(most * F.col("source_size"), F.col("weight") * F.max("level").over(everything)).alias("target"))
    )


def _merged(kept: Column, row: Column) -> Column:
    """Settle one of two open documents; the other keeps all words that are still to be taken."""
    first, u = kept["open"], F.shiftrightunsigned(F.xxhash64(kept["open"]["h"], row["h"], F.lit(SEED)), 11) / F.lit(float(1 << 53))
    up = F.least(first["size"] - first["words"], row["words"])
    down = F.least(first["words"], row["size"] - row["words"])

    def settled(rises: Column, ends: Column) -> Column:
        taken = rises == ends
        done, other = F.when(ends, first).otherwise(row), F.when(ends, row).otherwise(first)
        words = first["words"] + row["words"] - F.when(taken, done["size"]).otherwise(0)
        return F.struct(
            other.withField("words", words).alias("open"),
            F.concat(kept["done"], F.array(done.withField("extra", taken.cast("int")))).alias("done"))

    return _let(u * (up + down) < down, lambda rises: _let(
        F.when(rises, first["size"] - first["words"] <= row["words"]).otherwise(first["words"] <= row["size"] - row["words"]),
        lambda ends: settled(rises, ends)))


def _one_left(rows: Column) -> Column:
    """A chunk's documents with ``extra`` 0 or 1, but for one that stays open."""
    start = F.struct(rows[0].alias("open"), F.slice(rows, 1, 0).alias("done"))
    return F.aggregate(F.slice(rows, 2, F.size(rows)), start, _merged, lambda end: F.concat(end["done"], F.array(end["open"])))


def _nearest(rows: Column) -> Column:
    """Take or leave a source's last open documents, long ones first, to come nearest to the words still to be taken.

    A document is taken when more than half of what is left is needed: then
    the shorter ones can make up for it best.
    """
    def decide(kept: Column, row: Column) -> Column:
        taken = kept["need"] > kept["room"] / 2
        return F.struct(
            (kept["need"] - F.when(taken, row["size"]).otherwise(0)).alias("need"), (kept["room"] - row["size"]).alias("room"),
            F.concat(kept["done"], F.array(row.withField("extra", taken.cast("int")))).alias("done"))

    def total(name: str) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda n, row: n + row[name])

    start = F.struct(total("words").alias("need"), total("size").alias("room"), F.slice(rows, 1, 0).alias("done"))
    return F.aggregate(rows, start, decide, lambda end: end["done"])


def _chunked(rows: DataFrame, keys: list[str], settle: Callable[[Column], Column]) -> DataFrame:
    """Settle the rows of each group; a group is one chunk."""
    row = F.struct("size", "h", "words", "id", "times", F.lit(None).cast("int").alias("extra"))
    groups = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(row), asc=False).alias("rows"))
    return groups.select(*keys, F.explode(settle(F.col("rows"))).alias("row")).select(*keys, "row.*")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", chunk: int = CHUNK) -> DataFrame:
    """How often each document is taken: ``id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``."""
    spark = docs.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        return append_table(rows, work_dir(spark, "mix"))

    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    # Equal rows are counted here and numbered below, so that they are dealt apart and alike in every run.
    sized = stored(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), size.alias("size"))
                   .groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    length = F.length(F.bin("size"))
    lengths = stored(sized.groupBy("source", length.alias("length")).agg(
        F.sum("rows").alias("n"), F.sum(F.col("size") * F.col("rows")).alias("words")))
    targets = source_targets(lengths.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    groups = stored(lengths.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))).select(
        F.col("l.source").alias("_source"), F.col("length").alias("_length"), "source_size", "target",
        F.ceil(F.col("n") / chunk).alias("chunks")))
    rows = (
        sized.join(groups, F.col("source").eqNullSafe(F.col("_source")) & (length == F.col("_length")))
        .withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .select("id", "source", "size", "source_size", "target", F.col("_length").alias("length"), "chunks",
                F.floor("rate").alias("times"), ((F.col("rate") - F.floor("rate")) * F.col("size")).alias("words"),
                F.xxhash64("id", "size", "number", F.lit(SEED)).alias("h"))
    )
    columns = ["id", "source", "size", "source_size", "target", (F.col("times") + F.coalesce("extra", F.lit(0))).alias("copies")]
    out = rows.filter("words = 0").withColumn("extra", F.lit(0)).select(*columns)
    open_rows, chunks = rows.filter("words > 0"), int(groups.agg(F.max("chunks")).first()[0] or 0)
    of_source = ["source", "source_size", "target"]
    while chunks:
        dealt = open_rows.withColumn("chunk", F.pmod("h", "chunks"))
        level = stored(_chunked(dealt, [*of_source, "length", "chunks", "chunk"], _one_left))
        out = out.unionByName(level.filter("extra IS NOT NULL").select(*columns))
        open_rows = level.filter("extra IS NULL").withColumn("chunks", F.ceil(F.col("chunks") / chunk))
        chunks = -(-chunks // chunk) if chunks > 1 else 0
    return out.unionByName(_chunked(open_rows, of_source, _nearest).select(*columns))


def repeated_documents(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as it is taken. Rows that share an id are all taken as often as any of them."""
    times = mix.groupBy("id").agg(F.max("copies").cast("int").alias("times")).filter("times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("key"))
    return rows.join(times, F.col("key").eqNullSafe(F.col("id"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(docs: DataFrame) -> DataFrame:
    """The words that a mix takes of each document, beside its source's size and target."""
    return mix_sources(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
