"""Benchmark passages inside training documents, found by winnowing.

A training document that holds a passage of a benchmark item spoils scores on
that benchmark. Two texts overlap here where they share ``WINDOW`` words in a
row. To find all such spans without comparing all positions, the smallest hash
in every sliding window of ``WINDOW - GRAM + 1`` word runs of ``GRAM`` words is
kept. Equal spans keep the same hashes, so each shared span of ``WINDOW`` words
has at least one in common. Kept hashes of documents and items are joined, and
a hit is extended word by word in both directions; only hits that reach
``WINDOW`` words count. An item shorter than that is one run of all its words,
looked up by the hash of the whole.

Documents keep only hashes that may be in the benchmark, by a bitmap of
``BITMAP_BITS`` bits whatever the benchmark's size. False hits end in the join.

Cases: a null or empty text has no words and no hits; an item without words
matches nothing; items that share an id count once; documents that repeat an id
are looked at row by row; texts are read whole; other columns do not matter; an
empty benchmark leaves all documents clean; without documents the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.words import ALPHANUMERIC, blocks, grams, hashes, mixed
from revwatch.session import checkpoint_root

WINDOW, GRAM = 10, 5
REACH = WINDOW - GRAM
BITMAP_BITS, BUCKET_BITS = 24, 15
#: Up to so many contaminated documents are sent to all executors as ids and hashes, some 50 MB; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
_HIT = "key long, at int, size int, before array<long>, after array<long>"
SCHEMA = f"n_words long, hits array<struct<{_HIT}>>"


def _kept_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the smallest run in every window that lies within one text."""
    keys = mixed(grams(words, GRAM))
    if len(keys) <= REACH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(texts[:len(words) - WINDOW + 1] == texts[WINDOW - 1:])
    best, value = whole.copy(), keys[whole]
    for k in range(1, REACH + 1):
        lower = keys[whole + k] < value
        best[lower], value[lower] = whole[lower] + k, keys[whole + k][lower]
    places = best[np.append(True, best[1:] != best[:-1])] if len(best) else best
    return keys[places], places


def _short_runs(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every run of ``size`` words within one text."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    places = np.flatnonzero(texts[:len(words) - size + 1] == texts[size - 1:])
    return mixed(grams(words, size)[places] + np.uint64(size)), places


def _around(words: np.ndarray, texts: np.ndarray, places: np.ndarray, steps: np.ndarray, none: int) -> pa.Array:
    """The words at the given steps from each place, ``none`` beyond the text's ends."""
    at = places[:, None] + steps
    inside = (at >= 0) & (at < len(words))
    at = np.where(inside, at, 0)
    inside &= texts[at] == texts[places][:, None]
    found = np.where(inside, words[at].view(np.int64), none)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1, dtype=np.int32) * len(steps)), pa.array(found.ravel()))


def marks(texts: pa.Array, sizes: list[int] | None, wanted: np.ndarray | None) -> pa.Array:
    """Word count and kept runs of each text.

    Documents give the ``sizes`` of short items to look for and the bitmap of
    ``wanted`` hashes. Items give neither: a short one is kept as a whole.
    """
    counts, listed, parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for block in blocks(texts, lower=True):
        starts, ends, of = block.spans(ALPHANUMERIC)
        words, n_words = hashes(block.data, starts, ends), block.total(of)
        runs = [(WINDOW, *_kept_runs(words, of))]
        for size in sizes if sizes is not None else range(1, WINDOW):
            runs.append((size, *_short_runs(words, of, size)))
        rows = []
        for size, keys, places in runs:
            good = np.ones(len(keys), bool)
            if wanted is not None:
                good &= wanted[(keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)]
            if sizes is None and size < WINDOW:
                good &= n_words[of[places]] == size
            rows.append((keys[good], places[good], np.full(good.sum(), size, np.int32)))
        keys, places, size = (np.concatenate(c) for c in zip(*rows, strict=True))
        order = np.argsort(of[places], kind="stable")
        keys, places, size = keys[order], places[order], size[order]
        first = np.cumsum(n_words) - n_words
        none = 1 if sizes is None else 0
        parts.append(pa.StructArray.from_arrays([
            pa.array(keys.view(np.int64)), pa.array((places - first[of[places]]).astype(np.int32)), pa.array(size),
            _around(words, of, places, np.arange(-1, -REACH - 1, -1), none),
            _around(words, of, places, np.arange(GRAM, GRAM + REACH), none),
        ], ["key", "at", "size", "before", "after"]))
        counts.append(n_words)
        listed.append(block.total(of[places]))
    lengths = np.concatenate(listed)
    offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
    kind = pa.struct([("key", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                      ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
    hits = pa.concat_arrays(parts) if parts else pa.array([], kind)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, hits)], ["n_words", "hits"])


def _marks_of(text: Column, sizes: list[int] | None = None, wanted: np.ndarray | None = None) -> Column:
    packed = None if wanted is None else np.packbits(wanted)

    def of_texts(texts: pa.Array) -> pa.Array:
        return marks(texts, sizes, None if packed is None else np.unpackbits(packed).view(bool))

    return F.arrow_udf(of_texts, SCHEMA).asNondeterministic()(text)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Which leading bits occur among the keys; its size doesn't depend on their number."""
    lead = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    found = keys.groupBy(F.shiftright(lead, BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(lead.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))).alias("bits"))
    out = np.zeros((1 << (BITMAP_BITS - BUCKET_BITS), 1 << BUCKET_BITS), bool)
    for row in found.collect():
        out[row.bucket] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return out.ravel()


def _equal_steps(a: str, b: str) -> Column:
    """How many words from the hit on are equal."""
    apart = F.array_position(F.zip_with(a, b, lambda x, y: x == y), False)
    return F.when(apart == 0, REACH).otherwise(apart - 1).cast("int")


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Word count and overlaps of every document row with benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (distinct word
    ranges ``[start, end)``, in order) and ``items`` (distinct ids as strings, in order).
    """
    checkpoint_root(docs.sparkSession)
    known = items.select(F.col("item_id").cast("string").alias("item"), F.explode(_marks_of(F.col("text"))["hits"]).alias("hit"))
    known = known.select("item", "hit.*").drop("at").distinct().checkpoint()
    sizes = sorted(r.size for r in known.filter(F.col("size") < WINDOW).select("size").distinct().collect())
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _marks_of(F.col("text"), sizes, _bitmap(known)).alias("m"))
    scanned = scanned.select("doc_id", "text_hash", "m.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    hits = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    pairs = hits.join(known.select("key", "size", "item", F.col("before").alias("b"), F.col("after").alias("a")), ["key", "size"])
    left, right = _equal_steps("before", "b"), _equal_steps("after", "a")
    spans = pairs.select(
        "row", "item", "at", "size", left.alias("left"), right.alias("right"),
    ).select(
        "row", "item",
        F.when(F.col("size") < WINDOW, F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end")))
        .when(F.col("left") + F.col("right") >= REACH,
              F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + GRAM + F.col("right")).alias("end")))
        .alias("span"),
    ).filter("span IS NOT NULL")
    found = spans.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    none = "CAST(array() AS array<struct<start: int, end: int>>)"
    return scanned.select("row", "doc_id", "text_hash", "n_words").join(found, "row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("spans", F.expr(none)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which are in order of their starts."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("n")))["n"]


def document_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    return overlaps(docs, items).select(
        "doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    found = overlaps(docs, items).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct().checkpoint()
    if found.count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")
