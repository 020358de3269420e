"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where over half of its shingle hashes
have it. Documents link where their fingerprints differ in at most ``radius``
bits, and a class holds all documents that links connect.

Equal fingerprints are merged first, so copies cost nothing further. Comparing
every distinct fingerprint with every other would grow with the square of the
corpus. Instead, fingerprints are dealt out by parts of their bits: of
``radius + 1`` blocks, two linked fingerprints share one whole, and of as many
parts of the remaining bits one more, so each link is found under at least one
of ``(radius + 1) ** 2`` keys. Rows that share a key with no other stop there.
The rest are sorted by key and population count and cut into tiles; tile pairs
are compared with exclusive-or and bit counts, and skipped where their keys are
apart or their population counts differ beyond the radius. A key with more than
``SLICE`` fingerprints is sliced, and each pair of its slices is a group of its
own, so no task has to hold a whole hot key.

Each task reports a spanning forest of the links it found instead of the links,
and classes come from rounds of joins over those few edges.

Cases: a null or empty text has fingerprint zero, linked like any other; long
texts are hashed whole; equal rows are copies of each other; other columns do
not matter; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.components import components, merge_labels
from revwatch.llm.words import SPACED, Block, blocks
from revwatch.operators.history import encoded_keys
from revwatch.session import checkpoint_root

BITS = 64
SHINGLE, RADIUS, SEED = 3, 3, 42
TILE = 256
SLICE = 20_000


def _majority_bits(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of shingle hashes that begins at ``first``."""
    bits = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    sizes = np.diff(np.append(first, len(hashed)))
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _fingerprint_block(block: Block, shingle: int) -> np.ndarray:
    out = np.zeros(block.n, np.uint64)
    starts, ends, texts = block.spans(SPACED)
    if not len(starts):
        return out
    # The words again, each followed by one space, so that every shingle is a slice.
    sizes = ends - starts
    joined = np.full(sizes.sum() + len(sizes), 32, np.uint8)
    joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = block.data[SPACED[block.data]]
    begins = np.cumsum(sizes + 1) - sizes - 1
    # A shingle begins at every word that has enough words after it, and at the first word of a short text.
    last = np.cumsum(np.bincount(texts, minlength=block.n))[texts] - 1
    at = np.arange(len(starts))
    full = at + shingle - 1 <= last
    opening = np.append(True, texts[1:] != texts[:-1])
    heads = np.flatnonzero(full | opening)
    tails = np.minimum(heads + shingle - 1, last[heads])
    content = joined.tobytes()
    spans = zip(begins[heads].tolist(), (begins[tails] + sizes[tails]).tolist(), strict=True)
    hashed = np.array([xxhash.xxh64_intdigest(content[a:b], SEED) for a, b in spans], np.uint64)
    first = np.flatnonzero(opening[heads])
    out[texts[heads[first]]] = _majority_bits(hashed, first)
    return out


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> pa.Array:
    """The SimHash of each text, ASCII letters lower-cased, as a signed long."""
    parts = [_fingerprint_block(b, shingle) for b in blocks(texts, lower=True)]
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))


def simhash(text: str | Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column."""
    def of_texts(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, shingle)

    return F.arrow_udf(of_texts, "long").asNondeterministic()(text)


def _cut(value: Column, width: int, parts: int) -> list[tuple[Column, Column]]:
    """Each of ``parts`` blocks of a value's low ``width`` bits, beside the remaining bits pushed together."""
    out = []
    edges = [width * k // parts for k in range(parts + 1)]
    for low, high in zip(edges, edges[1:], strict=False):
        below = value.bitwiseAND(F.lit((1 << low) - 1))
        above = F.shiftleft(F.shiftrightunsigned(value, high), low) if high < BITS else F.lit(0).cast("long")
        block = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) if high - low < BITS else value
        out.append((block, above.bitwiseOR(below)))
    return out


def part_keys(fingerprint: Column, radius: int) -> Column:
    """Keys of which any two fingerprints within the radius have at least one in common."""
    keys = []
    for i, (block, rest) in enumerate(_cut(fingerprint, BITS, radius + 1)):
        width = BITS - (BITS * (i + 1) // (radius + 1) - BITS * i // (radius + 1))
        for j, (part, _) in enumerate(_cut(rest, width, radius + 1)):
            keys.append(F.xxhash64(F.lit(i), F.lit(j), block, part))
    return F.array(*keys)


def _compare_tiles(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Label of each row: the first row that links within its groups reach. Rows come sorted by group and bit count."""
    labels, ones = np.arange(len(prints)), np.bitwise_count(prints).astype(np.int64)
    cuts = np.arange(0, len(prints), TILE)
    least, most = np.minimum.reduceat(ones, cuts), np.maximum.reduceat(ones, cuts)
    links: list[np.ndarray] = []
    for i, a in enumerate(cuts):
        final = groups[min(a + TILE, len(groups)) - 1]
        for j in range(i, len(cuts)):
            b = cuts[j]
            if j > i and groups[b] != final:
                break
            if least[j] - most[i] > radius or least[i] - most[j] > radius:
                continue
            near = np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius
            x, y = np.nonzero(near)
            x, y = x + a, y + b
            x, y = x[x < y], y[x < y]
            if len(x) > 4 * TILE:  # keep a spanning forest of a dense pair
                local = merge_labels(np.arange(2 * TILE), x - a, np.where(y < a + TILE, y - a, y - b + TILE))
                rows = np.append(np.arange(a, a + TILE), np.arange(b, b + TILE))
                x, y = rows[local], rows
                x, y = x[x != y], y[x != y]
            if len(x):
                links.append(np.stack([x, y]))
            if len(links) > 4096:
                labels, links = merge_labels(labels, *np.concatenate(links, axis=1)), []
    return merge_labels(labels, *np.concatenate(links, axis=1)) if links else labels


def _links(rows: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Forests over sorted rows, a batch at a time; rows of an unfinished group wait for the next batch."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def compared(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        groups, prints = (np.concatenate(c) for c in zip(*parts, strict=True))
        labels = _compare_tiles(groups, prints.view(np.uint64), radius)
        linked = labels != np.arange(len(labels))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], ["a", "b"])

    for batch in rows:
        groups, prints = (batch.column(k).to_numpy() for k in range(2))
        if not len(groups):
            continue
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield compared([*waiting, (groups[:cut], prints[:cut])])
            waiting = []
        elif waiting and waiting[-1][0][-1] != groups[0]:
            yield compared(waiting)
            waiting = []
        waiting.append((groups[cut:], prints[cut:]))
    if waiting:
        yield compared(waiting)


def links(prints: DataFrame, radius: int = RADIUS, slice_rows: int = SLICE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all within the radius of each other.

    ``prints`` has one column ``fingerprint`` without repeats. Two fingerprints
    link directly or over others exactly if the pairs connect them.
    """
    keyed = prints.select("fingerprint", F.explode(part_keys(F.col("fingerprint"), radius)).alias("key"))
    shared = keyed.groupBy("key").count().filter("count > 1")
    slices = F.ceil(F.col("count") / slice_rows)
    own = F.pmod(F.xxhash64("fingerprint", F.lit(SEED)), slices)
    dealt = (
        keyed.join(shared, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint")
    )

    def of_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _links(rows, radius)

    return (
        dealt.repartition("group")
        .sortWithinPartitions("group", F.bit_count("fingerprint"))
        .mapInArrow(of_rows, "a long, b long")
        .distinct()
    )


def _rooted(prints: DataFrame, radius: int) -> DataFrame:
    """``prints``, with one row for each ``fingerprint``, and the ``root`` that only rows of one class share."""
    joined = components(links(prints.select("fingerprint"), radius))
    return prints.join(joined.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest id among the documents that links reach.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("fingerprint")).checkpoint()
    rooted = _rooted(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), radius)
    classes = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(classes, "root").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each class: that with the smallest id, and of those that share it, the smallest text hash.

    Missing ids come last. Rows that agree in id and text are one document and
    stay once. Whole texts are shuffled once, by the columns that tell documents apart.
    """
    checkpoint_root(docs.sparkSession)
    document = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    marked = docs.select(simhash("text", shingle).alias("fingerprint"), document.alias("document"))
    first = marked.groupBy("fingerprint").agg(F.min("document").alias("first")).checkpoint()
    chosen = _rooted(first, radius).groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("doc_id"), F.col("first.hash").alias("_document_hash"))
    names = ["_document_v0", "_document_n0", "_document_hash"]
    chosen = chosen.select(*[c.alias(n) for n, c in encoded_keys(chosen, ["doc_id"], "_document_")], "_document_hash")
    keyed = docs.select(
        "*", *[c.alias(n) for n, c in encoded_keys(docs, ["doc_id"], "_document_")], F.xxhash64("text").alias("_document_hash"))
    return keyed.join(chosen, names, "left_semi").dropDuplicates(names).select(*docs.columns)


def document_near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint as 16 hex digits, and the smallest id of its class."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")
