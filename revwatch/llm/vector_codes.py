"""Short codes for vectors: a codebook for each part of the vector, and the nearest entry's number.

Components become integers, so every distance and every mean is exact and all
runs agree. Codebooks are refined as usual: each part goes to its nearest entry,
and entries move to the mean of their parts.

Most distances need not be worked out. Tasks cut their vectors into chunks. In each
chunk and part, points are sorted along a Hilbert curve and laid down in blocks of
``BLOCK`` neighbours, with the smallest box around each block and the sum of its
points. Blocks are written once and read in each round. The nearest and farthest
distance from an entry to a box tell which entries can be nearest to any point of
the block. Where that is one entry, the block's sum is all the round needs; elsewhere
exact distances to these few entries decide.

Only codebooks pass through the driver: parts x entries x their length, however many
vectors there are.

Cases: vectors that are null, empty or hold null or non-finite components are left
out, as are those whose length differs from that of the least id's vector; components
beyond ``LIMIT`` count as that; repeated rows are rows of their own; rows without an
id come first; rows without a label share one; a length that the number of parts does not divide is
filled up with zeros; an empty table gives an empty table. Other columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.session import work_dir
from revwatch.sources.sinks import append_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Integer steps in one unit of a component, and the greatest component.
STEPS, LIMIT = 256, 32_768
CHUNK, BLOCK = 8192, 32


def _integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Components as integers, by vector, part and place."""
    whole = np.floor(np.clip(vectors.astype(np.float64), -LIMIT, LIMIT) * STEPS).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, whole.shape[1] // parts)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through their box."""
    points = points[:, :63]
    n, axes = points.shape
    bits = min(16, 63 // axes)
    low = points.min(axis=0)
    spread = int((points - low).max()).bit_length()
    x = ((points - low) << max(bits - spread, 0) >> max(spread - bits, 0)).T.copy()
    # From the coarsest bit on, each cell's curve is a mirrored or turned copy of the whole.
    for bit in reversed(range(1, bits)):
        low_bits = (1 << bit) - 1
        for axis in range(axes):
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low_bits)
            x[0] ^= np.where(upper, low_bits, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(n, np.int64)
    for bit in reversed(range(1, bits)):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros(n, np.int64)
    for bit in reversed(range(bits)):
        for axis in range(axes):
            place = place << 1 | (x[axis] >> bit) & 1
    return np.argsort(place, kind="stable")


class Blocks:
    """One part of a chunk's vectors: points in blocks, the last filled up with its last point, with boxes and sums."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray, order: np.ndarray):
        self.points, self.low, self.high, self.sums, self.order = points, low, high, sums, order

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order = hilbert_order(points)
        laid = np.pad(points[order], ((0, -len(order) % BLOCK), (0, 0)), mode="edge").reshape(-1, BLOCK, points.shape[1])
        sums = laid.sum(axis=1)
        sums[-1] -= (-len(order) % BLOCK) * laid[-1, -1]
        return cls(laid, laid.min(axis=1), laid.max(axis=1), sums, order)

    def counts(self) -> np.ndarray:
        return np.minimum(BLOCK, len(self.order) - BLOCK * np.arange(len(self.points)))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each block."""
        low, high = self.low[:, None], self.high[:, None]
        near = np.maximum(low - entries, 0) + np.maximum(entries - high, 0)
        far = np.maximum(np.abs(entries - low), np.abs(high - entries))
        return (near ** 2).sum(axis=2) <= (far ** 2).sum(axis=2).min(axis=1)[:, None]

    def nearest(self, entries: np.ndarray, blocks: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point of some blocks, and its squared distance; each block has a list of entries."""
        apart = ((self.points[blocks][:, :, None] - entries[lists][:, None]) ** 2).sum(axis=3)
        best = apart.argmin(axis=2)
        return np.take_along_axis(lists, best, axis=1), np.take_along_axis(apart, best[:, :, None], axis=2)[:, :, 0]

    def by_length(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks whose shortlists are of one length, with the lists."""
        short = self.shortlists(entries)
        lengths = short.sum(axis=1)
        for length in np.unique(lengths):
            blocks = np.flatnonzero(lengths == length)
            yield blocks, np.nonzero(short[blocks])[1].reshape(-1, length)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Number and component sums of the points nearest to each entry."""
        out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        for blocks, lists in self.by_length(entries):
            if lists.shape[1] == 1:
                np.add.at(out, lists[:, 0], np.column_stack([self.counts()[blocks], self.sums[blocks]]))
            else:
                real = np.arange(BLOCK) < self.counts()[blocks][:, None]
                np.add.at(out, self.nearest(entries, blocks, lists)[0][real], np.insert(self.points[blocks][real], 0, 1, axis=1))
        return out

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each point, in the order of the chunk's vectors."""
        chosen, apart = np.zeros((2, len(self.points), BLOCK), np.int64)
        for blocks, lists in self.by_length(entries):
            chosen[blocks], apart[blocks] = self.nearest(entries, blocks, lists)
        out = np.empty((2, len(self.order)), np.int64)
        out[:, self.order] = chosen.reshape(-1)[:len(self.order)], apart.reshape(-1)[:len(self.order)]
        return out[0], out[1]


#: How the arrays of a chunk's blocks are stored: one value for each, all parts end to end.
_STORED = {"points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64, "order": np.uint16}


def _chunk_row(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    blocks = [Blocks.of(points) for points in _integers(vectors, parts).transpose(1, 0, 2)]
    return {name: np.stack([getattr(b, name) for b in blocks]).astype(kind).tobytes() for name, kind in _STORED.items()}


def _chunk_blocks(row: dict, parts: int, length: int) -> list[Blocks]:
    flat = {name: np.frombuffer(row[name], kind).astype(np.int64).reshape(parts, -1) for name, kind in _STORED.items()}
    return [Blocks(points.reshape(-1, BLOCK, length), low.reshape(-1, length), high.reshape(-1, length), sums.reshape(-1, length), order)
            for points, low, high, sums, order in zip(*flat.values(), strict=True)]


def store_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Write the blocks of ``vec_id``, ``label`` and ``vector``, one row for each chunk, and read them."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(at, CHUNK)
                points = rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
                named = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(k)) for k in range(2)]
                packed = [pa.array([value], pa.binary()) for value in _chunk_row(points, parts).values()]
                yield pa.RecordBatch.from_arrays([*named, *packed], ["ids", "labels", *_STORED])

    ids, labels = (vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    schema = f"ids array<{ids}>, labels array<{labels}>, " + ", ".join(f"{name} binary" for name in _STORED)
    return append_table(vectors.select("vec_id", "label", "vector").mapInArrow(of_batches, schema), work_dir(vectors.sparkSession, "blocks"))


def refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move every entry (part, entry, place) to the mean of its points, rounded down; unused ones stay."""
    parts, entries, length = books.shape

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + length), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, of_part in enumerate(_chunk_blocks(batch.slice(row, 1).to_pylist()[0], parts, length)):
                    totals[part] += of_part.totals(books[part])
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.reshape(-1)[place])], ["place", "total"])

    totals = np.zeros(parts * entries * (1 + length), np.int64)
    summed = blocks.select(*_STORED).mapInArrow(of_batches, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    for row in summed.collect():  # one row at most for each number in the codebooks
        totals[row.place] = row.total
    totals = totals.reshape(parts, entries, -1)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and ``error``, the squared distance to the entries."""
    parts, _, length = books.shape

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                found = [b.assigned(books[part]) for part, b in enumerate(_chunk_blocks(row.to_pylist()[0], parts, length))]
                codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
                texts = pa.array([code.tobytes().hex() for code in codes], pa.string())
                yield pa.RecordBatch.from_arrays([
                    row.column("ids").flatten(), row.column("labels").flatten(), texts, pa.array(sum(apart for _, apart in found))],
                    ["vec_id", "label", "code", "error"])

    ids, labels = (blocks.schema[name].dataType.elementType.simpleString() for name in ("ids", "labels"))
    return blocks.mapInArrow(of_batches, f"vec_id {ids}, label {labels}, code string, error long")


def _usable(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, vec_id: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors (see :func:`coded`), and the codebooks (part, entry, place).

    Codebooks start as the parts of the vectors with the least ids.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits tell at most 256 entries")
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")).filter(_usable(F.col("vector")))
    first = [row.vector for row in usable.orderBy("vec_id", "vector").limit(entries).collect()]
    first = [v for v in first if len(v) == len(first[0])]
    books = _integers(np.array(first or np.zeros((0, parts))), parts).transpose(1, 0, 2)
    blocks = store_blocks(usable.filter(F.size("vector") == (len(first[0]) if first else 0)), parts)
    for _ in range(rounds if first else 0):
        books = refined(blocks, books)
    return coded(blocks, books), books


def code_digests(vectors: DataFrame) -> DataFrame:
    """The code and error of each vector, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = vector_codes(vectors)
    codes = append_table(codes, work_dir(vectors.sparkSession, "codes"))
    by_label = append_table(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")),
                            work_dir(vectors.sparkSession, "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
