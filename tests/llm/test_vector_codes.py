"""Vector codes against plain arithmetic on Python integers."""

import math
import random

import numpy as np
import pytest

from revwatch.llm import vector_codes as V


def plain_codes(vectors: dict, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks with all distances worked out."""
    cut = {k: [[math.floor(256 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for k, v in vectors.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for rows in cut.values():
                members.setdefault(nearest(rows[p], book)[1], []).append(rows[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else entry for k, entry in enumerate(book)]
    out = {}
    for k, rows in cut.items():
        found = [nearest(rows[p], books[p]) for p in range(parts)]
        out[k] = ("".join(f"{entry:02x}" for _, entry in found), sum(apart for apart, _ in found))
    return out, books


def test_codes_equal_plain_ones(spark):
    rng = random.Random(4)
    vectors = {k: [rng.gauss(0, 0.3) for _ in range(12)] for k in range(400)}
    vectors |= {k: vectors[7] for k in range(400, 600)} | {600: [0.5] * 12, 601: [-100_000.0 / 256] * 12}
    table = spark.createDataFrame([(k, v, k % 3 or None) for k, v in vectors.items()], "vec_id long, embedding array<double>, label int")
    codes, books = V.vector_codes(table.repartition(5), parts=4, entries=20, rounds=2)
    want, plain_books = plain_codes(vectors, 4, 20, 2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == plain_books


def test_odd_vectors(spark):
    good = [0.25] * 16
    rows = [(3, good, 1), (3, good, 1), (None, good, None), (5, None, 1), (6, [], 1), (7, [*good[1:], None], 1),
            (8, [*good[1:], float("nan")], 1), (9, [*good[1:], float("-inf")], 1), (10, good[1:], 1), (11, [1e30] * 16, None)]
    table = spark.createDataFrame([(*row, "extra") for row in rows], "vec_id long, embedding array<float>, label int, code string")
    got = V.code_digests(table).collect()
    assert sorted((r.vec_id or 0) for r in got) == [0, 3, 3, 11]
    assert all(r.error == 0 for r in got)
    assert V.code_digests(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        V.vector_codes(table, entries=257)


def test_errors_are_summed_over_labels(spark, sf001):
    rows = V.code_digests(spark.read.parquet(f"{sf001}/embeddings.parquet")).toPandas()
    labels = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label").toPandas()
    joined = rows.merge(labels, on="vec_id")
    assert (joined.groupby("label").error.transform("sum") == joined.label_error).all() and joined.error.sum() > 0


def test_hilbert_order_visits_neighbours():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    path = grid[V.hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
