"""Source mixes: targets against a plain loop, and what dependent rounding promises."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revwatch.llm.mixing import document_mix, mix_sources, repeated_documents, source_targets


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Deal by weight; while a source is above its limit, fix it there and deal the rest again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    fixed = {}
    while True:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        dealt = {n: rest * weight[n] / sum(weight[m] for m in names if m not in fixed) for n in names if n not in fixed}
        above = {n: most * sizes[n] for n, target in dealt.items() if target > most * sizes[n]}
        if not above:
            return fixed | dealt
        fixed |= above


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.one_of(st.none(), st.text("abé\U0001f600", max_size=2)), st.integers(0, 10**6), min_size=1, max_size=9))
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long").coalesce(1)
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes), rel=1e-9, abs=1e-6)


def test_mix_meets_its_targets(spark):
    # One source holds a third of the rows; small chunks make a tree of several levels.
    texts = [(k, " ".join(["w"] * (1 + k * k % 97)), f"s{max(0, k % 12 - 3)}") for k in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = mix_sources(docs, chunk=8).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    taken, target, rates = Counter(), {}, defaultdict(set)
    for r in rows:
        assert r.size == len(texts[r.id][1].split())
        taken[r.source] += r.size * r.copies
        target[r.source], rate = r.target, r.target / r.source_size
        rates[r.source].add(r.copies)
        assert int(rate) <= r.copies <= -(-rate // 1)
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert any(len(found) == 2 for found in rates.values())
    again = mix_sources(docs.repartition(7), chunk=8).collect()
    assert {r.id: r.copies for r in again} == {r.id: r.copies for r in rows}


def test_every_document_has_its_chance(spark):
    """Long and short documents are taken at one rate."""
    docs = spark.createDataFrame([(k, "w " * (10 if k % 2 else 300), "ab"[k % 40 > 0]) for k in range(8000)],
                                 "doc_id long, text string, source string")
    rows = mix_sources(docs).filter("source = 'b'").collect()
    rate = rows[0].target / rows[0].source_size
    for size in (10, 300):
        copies = [r.copies for r in rows if r.size == size]
        assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.03)


def test_odd_documents(texts, odd_texts):
    docs = texts(*odd_texts)
    docs = docs.unionByName(docs.limit(3)).selectExpr("nullif(doc_id, 4) doc_id", "text", "nullif(source, 's1') source", "score size")
    rows = document_mix(docs).collect()
    assert len(rows) == len(odd_texts) + 3 and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert {r.size for r in rows if r.doc_id in (0, 1, 2)} == {0}
    mix = mix_sources(docs)
    repeated = repeated_documents(docs, mix)
    assert repeated.columns == docs.columns
    assert repeated.filter("doc_id = 8").count() == mix.filter("id = 8").first().copies
    assert document_mix(docs.limit(0)).count() == 0
