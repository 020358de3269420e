"""Each operator against a plain version of it, on small and odd texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from revwatch.llm import bpe
from revwatch.llm.bpe import _packed, _unpacked, decode, encode
from revwatch.llm.decontamination import document_contamination, without_contaminated
from revwatch.llm.repetition import document_repetition, without_repetitive
from revwatch.llm.sharding import document_shards, interleave, write_shards
from revwatch.llm.simhash import document_near_duplicates, one_of_each_group
from revwatch.llm.token_count import document_token_counts

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
CLEAN = " ".join(f"word{k * k % 89} and{k}" for k in range(60))


def test_repetition_counts_match_a_plain_count(texts, odd_texts):
    rows = [*odd_texts, CLEAN, "\n".join([CLEAN] * 4)]
    got = {r.doc_id: r for r in document_repetition(texts(*rows)).collect()}
    for k, text in enumerate(rows):
        words = SPACED.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + j for i in range(len(words) - 2) for j in range(3) if runs[tuple(words[i:i + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        assert (got[k].n_words, got[k].word_chars, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
    assert got[len(odd_texts)].kept and not got[len(odd_texts) + 1].kept


def test_only_repetitive_documents_go(texts):
    docs = texts(None, CLEAN, "\n".join([CLEAN] * 4))
    kept = without_repetitive(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def _simhash(text):
    words = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(texts):
    rng = np.random.Generator(np.random.PCG64(1))
    rows = [None, "", "one two"]
    for _ in range(12):
        words = [f"w{k}" for k in rng.integers(0, 500, 150)]
        rows.append(" ".join(words))
        for _ in range(3):
            words[rng.integers(0, 150)] = "changed"
            rows.append(" ".join(words))
    prints = [_simhash(t) for t in rows]
    classes = list(range(len(rows)))
    for _ in rows:
        classes = [min(classes[j] for j, p in enumerate(prints) if (p ^ q).bit_count() <= 3) for q in prints]
    got = sorted(document_near_duplicates(texts(*rows)).collect())
    assert [(r.doc_id, r.fingerprint, r.component_id) for r in got] == [
        (k, f"{p:016x}", c) for k, (p, c) in enumerate(zip(prints, classes, strict=True))]


def test_one_document_of_each_group_stays(texts, odd_texts):
    docs = texts(*odd_texts)
    kept = one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
    assert len(ids) == len(set(ids)) and 0 in ids and not {1, 2, 6} & set(ids)


def test_near_copies_go_where_ids_are_missing_or_shared(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(None, a), (None, a.upper()), (None, b.upper()), (1, b), (2, c), (3, c.upper()), (3, d), (3, d)]
    kept = [tuple(r) for r in one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(text.lower() for _, text in kept) == [a, b, c, d] and {(1, b), (2, c), (3, d)} < set(kept)


def test_contamination_finds_passages_and_short_items(spark, texts):
    passage = [f"item{k}" for k in range(12)]
    rows = [None, "", CLEAN, "x " + " ".join(passage).upper() + " y", " ".join(passage[:9]), "the short, ONE here"]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "short one"), (9, None), (10, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in document_contamination(texts(*rows), items).collect()}
    assert got == {0: (0, 0, False), 1: (0, 0, False), 2: (0, 0, False), 3: (12, 1, True), 4: (0, 0, False), 5: (2, 1, True)}
    assert sorted(r.doc_id for r in without_contaminated(texts(*rows), items).collect()) == [0, 1, 2, 4]
    assert without_contaminated(texts(*rows), items.limit(0)).count() == len(rows)


def test_shards_are_even_and_mixed_alike(spark):
    rows = [(k, "big" if k % 3 else f"s{k % 4}", "t") for k in range(1003)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = document_shards(docs, 8).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    source = {k: s for k, s, _ in rows}
    big = Counter(r.shard for r in got if source[r.doc_id] == "big")
    assert max(big.values()) - min(big.values()) <= 1


def test_tokens_match_the_library(texts, odd_texts, word_tokenizer):
    rows = [*odd_texts, CLEAN, "it's <|endoftext|>x <|ENDOFTEXT|> ''ll 'l 're", "ΑΣ İx 12３"]
    library = Tokenizer.from_file(word_tokenizer)
    expected = [x.ids for x in library.encode_batch([t or "" for t in rows], add_special_tokens=False)]
    got = {r.doc_id: r for r in encode(texts(*rows), word_tokenizer).withColumn("text", decode("ids", word_tokenizer)).collect()}
    counts = {r.doc_id: r.n_tokens for r in document_token_counts(texts(*rows), word_tokenizer).collect()}
    for k, ids in enumerate(expected):
        assert got[k].ids == ids and counts[k] == len(ids)
        assert got[k].text == library.decode(ids, skip_special_tokens=False)


def test_a_word_is_encoded_once_however_its_lists_are_batched(word_tokenizer, monkeypatch):
    lists = [(0, 1, ["the", "cat"]), (1, 1, ["cat", "sat"]), (2, 1, ["the", "sat", "unmistakably"]), (0, 2, ["on"]), (1, 2, ["on", "mats"])]
    seen, encoded = [], bpe._encoded
    monkeypatch.setattr(bpe, "_encoded", lambda words, path: seen.extend(words) or encoded(words, path))

    def batches(size):
        for k in range(0, len(lists), size):
            block, part, words = zip(*lists[k:k + size], strict=True)
            yield pa.RecordBatch.from_pydict({
                "block": block, "part": part, "words": ["\n".join(w).encode() for w in words],
                "places": [_packed(np.arange(len(w))) for w in words]})

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [[i for w in words for i in tokenizer.encode(w, add_special_tokens=False).ids] for _, _, words in lists]
    for size in (1, 2, 5):
        seen.clear()
        rows = [r for b in bpe._encoded_lists(batches(size), word_tokenizer) for r in b.to_pylist()]
        assert [_unpacked(r["ids"]).tolist() for r in rows] == expected
        assert sorted(seen) == sorted({w.encode() for _, _, words in lists for w in words})


@pytest.mark.parametrize("numbers", [[], [0, 2**24 - 1], [2**24, 5, 2**31 - 1]])
def test_packed_numbers_come_back(numbers):
    assert _unpacked(_packed(np.array(numbers, np.int32))).tolist() == numbers


@pytest.mark.parametrize("operator", [document_repetition, document_near_duplicates, one_of_each_group])
def test_empty_tables(texts, operator):
    assert operator(texts("x").limit(0)).count() == 0


def test_shards_replace_columns_of_their_names(texts, odd_texts, scratch):
    docs = texts(*odd_texts).withColumnRenamed("score", "shard").withColumnRenamed("lang", "Slot")
    placed = interleave(docs, 2)
    assert placed.columns == ["doc_id", "text", "source", "n_chars", "shard", "slot"]
    write_shards(placed.drop("text"), f"{scratch}/shards")
    assert sorted((r.shard, r.slot) for r in placed.collect()) == [(k, n) for k in range(2) for n in range(5 - k)]


def test_empty_tables_of_tokens_and_shards(texts, word_tokenizer):
    none = texts("x").limit(0)
    assert encode(none, word_tokenizer).count() == document_token_counts(none, word_tokenizer).count() == 0
    assert document_shards(none, 8).count() == 0
