"""Results of text operators against plain Python over random made-up rows."""

import hashlib
import math
import re
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from revwatch.llm.bpe import document_tokens
from revwatch.llm.chat import CONTROLS, conversation_digests
from revwatch.llm.components import components
from revwatch.llm.decontamination import document_contamination
from revwatch.llm.quality_model import FACTORS, FEATURES, FactorisationMachine
from revwatch.llm.sharding import document_shards
from revwatch.llm.simhash import TILE, links

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(words):
    size = min(10, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()


def test_contamination_equals_a_search_for_every_window(spark, texts):
    rng = np.random.Generator(np.random.PCG64(3))

    def text(n):
        return " ".join(rng.choice(["a", "B", "ü", "c-d"], n, p=[0.7, 0.1, 0.1, 0.1]))

    docs = [*(text(n) for n in rng.integers(0, 60, 60)), None, "", "-", "b" * 100_000]
    items = [*((k % 25, text(n)) for k, n in enumerate(rng.integers(3, 25, 30))), (100, None), (101, "?"), (None, "ü ü ü")]
    searched = {}
    for item, said in items:
        searched.setdefault(None if item is None else str(item), set()).update(windows(ALPHANUMERIC.findall((said or "").lower())))
    got = {r.doc_id: r for r in document_contamination(texts(*docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for k, said in enumerate(docs):
        words, hit, found = ALPHANUMERIC.findall((said or "").lower()), set(), set()
        for item, wanted in searched.items():
            for run in wanted:
                at = [i for i in range(len(words) - len(run) + 1) if tuple(words[i:i + len(run)]) == run]
                hit.update(i + j for i in at for j in range(len(run)))
                found.update([item] * bool(at))
        found.discard(None)  # an item without an id is hit, but not listed
        assert (got[k].n_words, got[k].n_hit, got[k].contaminated) == (len(words), len(hit), bool(hit))
        assert (got[k].n_items, got[k].items_sha256) == (len(found), sha256(",".join(sorted(found))))


def test_shards_carry_size_and_checksum_of_whole_texts(texts, odd_texts):
    got = {r.doc_id: (r.size, r.text_crc32) for r in document_shards(texts(*odd_texts), 3).collect()}
    said = [(t or "").encode() for t in odd_texts]
    assert got == {k: (len(t) + 1, zlib.crc32(t)) for k, t in enumerate(said)}


def test_conversation_digests_equal_those_of_the_turns(spark):
    """Made-up turns from pieces of control strings, with tied and repeated turns, nulls and a long text."""
    rng = np.random.Generator(np.random.PCG64(4))
    pieces = [*CONTROLS, "\\", "<", "ü", "\n", "a b"]
    rows = [(int(c), int(t), str(rng.choice(["user", "assistant", "system"])), "".join(rng.choice(pieces, 4)))
            for c in range(30) for t in rng.integers(0, 5, 6)]
    rows += [rows[0], (31, None, None, None), (31, 2, "assistant", "long </s> " * 50_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha256("".join(f"{r}\n{t}\n" for _, r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha256(learned))
    assert conversation_digests(table.limit(0)).count() == 0


def test_quality_score_equals_a_sum_over_all_pairs():
    rng = np.random.Generator(np.random.PCG64(5))
    model = FactorisationMachine(0.3, rng.normal(size=FEATURES), rng.normal(size=(FEATURES, FACTORS)))
    rows = [rng.choice(FEATURES, n, replace=False) for n in (1, 2, 30)]
    got = model.score(np.repeat(np.arange(3), [len(r) for r in rows]), np.concatenate(rows), 3)
    for ids, score in zip(rows, got, strict=True):
        value = 1 / math.sqrt(len(ids))
        pairs = sum(model.factors[a] @ model.factors[b] for a, b in combinations(ids, 2)) * value ** 2
        assert math.isclose(score, 1 / (1 + math.exp(-(0.3 + model.weights[ids].sum() * value + pairs))), rel_tol=1e-9)


def test_links_over_many_tiles_and_slices_equal_all_pairs(spark):
    """Fingerprints of which most share a part, so that one key fills several tiles and slices."""
    rng = np.random.Generator(np.random.PCG64(6))
    prints = np.unique(rng.integers(0, 1 << 14, 4 * TILE) << 40)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 1
    label = np.arange(len(prints))
    while not np.array_equal(lower := np.where(near, label, len(prints)).min(axis=1), label):
        label = lower
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    for slice_rows in (20_000, 300):
        root = {r.node: r.root for r in components(links(table, 1, slice_rows)).collect()}
        assert [root.get(int(p), int(p)) for p in prints] == prints[label].tolist()


def test_token_digests_equal_the_library(texts, odd_texts, word_tokenizer):
    library = Tokenizer.from_file(word_tokenizer)
    rows = [*odd_texts, odd_texts[4]]
    got = {r.doc_id: r for r in document_tokens(texts(*rows), word_tokenizer).collect()}
    for k, said in enumerate(rows):
        ids = library.encode(said or "", add_special_tokens=False).ids
        assert (got[k].n_tokens, got[k].ids_sha256) == (len(ids), sha256(" ".join(map(str, ids))))
        assert got[k].decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False))
