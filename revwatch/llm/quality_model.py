"""Text quality by a factorisation machine.

A document is a sparse vector of hashed words, bucketed structure figures and
its recorded length. Besides a weight, each feature has a short vector, and the
product of two vectors weighs the pair: a word may count for little by itself
but much in a text full of symbols. The sum over all pairs takes time linear in
the features, since it is half the squared sum less the sum of squares.

The model is fitted on a bounded sample of labelled documents: features are
made in parallel and only they meet in the one task that fits. Scoring runs
where the documents are.

Cases: a null or empty text gets a score from its remaining features; a null
length has a bucket of its own; texts are read whole; without labelled rows
every score is 0.5; equal rows score equally; other columns do not matter; an
empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.labelled import labelled_sample
from revwatch.llm.words import SPACED, Block, blocks, hashes

WORD_IDS = 1 << 14
BUCKETS = 16
FACTORS, EPOCHS, STEPS, BATCH, RATE, DECAY = 8, 8, 100, 256, 0.02, 1e-4
THRESHOLD = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_MARK = (_BYTES > 0x20) & ~_LETTER & ~_DIGIT
_END = np.isin(_BYTES, list(b".!?"))
_LINE = _BYTES == 10


def _structure(block: Block, words: np.ndarray, texts: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Figures from 0 to 1 for each text, in columns."""
    kinds = np.stack([_UPPER, _DIGIT, _MARK, _END, _LINE]).T.astype(np.int64)
    sums = np.zeros((block.n, kinds.shape[1]))
    for k in range(kinds.shape[1]):
        places = np.flatnonzero(kinds[block.data, k])
        sums[:, k] = block.total(np.searchsorted(block.bounds, places, "right") - 1)
    size = np.maximum(np.diff(block.bounds), 1)
    n_words = np.maximum(block.total(texts), 1)
    upper, digit, mark, end, line = sums.T
    again = block.total(texts[1:][(words[1:] == words[:-1]) & (texts[1:] == texts[:-1])])
    return np.stack([
        upper / size, digit / size, mark / size, end / n_words, line / n_words, distinct / n_words, again / n_words,
        np.minimum(size / n_words / 32, 1), np.log2(size) / 32,
    ], axis=1)


STRUCTURE = 9
FEATURES = WORD_IDS + (STRUCTURE + 1) * BUCKETS


def _block_features(block: Block, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature id of all features, in order of the texts."""
    starts, ends, texts = block.spans(SPACED)
    words = hashes(block.data, starts, ends) % np.uint64(WORD_IDS)
    pairs = np.unique(texts * WORD_IDS + words.astype(np.int64))
    figures = _structure(block, words, texts, np.bincount(pairs // WORD_IDS, minlength=block.n))
    # Square roots spread low rates, where most texts lie, over more buckets.
    bucket = np.minimum(np.sqrt(np.clip(figures, 0, 1)) * BUCKETS, BUCKETS - 1).astype(np.int64)
    known = np.where(lengths < 0, BUCKETS - 1, np.minimum(np.log2(np.maximum(lengths, 0) + 1) / 2, BUCKETS - 2).astype(np.int64))
    bucket = np.concatenate([bucket, known[:, None]], axis=1)
    ids = WORD_IDS + np.arange(STRUCTURE + 1) * BUCKETS + bucket
    owner = np.append(pairs // WORD_IDS, np.repeat(np.arange(block.n), STRUCTURE + 1))
    ids = np.append(pairs % WORD_IDS, ids.ravel())
    order = np.argsort(owner, kind="stable")
    return owner[order], ids[order]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, owner: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
        """Probability of each of ``n`` texts, every one with features."""
        return 1 / (1 + np.exp(-self._sums(owner, ids, n)[0]))

    def _sums(self, owner: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = np.searchsorted(owner, np.arange(n))
        value = _values(owner, n)
        v = self.factors[ids] * value[:, None]
        total = np.add.reduceat(v, first)
        pairs = 0.5 * (total ** 2 - np.add.reduceat(v ** 2, first)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[ids] * value, first) + pairs, total, value


def _values(owner: np.ndarray, n: int) -> np.ndarray:
    """Feature values that give every text a vector of length one."""
    return (1 / np.sqrt(np.bincount(owner, minlength=n)))[owner]


def fit(features: list[np.ndarray], labels: np.ndarray) -> FactorisationMachine:
    """Fit by Adam on the log loss, in batches drawn in a seeded order.

    Both labels weigh the same in total, so the rarer one is not drowned out,
    and a small sample is gone through more often, so it gets ``STEPS`` steps too.
    """
    rng = np.random.Generator(np.random.PCG64(11))
    good = labels.mean() if len(labels) else 0
    weights = np.where(labels > 0.5, 0.5 / max(good, 1e-9), 0.5 / max(1 - good, 1e-9)) if 0 < good < 1 else np.ones(len(labels))
    model = FactorisationMachine(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS)))
    moments = [np.zeros((FEATURES, FACTORS + 1)) for _ in range(2)]
    step = 0
    for _ in range(max(EPOCHS, -(-STEPS // -(-len(labels) // BATCH))) if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            batch, step = order[at:at + BATCH], step + 1
            owner = np.repeat(np.arange(len(batch)), [len(features[i]) for i in batch])
            ids = np.concatenate([features[i] for i in batch])
            margin, total, value = model._sums(owner, ids, len(batch))
            wrong = (1 / (1 + np.exp(-margin)) - labels[batch]) * weights[batch]
            error = wrong[owner] * value
            slope = np.empty((len(ids), FACTORS + 1))
            slope[:, 0] = error
            slope[:, 1:] = error[:, None] * (total[owner] - model.factors[ids] * value[:, None])
            gradient = np.stack([np.bincount(ids, slope[:, k], FEATURES) for k in range(FACTORS + 1)], axis=1) / len(batch)
            gradient[:, 1:] += DECAY * model.factors
            moments[0] += 0.1 * (gradient - moments[0])
            moments[1] += 0.01 * (gradient ** 2 - moments[1])
            change = RATE * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
            model.weights -= change[:, 0]
            model.factors -= change[:, 1:]
            model.bias -= RATE * float(wrong.mean())
    return model


def _lengths(recorded: pa.Array) -> np.ndarray:
    return pc.fill_null(recorded.cast(pa.int64()), -1).to_numpy(zero_copy_only=False)


def _feature_lists(texts: pa.Array, recorded: pa.Array) -> pa.Array:
    lengths, sizes, ids = _lengths(recorded), [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for block in blocks(texts):
        owner, found = _block_features(block, lengths[block.first:block.first + block.n])
        sizes.append(np.bincount(owner, minlength=block.n))
        ids.append(found)
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> FactorisationMachine:
    """Fit on labelled documents; ``labels`` has ``doc_id`` and the label, 0 or 1."""
    of_rows = F.arrow_udf(lambda texts, recorded: _feature_lists(texts, recorded), "array<int>").asNondeterministic()
    sample = labelled_sample(docs.select("doc_id", "text", "n_chars"), labels, label)
    rows = sample.select(of_rows("text", "n_chars").alias("ids"), "label", F.xxhash64("doc_id").alias("at"))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(at, ids, label) for b in batches for ids, label, at in zip(
            (x.values.to_numpy() for x in b.column(0)), b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True)]
        table.sort(key=lambda row: row[0])
        model = fit([ids for _, ids, _ in table], np.array([label for *_, label in table], float))
        packed = np.concatenate([[model.bias], model.weights, model.factors.ravel()]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()])], ["model"])

    packed = np.frombuffer(rows.repartition(1).mapInArrow(fitted, "model binary").first()["model"], np.float32)
    return FactorisationMachine(float(packed[0]), packed[1:FEATURES + 1], packed[FEATURES + 1:].reshape(FEATURES, FACTORS))


def quality_score(model: FactorisationMachine, text: str | Column = "text", n_chars: str | Column = "n_chars") -> Column:
    """The probability, from 0 to 1, that a text is of good quality."""
    def of_rows(texts: pa.Array, recorded: pa.Array) -> pa.Array:
        lengths = _lengths(recorded)
        scores = [model.score(*_block_features(b, lengths[b.first:b.first + b.n]), b.n) for b in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return F.arrow_udf(of_rows, "double").asNondeterministic()(text, n_chars)


def document_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model that saw no label of the held-out ones."""
    model = fit_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def of_good_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least the threshold."""
    return docs.withColumn("_score", quality_score(model)).filter(F.col("_score") >= threshold).drop("_score")
