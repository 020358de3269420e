"""Toxicity by gradient-boosted trees over a few dense figures.

For every text, tasks measure how dense insults and learned hostile stems are,
how near an insult stands to a word that addresses the reader, and the rates of
capitals, punctuation and disguised spelling. Boosted trees turn the figures
into a raw score, and isotonic regression turns that into a probability. It is fitted on
labelled rows that neither the trees nor the learned stems have seen.

Cases: a null or empty text has all figures zero and the score that such texts
get; texts are read whole; without labelled rows of both kinds every score is
the share of toxic ones among them, or 0; equal texts score equally; other columns do
not matter; an empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.labelled import labelled_sample
from revwatch.llm.words import ALPHANUMERIC, LOWER, Block, blocks, hashes
from revwatch.session import checkpoint_root

THRESHOLD = 0.7
TREES, DEPTH, STEP = 20, 4, 0.3
CALIBRATION_SHARE = 0.3
#: Learned hostile words and stems: at most so many, each in so many toxic sampled texts and so much more often in
#: them. A stem is the first so many bytes of a word, which covers its endings in languages that inflect.
LEARNED_WORDS, LEAST_TEXTS, LEAST_RATIO = 300, 8, 6.0
STEMS = (5, 6, 7)

#: Common English words used to insult.
INSULTS = """
    arsehole asshole bastard bigot bitch brainless clown coward creep cretin crap cunt degenerate
    despicable dickhead dimwit disgrace disgusting douchebag dumb dumbass dunce fool freak fuck fucking
    garbage halfwit hideous idiot idiotic idiots imbecile jackass jerk kys lame liar loser losers lowlife
    lunatic maggot moron moronic morons nitwit numbskull parasite pathetic pig prick psycho rat repulsive
    retard retarded revolting scum scumbag shit simpleton sleazy slut stupid swine trash twat ugly useless
    vermin vile wanker weirdo whore wimp worthless wretch
""".split()
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted".split()

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_MARK = ((_BYTES > 0x20) & (_BYTES < 0x30)) | ((_BYTES > 0x39) & (_BYTES < 0x41)) | ((_BYTES > 0x5A) & (_BYTES < 0x61)) | ((_BYTES > 0x7A) & (_BYTES < 0x7F))
#: Digits and signs that stand in for letters.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(b"01345789@$")] = list(b"oieastbgas")
_DISGUISE = np.isin(_BYTES, list(b"01345789@$*"))
_WORDLIKE = ALPHANUMERIC | np.isin(_BYTES, list(b"@$*"))

FIGURES = ("insults", "insult_rate", "learned", "learned_rate", "nearness", "capitals", "punctuation", "disguised")
SCHEMA = ", ".join(f"{name} double" for name in FIGURES)


def _hashes_of(words: list[str]) -> np.ndarray:
    found = []
    for block in blocks(pa.array([" ".join(words)], pa.string()), lower=True):
        starts, ends, _ = block.spans(ALPHANUMERIC)
        found.append(hashes(block.data, starts, ends))
    return np.unique(np.concatenate(found))


def _stems(block: Block, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word's stems; a word as short as a stem is its own."""
    return [hashes(block.data, starts, np.minimum(starts + size, ends)) for size in STEMS]


def _distinct_stems(texts: pa.Array) -> pa.Array:
    """Hashes of all words and stems of each text, each once."""
    sizes, found = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for block in blocks(texts, lower=True):
        starts, ends, of = block.spans(ALPHANUMERIC)
        keys = np.concatenate([hashes(block.data, starts, ends), *_stems(block, starts, ends)])
        owner = np.tile(of, len(STEMS) + 1)
        order = np.lexsort([keys, owner])
        keys, owner = keys[order], owner[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
        sizes.append(block.total(owner[new]))
        found.append(keys[new])
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))


def _nearness(hits: np.ndarray, address: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Per text, the greatest 1 / (1 + distance in words) of an insult and a word of address."""
    out = np.zeros(n)
    if not len(hits) or not len(address):
        return out
    after = np.searchsorted(address, hits)
    for k in (np.maximum(after - 1, 0), np.minimum(after, len(address) - 1)):
        other = address[k]
        same = texts[other] == texts[hits]
        np.maximum.at(out, texts[hits][same], 1 / (1 + np.abs(other - hits)[same]))
    return out


def _block_figures(block: Block, insults: np.ndarray, learned: np.ndarray, address: np.ndarray) -> np.ndarray:
    raw = block.data
    places = [np.searchsorted(block.bounds, np.flatnonzero(kind[raw]), "right") - 1 for kind in (_UPPER, _MARK)]
    block.data = LOWER[raw]
    starts, ends, texts = block.spans(ALPHANUMERIC)
    words = hashes(block.data, starts, ends)
    hits, hostile = np.isin(words, insults), np.isin(words, learned)
    for stems in _stems(block, starts, ends):
        hostile |= np.isin(stems, learned)
    near = _nearness(np.flatnonzero(hits | hostile), np.flatnonzero(np.isin(words, address)), texts, block.n)
    # Spellings such as "1d10t": a word with stand-ins before its last letter, read as the letters they stand for.
    begin, end, of = block.spans(_WORDLIKE)
    marked = np.concatenate([np.zeros(1, np.int64), np.cumsum(_DISGUISE[block.data])])
    stand_ins = marked[end] - marked[begin]
    posing = (stand_ins > 0) & ~_DISGUISE[block.data[end - 1]]
    mixed = posing & (2 * stand_ins <= end - begin)
    spelled = np.isin(hashes(_PLAIN[block.data], begin[posing], end[posing]), insults)
    insulting = block.total(texts[hits]) + block.total(of[posing][spelled])
    n_words, size = np.maximum(block.total(texts), 1), np.maximum(np.diff(block.bounds), 1)
    return np.stack([
        insulting, insulting / n_words, block.total(texts[hostile]), block.total(texts[hostile]) / n_words, near,
        block.total(places[0]) / size, block.total(places[1]) / size, block.total(of[mixed]) / n_words,
    ], axis=1)


def figures(text: Column, learned: list[int]) -> Column:
    """The struct of ``FIGURES`` of a text."""
    lists = [_hashes_of(INSULTS), np.array(learned, np.int64).view(np.uint64), _hashes_of(SECOND_PERSON)]

    def of_texts(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(FIGURES))), *(_block_figures(b, *lists) for b in blocks(texts))])
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], list(FIGURES))

    return F.arrow_udf(of_texts, SCHEMA).asNondeterministic()(text)


def hostile_stems(sample: DataFrame) -> list[int]:
    """Hashes of words and stems that occur far more often in toxic texts, the most telling first."""
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    total = sample.agg(toxic.alias("toxic"), clean.alias("clean")).first()
    if not total.toxic or not total.clean:
        return []
    stems = F.arrow_udf(lambda texts: _distinct_stems(texts), "array<long>").asNondeterministic()("text")
    ratio = ((F.col("toxic") + 0.5) / total.toxic) / ((F.col("clean") + 0.5) / total.clean)
    found = (
        sample.select(stems.alias("stems"), "label").select(F.explode("stems").alias("stem"), "label")
        .groupBy("stem").agg(toxic.alias("toxic"), clean.alias("clean"))
        .filter((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        .orderBy((F.col("toxic") * F.log(ratio)).desc(), "stem").limit(LEARNED_WORDS)
    )
    return [r.stem for r in found.collect()]


@dataclass
class ToxicityModel:
    learned: list[int]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def score(self, docs: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """Add the probability that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(into, F.lit(self.prior))
        rows = docs.select(F.struct(*docs.columns).alias("row"), figures(F.col(text), self.learned).alias("f")).select("row", "f.*")
        scored = self.calibration.transform(_raw_score(self.trees.transform(_as_vector(rows))))
        return scored.select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("_score")).withColumn(
            into, F.col("_score")).drop("_score")


def _as_vector(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FIGURES), outputCol="features").transform(rows)


def _raw_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; ``labels`` has ``doc_id`` and the label, 0 or 1."""
    checkpoint_root(docs.sparkSession)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    # The documents are read once; all that follows reads the sample.
    sample = labelled_sample(docs.select("doc_id", "text"), labels, label).select("text", "label", part.alias("part")).checkpoint()
    fitted = F.col("part") >= 100 * CALIBRATION_SHARE
    learned = hostile_stems(sample.filter(fitted))
    rows = sample.select("label", "part", figures(F.col("text"), learned).alias("f"))
    rows = _as_vector(rows.select("label", "part", "f.*")).select("label", "part", "features").coalesce(8).checkpoint()
    seen, unseen = rows.filter(fitted), rows.filter(~fitted)
    kinds = [{r.label for r in part.select("label").distinct().collect()} for part in (seen, unseen)]
    if kinds != [{0, 1}] * 2:
        share = rows.agg(F.avg("label")).first()[0]
        return ToxicityModel(learned, None, None, float(share or 0))
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=3).fit(seen)
    judged = _raw_score(trees.transform(unseen)).select(F.col("label").cast("double").alias("label"), "raw")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(judged)
    return ToxicityModel(learned, trees, calibration, 0.0)


def document_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model that saw no label of the held-out ones."""
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
