"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

A text of bad quality often says the same again: templates, menus, looping
generators. For several run lengths, the rules measure the share of a text's
characters inside word runs that repeat an earlier run, and the share in lines
that repeat an earlier line. Long runs are given less room than short
ones, since they hardly repeat by chance. Limits follow the published rules for
web corpora.

Cases: a null or empty text has no words and is rejected; a text of any length
is measured whole; equal rows get equal results; an empty table gives an empty
table. Other columns pass through, and a column that already has the result's
name is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.words import LINES, SPACED, Block, blocks, grams, hashes, mixed

#: Largest share of characters inside repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines, and of characters in lines, that repeat an earlier line.
LINE_LIMIT, LINE_CHARACTER_LIMIT = 0.30, 0.20
#: Characters that mark up rather than say something.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
SHORT_RUN = 3

FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_lines": pa.int64(),
    "n_dup_lines": pa.int64(), "dup_line_chars": pa.int64(), "n_repeat_words": pa.int64(),
    "repeat_chars": pa.list_(pa.int64()),
}
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long,"
          " dup_line_chars long, n_repeat_words long, repeat_chars array<long>")


def _again(keys: np.ndarray, first: bool) -> np.ndarray:
    """Whether each key occurred earlier; with ``first``, or occurs again later."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    if first:
        out[order[:-1]] |= same
    return out


def _in_repeated_runs(words: np.ndarray, texts: np.ndarray, n: int, first: bool = False) -> np.ndarray:
    """Words inside runs of ``n`` words that repeat an earlier run of the same text.

    With ``first``, the words of the run's first occurrence belong to them.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < n:
        return covered
    whole = np.flatnonzero(texts[:len(words) - n + 1] == texts[n - 1:])
    keys = mixed(grams(words, n)[whole]) + texts[whole].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    hits = whole[_again(keys, first)]
    for k in range(n):
        covered[hits + k] = True
    return covered


def _repeated_lines(block: Block, word_starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text: lines with a word, those equal to an earlier one, and the characters of the latter."""
    starts, ends, texts = block.spans(LINES)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, texts = starts[worded], ends[worded], texts[worded]
    keys = hashes(block.data, starts, ends) + texts.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    again = texts[~first]
    return block.total(texts), block.total(again), block.total(again, block.characters(starts, ends)[~first])


def _measure_block(block: Block) -> list[np.ndarray]:
    starts, ends, texts = block.spans(SPACED)
    words, characters = hashes(block.data, starts, ends), block.characters(starts, ends)
    symbols = np.flatnonzero(SYMBOLS[block.data])
    repeated = np.stack([
        block.total(texts, characters * _in_repeated_runs(words, texts, n)) for n in RUN_LIMITS
    ], axis=1)
    return [
        block.total(texts), block.total(texts, characters),
        block.total(np.searchsorted(block.bounds, symbols, "right") - 1),
        *_repeated_lines(block, starts),
        block.total(texts, _in_repeated_runs(words, texts, SHORT_RUN, first=True)), repeated,
    ]


def measure(texts: pa.Array) -> pa.Array:
    """Repetition figures of each text, see ``FIELDS``."""
    parts = [_measure_block(b) for b in blocks(texts)]
    if not parts:
        return pa.array([], pa.struct(FIELDS.items()))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    runs = columns.pop()
    listed = pa.ListArray.from_arrays(
        pa.array(np.arange(len(runs) + 1, dtype=np.int32) * len(RUN_LIMITS)), pa.array(runs.ravel()))
    return pa.StructArray.from_arrays([*map(pa.array, columns), listed], list(FIELDS))


def add_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add a struct of repetition figures, with the verdicts ``base_failed`` and ``kept``."""
    measured = F.arrow_udf(_measure_udf, SCHEMA).asNondeterministic()
    out = docs.withColumn(into, measured(F.col(text)))
    r = F.col(into)
    return out.withColumn(into, r.withField("base_failed", base_failed(r)).withField("kept", kept(r)))


def _measure_udf(texts: pa.Array) -> pa.Array:
    return measure(texts)


def base_failed(r: Column) -> Column:
    """Too short, or more than half of the words in repeated runs of three."""
    return (r["n_words"] < MIN_WORDS) | (100 * r["n_repeat_words"] > 50 * r["n_words"])


def kept(r: Column) -> Column:
    """Whether a text passes the base rules and stays within every repetition limit."""
    good = ~base_failed(r) & (r["n_dup_lines"] <= LINE_LIMIT * r["n_lines"]) & (
        r["dup_line_chars"] <= LINE_CHARACTER_LIMIT * r["word_chars"])
    for k, limit in enumerate(RUN_LIMITS.values()):
        good &= r["repeat_chars"][k] <= limit * r["word_chars"]
    return good


def without_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns."""
    return add_repetition(docs, into="_repetition").filter(F.col("_repetition")["kept"]).drop("_repetition")


def document_repetition(docs: DataFrame) -> DataFrame:
    """Repetition figures and verdicts, one row per document."""
    r = add_repetition(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    return r.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_lines", "dup_line_chars", "repeat_chars")
