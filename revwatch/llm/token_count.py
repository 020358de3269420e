"""Token counts by finite-state transducers compiled from a BPE vocabulary.

Two machines count the tokens of a text. The first reads kinds of characters and
marks where pieces begin. Its few states let a text be cut anywhere: each chunk
is turned into a map from entry state to exit state, maps are composed by a
parallel prefix scan, and then all chunks run side by side from their true entry
states. The second machine reads the bytes of a piece, and each of its
transitions carries how many tokens it adds. It is compiled from the merge list
as words need it.

The second machine rests on a property of BPE: tokens in a row are the encoding
of their text exactly if every two neighbours are the encoding of theirs. So
every prefix of a piece has one last token, found from the last tokens of
shorter prefixes, and only prefixes within the reach of a token that may still
grow can matter later. These are the machine's state.

Cases: a null or empty text has no tokens; special tokens inside a text count as
one each, as in the tokenizer's library; texts are read whole; repeated rows are
counted each; other columns do not matter; an empty table gives an empty table.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.llm.pieces import LETTER, NUMBER, OTHER, SPACE, Splitter, splitter
from revwatch.llm.words import hashes

LIMIT = 2048
CHUNK = 512
PART_CHARACTERS = 1_000_000
#: Transitions kept before the machine is compiled anew, and counted words kept before they are forgotten.
MOST_TRANSITIONS, MOST_WORDS = 1_000_000, 1_000_000
_NEVER = 1 << 60

#: Symbols of the first machine: four kinds of characters, the apostrophe, and the letters of contractions.
APOSTROPHE = 4
_LETTERS = {c: 5 + k for k, c in enumerate("stmdrvle")}
_SYMBOLS = 5 + len(_LETTERS)
#: Its states: nothing open, a letter run, after a number, a run of signs, an apostrophe that opened a piece, that and
#: the first letter of ``'re``, ``'ve`` or ``'ll``, and a whole contraction.
_NONE, _RUN, _NUMBER, _SIGNS, _QUOTE, _R, _V, _L, _DONE = range(9)
_HERE, _BEFORE = 1, 2


def _splitting_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state by state and symbol, and whether a piece begins at this character or began one before."""
    to, marks = np.zeros((9, _SYMBOLS), np.uint8), np.zeros((9, _SYMBOLS), np.uint8)
    letters = list(_LETTERS.values())
    for state in range(9):
        for symbol in range(_SYMBOLS):
            if symbol == SPACE:
                to[state, symbol] = _NONE
            elif symbol == LETTER or symbol in letters:
                to[state, symbol], marks[state, symbol] = _RUN, 0 if state in (_RUN, _R, _V, _L) else _HERE
            elif symbol == NUMBER:
                to[state, symbol], marks[state, symbol] = _NUMBER, _HERE
            elif state in (_SIGNS, _QUOTE):
                to[state, symbol] = _SIGNS
            else:
                to[state, symbol], marks[state, symbol] = _QUOTE if symbol == APOSTROPHE else _SIGNS, _HERE
            if state in (_R, _V, _L):
                marks[state, symbol] |= _BEFORE  # no contraction: its first letter began a piece
    for letter in "stmd":
        to[_QUOTE, _LETTERS[letter]], marks[_QUOTE, _LETTERS[letter]] = _DONE, 0
    for state, first, second in ((_R, "r", "e"), (_V, "v", "e"), (_L, "l", "l")):
        to[_QUOTE, _LETTERS[first]], marks[_QUOTE, _LETTERS[first]] = state, 0
        to[state, _LETTERS[second]], marks[state, _LETTERS[second]] = _DONE, 0
    return to, marks


_TO, _MARKS = _splitting_machine()


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Run the first machine over a text's symbols, all chunks at once."""
    size = len(symbols)
    rows = -(-size // CHUNK)
    steps = np.ascontiguousarray(np.append(symbols, np.zeros(rows * CHUNK - size, np.uint8)).reshape(rows, CHUNK).T)
    maps = np.tile(np.arange(9, dtype=np.uint8), (rows, 1))
    for step in steps:
        maps = _TO[maps, step[:, None]]
    reach = 1
    while reach < rows:  # afterwards each row maps the text's start to the end of its chunk
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.int64), axis=1)
        reach *= 2
    state = np.append(np.uint8(_NONE), maps[:-1, _NONE])
    marks = np.empty((CHUNK, rows), np.uint8)
    for k, step in enumerate(steps):
        marks[k] = _MARKS[state, step]
        state = _TO[state, step]
    marks = marks.T.ravel()[:size]
    begins = (marks & _HERE) > 0
    begins[:-1] |= (marks[1:] & _BEFORE) > 0
    return begins


class CountingMachine:
    """Tokens of a piece, by transitions compiled on demand."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ending = model["end_of_word_suffix"] or ""
        self.tokens = model["vocab"]
        self.ranks, self.halves = {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.ranks[a, b] = rank
            self.halves[a + b] = (a, b, rank)
        self.growing = {token[:k] for token in self.tokens for k in range(1, len(token.removesuffix(self.ending)))}
        self.growing |= {token.removesuffix(self.ending) for token in self.tokens if token.endswith(self.ending)}
        self.letters = self._byte_letters()
        self._edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}
        self._forget()

    @staticmethod
    def _byte_letters() -> list[str]:
        """The printable letter that stands for each byte in byte-level vocabularies."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = iter(range(0x100, 0x200))
        return [chr(b) if b in printable else chr(next(others)) for b in range(256)]

    def _forget(self) -> None:
        # A state: the letters that a later token may still take in, and for each prefix that ends
        # before or within them its last token and its count less the newest prefix's.
        self.states: dict[tuple, int] = {}
        self.known: list[tuple] = []
        self.moves: dict[int, tuple[int, int]] = {}
        self._state(("", ((None, 0),)))

    def _state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.known)
            self.known.append(key)
        return self.states[key]

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols at a token's edge while it is merged, each with the rank that ends it."""
        if (token, side) not in self._edges:
            out, end, part = [], _NEVER, token
            while True:
                out.append((part, end))
                if part not in self.halves:
                    break
                halves = self.halves[part]
                part, end = halves[side], halves[2]
            self._edges[token, side] = out[::-1]
        return self._edges[token, side]

    def neighbours(self, a: str | None, b: str) -> bool:
        """Whether two tokens stay apart: no merge across them comes before their own merges."""
        if a is None:
            return True
        if (a, b) not in self._neighbours:
            left, right, i, j = self._edge(a, 1), self._edge(b, 0), 0, 0
            apart = True
            while apart:
                (x, x_end), (y, y_end) = left[i], right[j]
                rank = self.ranks.get((x, y), _NEVER)
                if rank < x_end and rank <= y_end and rank < _NEVER:
                    apart = False
                elif x_end == y_end == _NEVER:
                    break
                elif x_end <= y_end:
                    i += 1
                else:
                    j += 1
            self._neighbours[a, b] = apart
        return self._neighbours[a, b]

    def _compile(self, state: int, byte: int, last: bool) -> tuple[int, int]:
        """The move on one more byte: next state and added tokens."""
        letters, prefixes = self.known[state]
        letters += self.letters[byte]
        for size in range(1, len(letters) + 1):
            token = letters[-size:] + (self.ending if last else "")
            before, count = prefixes[-size]
            if token in self.tokens and self.neighbours(before, token):
                break
        else:
            raise ValueError(f"no token ends {letters!r}")
        added = count + 1
        if last:
            return 0, added
        prefixes = (*((t, n - added) for t, n in prefixes), (token, 0))
        keep = len(letters)
        while keep and letters[-keep:] not in self.growing:
            keep -= 1
        return self._state((letters[len(letters) - keep:], prefixes[len(prefixes) - keep - 1:])), added

    def count(self, piece: bytes) -> int:
        """Tokens of a piece of at least one byte."""
        state, total, end = 0, 0, len(piece) - 1
        for k, byte in enumerate(piece):
            key = state << 9 | byte << 1 | (k == end)
            move = self.moves.get(key)
            if move is None:
                move = self.moves[key] = self._compile(state, byte, k == end)
            state = move[0]
            total += move[1]
        if len(self.moves) > MOST_TRANSITIONS:
            self._forget()
            self._neighbours.clear()
        return total


class TokenCounter:
    """Both machines of a tokenizer, and the counts of words met so far."""

    def __init__(self, path: str):
        self.splitter: Splitter = splitter(path)
        self.machine = CountingMachine(path)
        self.words: dict[bytes, int] = {}
        self._letters = np.zeros(128, np.uint8)
        self._letters[0x27] = APOSTROPHE
        for letter, symbol in _LETTERS.items():
            self._letters[ord(letter)] = symbol

    def _symbols(self, characters: np.ndarray) -> np.ndarray:
        symbols = self.splitter.kinds(characters).copy()
        special = self._letters[np.minimum(characters, 127)]
        return np.where((special > 0) & (characters < 127), special, symbols)

    def _count_words(self, words: list[bytes]) -> np.ndarray:
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        known, count = self.words, self.machine.count
        out = np.empty(len(words), np.int64)
        for k, word in enumerate(words):
            n = known.get(word)
            if n is None:
                n = known[word] = count(word)
            out[k] = n
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        parts, owner, totals = [], [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            plain, special = self.splitter.segments(text)
            parts += plain
            owner += [k] * len(plain)
            totals[k] = len(special)
        joined = "\n".join(parts) + "\n"
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        symbols = self._symbols(characters)
        at, spaces = np.flatnonzero(piece_starts(symbols)), np.flatnonzero(symbols == SPACE)
        if not len(at):
            return totals
        ends = np.minimum(np.append(at[1:], len(characters)), spaces[np.searchsorted(spaces, at)])
        byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        _, first, codes = np.unique(hashes(data, byte[at], byte[ends]), return_index=True, return_inverse=True)
        content = data.tobytes()
        counts = self._count_words([content[a:b] for a, b in zip(byte[at[first]].tolist(), byte[ends[first]].tolist(), strict=True)])
        segment = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), at, "right")
        return totals + np.bincount(np.array(owner)[segment], counts[codes], len(texts)).astype(np.int64)


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """One counter for each file and Python process."""
    return TokenCounter(path)


def token_count(text: str | Column, path: str) -> Column:
    """Tokens of a text by the tokenizer file at ``path``, which every executor has."""
    def of_texts(texts: pa.Array) -> pa.Array:
        rows, out, start, size = pc.fill_null(texts, "").to_pylist(), [np.zeros(0, np.int64)], 0, 0
        for k, row in enumerate(rows):
            size += len(row)
            if size > PART_CHARACTERS or k == len(rows) - 1:
                out.append(counter(path).count(rows[start:k + 1]))
                start, size = k + 1, 0
        return pa.array(np.concatenate(out))

    return F.arrow_udf(of_texts, "long").asNondeterministic()(text)


def document_token_counts(docs: DataFrame, path: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
