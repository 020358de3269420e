"""The pieces into which a word-level BPE tokenizer cuts texts before it merges anything.

Works for tokenizer files that normalise by NFC and lower case and split by the
common pattern of English contractions, letter runs, single numbers and runs of
other signs. Kinds of characters come from the tokenizer library itself, once
for each character met, so new Unicode versions make no difference.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from revwatch.llm.words import hashes

#: The only split pattern, and normaliser steps, that ``Splitter`` reproduces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
STEPS = ["NFC", "Replace", "Lowercase"]
SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _plain(text: str) -> str:
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Splitter:
    """Finds the pieces of many texts at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        steps = [x["type"] for x in settings["normalizer"]["normalizers"]]
        if split != PATTERN or steps != STEPS or settings["decoder"] is not None:
            raise ValueError(f"{path} isn't a word-level tokenizer of the known kind")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, self.special)))
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._odd: dict[str, bool] = {}

    def _is_odd(self, character: str) -> bool:
        """Whether Python and the library disagree on a character's plain form."""
        if character not in self._odd:
            self._odd[character] = unicodedata.category(character) == "Cn" or (
                not character.isspace() and self.tokenizer.normalizer.normalize_str(character) != _plain(character))
        return self._odd[character]

    def normalise(self, text: str) -> str:
        """Lower case and composed, as the library has it but for kinds of white space."""
        if text.isascii():
            return text.lower()
        if any(map(self._is_odd, set(text))):
            return self.tokenizer.normalizer.normalize_str(text)
        return _plain(text)

    def kinds(self, characters: np.ndarray) -> np.ndarray:
        """The kind of each code point."""
        found = self._kinds[characters]
        if (found == UNKNOWN).any():
            for code in np.unique(characters[found == UNKNOWN]).tolist():
                # After a letter: a letter joins it, a number and its copy are two pieces, other signs one.
                spans = [b - a for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str("a" + 2 * chr(code))]
                self._kinds[code] = {(1,): SPACE, (3,): LETTER, (1, 1, 1): NUMBER, (1, 2): OTHER}[tuple(spans)]
            found = self._kinds[characters]
        return found

    def segments(self, text: str) -> tuple[list[str], list[str]]:
        """Normalised text between special tokens, and the special tokens."""
        if "<|" not in text:
            return [self.normalise(text)], []
        return [self.normalise(x) for x in self._special.split(text)], self._special.findall(text)

    def starts(self, characters: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each code point; white space begins none."""
        kind = self.kinds(characters)
        before = np.concatenate([[SPACE], kind[:-1]]).astype(np.uint8)
        begins = (kind != SPACE) & ((kind != before) | (kind == NUMBER))
        # An apostrophe that opens a run of signs takes the letters of a contraction with it.
        marks = np.flatnonzero(begins & (characters == 0x27))
        following = np.concatenate([characters, np.zeros(2, characters.dtype)])
        for letters in CONTRACTIONS:
            found = marks[(following[marks + 1] == ord(letters[0])) & (following[marks + len(letters)] == ord(letters[-1]))]
            begins[found + 1] = False
            rest = found + len(letters) + 1
            rest = rest[rest < len(kind)]
            begins[rest] = kind[rest] != SPACE
        return begins


class Pieces:
    """The pieces of several texts: ``words`` are the distinct ones, ``codes`` says which, ``bounds`` cuts by text."""

    def __init__(self, splitter: Splitter, texts: list[str]):
        segments, special, owner = [], [], []
        for k, text in enumerate(texts):
            plain, marked = splitter.segments(text)
            for j, segment in enumerate(plain):
                segments.append(segment)
                owner.append(k)
                special.append(marked[j] if j < len(marked) else "")
        lengths = np.array([len(s) + 1 for s in segments], np.int64)
        joined = "\n".join(segments) + "\n"
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        at = np.flatnonzero(splitter.starts(characters))
        spaces = np.flatnonzero(splitter.kinds(characters) == SPACE)
        ends = np.minimum(np.append(at[1:], len(characters)), spaces[np.searchsorted(spaces, at)])
        byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        keys = hashes(data, byte[at], byte[ends])
        _, first, codes = np.unique(keys, return_index=True, return_inverse=True)
        content = data.tobytes()
        self.words = [content[a:b] for a, b in zip(byte[at[first]].tolist(), byte[ends[first]].tolist(), strict=True)]
        segment = np.searchsorted(np.cumsum(lengths), at, "right")
        owner, marked = np.array(owner, np.int64), [k for k, s in enumerate(special) if s]
        if marked:  # special tokens follow the segment before them
            table = {s: len(self.words) + k for k, s in enumerate(splitter.special)}
            self.words += [s.encode() for s in splitter.special]
            places = np.searchsorted(segment, marked, "right")
            codes = np.insert(codes, places, [table[special[k]] for k in marked])
            segment = np.insert(segment, places, marked)
        self.codes = codes.astype(np.int32)
        self.bounds = np.searchsorted(owner[segment], np.arange(len(texts) + 1)) if len(segment) else np.zeros(len(texts) + 1, np.int64)


@lru_cache(maxsize=4)
def splitter(path: str) -> Splitter:
    """One splitter for each file and Python process."""
    return Splitter(path)
