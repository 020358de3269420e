"""BPE ids of whole corpora through a table of distinct words.

A word-level tokenizer gives a word the same ids wherever it stands, and a
corpus repeats its words. So texts are split into words, every distinct word is
encoded once, and the ids are joined back by position.

Texts are handled in blocks of neighbouring documents. A block lists its
distinct words and holds documents as numbers into that list, so a word is
shuffled once for each block, however often it occurs. Words travel in lists,
one for each block and part of the table; parts are cut by a checksum of the
word, so all copies of a word meet. Documents themselves are written bucketed by
block and stay where they are.

Ids are decoded by a join with the tokenizer's pieces. Ids count up from zero,
so the join is by index, and the vocabulary file bounds the list's size.

Cases: a null or empty text has no ids and decodes to an empty text; special
tokens inside a text are found as the tokenizer's library does by default;
repeated rows are encoded each; a text longer than a block is a block of its
own; other columns do not matter; an empty table gives an empty table.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, pre_tokenizers

from revwatch.llm.pieces import Pieces, splitter
from revwatch.session import work_dir

#: Characters of text in a block, about; a longer text is a block of its own.
BLOCK_CHARACTERS = 8_000_000
_PART_CHARACTERS = 1_000_000
_DECODED_ROWS, _ENCODED_WORDS = 512, 10_000
_IDS = pa.list_(pa.int32())


@lru_cache(maxsize=4)
def _word_encoder(path: str) -> Tokenizer:
    """The tokenizer for words that are already split and normalised."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def _cut(texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about so many characters."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, k
            start, size = k, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def _coded(texts: list[str], path: str) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of a block, and each text as numbers into them."""
    table: dict[bytes, int] = {}
    out = []
    for a, b in _cut(texts, _PART_CHARACTERS):
        found = Pieces(splitter(path), texts[a:b])
        codes = np.array([table.setdefault(w, len(table)) for w in found.words], np.int32)[found.codes]
        out += np.split(codes, found.bounds[1:-1])
    return list(table), out


def _packed(numbers: np.ndarray) -> bytes:
    """How many bytes each number has, three or four, then as many runs of bytes: those of high bytes compress well."""
    width = 3 if numbers.max(initial=0) < 1 << 24 else 4
    return bytes([width]) + numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    runs = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    numbers = np.zeros((runs.shape[1], 4), np.uint8)
    numbers[:, :len(runs)] = runs.T
    return numbers.view("<i4").ravel()


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Values cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def split_words(docs: DataFrame, path: str, parts: int) -> DataFrame:
    """Blocks of documents and of their distinct words.

    A document's row has ``block``, ``doc_id`` and ``codes``, its words as places
    in the block's table. A word list's row has ``block``, ``part``, the ``words``,
    one on each line, and their ``places``. Numbers are packed.
    """
    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            for a, b in _cut(texts, BLOCK_CHARACTERS):
                words, codes = _coded(texts[a:b], path)
                yield rows_of(block, doc_id=batch.column(0).slice(a, b - a), codes=pa.array(map(_packed, codes), pa.binary()))
                part = np.array([zlib.crc32(w) % parts for w in words], np.int32)
                places = np.argsort(part, kind="stable").astype(np.int32)
                found, first = np.unique(part[places], return_index=True)
                places = np.split(places, first[1:]) if len(places) else []
                yield rows_of(block, part=pa.array(found), words=pa.array([b"\n".join([words[k] for k in own]) for own in places], pa.binary()),
                              places=pa.array(map(_packed, places), pa.binary()))
                block += 1

    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "codes": "binary", "part": "int", "words": "binary", "places": "binary"}
    types = {"doc_id": to_arrow_type(docs.schema["doc_id"].dataType), "codes": pa.binary(), "part": pa.int32(), "words": pa.binary(), "places": pa.binary()}

    def rows_of(block: int, **columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        missing = {name: pa.nulls(n, kind) for name, kind in types.items()}
        rows = {"block": pa.array(np.full(n, block))} | missing | columns
        return pa.RecordBatch.from_arrays(list(rows.values()), list(rows))

    return docs.select("doc_id", "text").mapInArrow(of_rows, "block long, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _encoded(words: list[bytes], path: str) -> pa.Array:
    """The ids of each word, a few words at a time."""
    encode_some = _word_encoder(path).encode_batch
    parts = (encode_some([w.decode() for w in words[k:k + _ENCODED_WORDS]], add_special_tokens=False)
             for k in range(0, len(words), _ENCODED_WORDS))
    return pa.concat_arrays([pa.array([], _IDS), *(pa.array([x.ids for x in part], _IDS) for part in parts)])


@lru_cache(maxsize=4)
def _pieces(path: str) -> pa.Array:
    """The vocabulary's pieces, each at the place of its id."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    pieces = {i: piece for piece, i in settings["model"]["vocab"].items()} | {x["id"]: x["content"] for x in settings["added_tokens"]}
    return pa.array([pieces.get(i) for i in range(max(pieces) + 1)])


def _spoken(lists: pa.Array, path: str) -> pa.Array:
    """The pieces of each list of ids, with spaces between them."""
    sizes, out = pc.fill_null(lists.value_lengths(), 0).to_numpy(), [pa.array([], pa.string())]
    for at in range(0, len(lists), _DECODED_ROWS):
        pieces = _pieces(path).take(lists.slice(at, _DECODED_ROWS).flatten())
        out.append(pc.binary_join(_lists(pieces, sizes[at:at + _DECODED_ROWS]), " "))
    return pa.concat_arrays(out)


def decode(ids: str | Column, path: str) -> Column:
    """The text of a list of ids; a null list has an empty text."""
    def of_lists(lists: pa.Array) -> pa.Array:
        return _spoken(lists, path)

    return F.arrow_udf(of_lists, "string").asNondeterministic()(ids)


def _encoded_lists(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Encode word lists that come in order of their ``part``; a word's ids are kept until its part ends."""
    part, table, encoded = None, {}, pa.array([], _IDS)
    for batch in batches:
        rows = []
        for own, run in groupby(zip(batch["part"].to_pylist(), batch["words"].to_pylist(), strict=True), itemgetter(0)):
            if own != part:
                part, table, encoded = own, {}, pa.array([], _IDS)
            listed, known = [words.split(b"\n") for _, words in run], len(table)
            for word in chain.from_iterable(listed):
                table.setdefault(word, len(table))
            encoded = pa.concat_arrays([encoded, _encoded(list(islice(table, known, None)), path)])
            for words in listed:
                ids = encoded.take(pa.array([table[w] for w in words], pa.int32()))
                rows.append((_packed(ids.value_lengths().to_numpy()), _packed(ids.flatten().to_numpy())))
        sizes, ids = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([
            batch["block"], batch["places"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], ["of_block", "places", "sizes", "ids"])


def encode_words(lists: DataFrame, path: str) -> DataFrame:
    """The ``ids`` of listed words, end to end, with their ``sizes`` and the words' places in the block, all packed.

    All lists that may share words come one after another to one task, so each
    distinct word of the table is encoded once.
    """
    return lists.repartition("part").sortWithinPartitions("part").select("block", "part", "words", "places").mapInArrow(
        lambda batches: _encoded_lists(batches, path), "of_block long, places binary, sizes binary, ids binary")


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [_unpacked(packed) for packed in column.to_pylist()]


def _joined_back(documents: pa.Table, words: pa.Table) -> pa.Array:
    """The ids of each of a block's documents."""
    codes = _numbers(documents["codes"])
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
    if not bounds[-1]:
        return pa.array([[]] * len(codes), _IDS)
    ids, sizes, places = (np.concatenate(_numbers(words[name])) for name in ("ids", "sizes", "places"))
    ids = _lists(pa.array(ids), sizes).take(pa.array(np.argsort(places))).take(pa.array(np.concatenate(codes)))
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    return _lists(ids.flatten(), np.diff(ends[bounds]))


def encode(docs: DataFrame, path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row. ``path`` is the tokenizer's file, which every executor has.

    With ``decoded``, the text decoded from the ids comes along, which spares a
    second Python process beside each task.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"words_{uuid.uuid4().hex}"
    (
        split_words(docs, path, parts).write.bucketBy(parts, "block")
        .option("path", work_dir(spark, "words")).option("compression", "zstd").saveAsTable(name)
    )
    split = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its name only: the files lie in the work folder
    documents, lists = split.filter("part IS NULL"), split.filter("part IS NOT NULL")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded

    def of_block(rows: pa.Table, words: pa.Table) -> pa.Table:
        ids = _joined_back(rows, words)
        return pa.table({"doc_id": rows["doc_id"], "ids": ids} | ({"decoded": _spoken(ids, path)} if decoded else {}))

    words = encode_words(lists, path).groupBy("of_block")
    return documents.select("block", "doc_id", "codes").groupBy("block").cogroup(words).applyInArrow(of_block, schema)


def with_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, and digests of the ids and of the text decoded from them, then the ids."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def document_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return with_digests(encode(docs, path, decoded=True)).drop("ids")
