"""Ready-made jobs over the standard text tables, each ``(spark, folder) -> DataFrame``.

The jobs read ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<folder>/<name>.parquet``. Those that tokenize take the folder of tokenizer
files from the environment variable ``TOKENIZER_DIR``, which must name the same
local folder on all machines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.llm.bpe import document_tokens
from revwatch.llm.decontamination import document_contamination
from revwatch.llm.mixing import document_mix
from revwatch.llm.quality_model import document_quality
from revwatch.llm.repetition import document_repetition
from revwatch.llm.sharding import document_shards
from revwatch.llm.simhash import document_near_duplicates
from revwatch.llm.token_count import document_token_counts
from revwatch.llm.toxicity import document_toxicity
from revwatch.llm.vector_codes import code_digests
from revwatch.llm.warc import archived_pages
from revwatch.sources.tables import read_table

SHARDS = 8


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in one of several folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to train on."""
    return document_repetition(read_table(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that are nearly the same."""
    return document_near_duplicates(read_table(spark, folder, "documents"))


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Pages archived as WARC and read back, one row per capture."""
    return archived_pages(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; one document in three is held out from learning."""
    return document_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), in_fold(3, 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; one document in five is held out from learning."""
    return document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), in_fold(5, 0))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, to plan training budgets and context lengths."""
    return document_token_counts(read_table(spark, folder, "documents"), tokenizer_path())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return document_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Training shards that all have the corpus's mixture of sources."""
    return document_shards(read_table(spark, folder, "documents"), SHARDS)


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to BPE ids and decoded again."""
    return document_tokens(read_table(spark, folder, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes of each document."""
    return document_mix(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with the error that this brings."""
    return code_digests(read_table(spark, folder, "embeddings"))
