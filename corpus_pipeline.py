"""From raw documents to training tokens, in stages that are each written and read again.

Usage: ``run(spark, folder)`` over a folder with the tables ``documents``,
``labels`` and ``benchmark``. Every stage works on what the one before it kept.

Cases: documents without text, or with too little of it, go in the first stage;
texts are read whole; rows that agree in id and text come out once; of ties the
smallest id stays; other columns are carried along up to the last stage; an
empty table gives an empty result, and without labels or benchmark items their
stages keep what they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revwatch.llm.bpe import encode, with_digests
from revwatch.llm.decontamination import without_contaminated
from revwatch.llm.quality_model import fit_quality, of_good_quality
from revwatch.llm.queries import in_fold, tokenizer_path
from revwatch.llm.repetition import without_repetitive
from revwatch.llm.simhash import one_of_each_group
from revwatch.session import work_dir
from revwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or repeat themselves."""
    return without_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.

    The model learns from the whole labelled corpus, as the rules before have
    already taken most bad examples out of ``docs``.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    return of_good_quality(docs, fit_quality(read_table(spark, sf_dir, "documents"), labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each remaining document, with digests to check them by."""
    return with_digests(encode(docs, tokenizer_path(), decoded=True))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
