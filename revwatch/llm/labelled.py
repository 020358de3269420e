"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE_ROWS = 20_000
SEED = 5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents, drawn evenly by a hash of their ids, with the label as ``label``.

    The drawn ids are few by this bound, so they are broadcast and the
    documents are only scanned.
    """
    drawn = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(rows)
    )
    return docs.drop("label").join(F.broadcast(drawn), "doc_id")
