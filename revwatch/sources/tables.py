"""Batch readers of the standard tables, with explicit column selection.

Each reader selects only the columns a job needs, so the Parquet scan prunes
the rest (``ReadSchema`` in the plan), and leaves filters to the caller so
they are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
LANDING_COLUMNS = (
    "ingest_seq", "transaction_id", "account_id", "source_system", "amount",
    "currency", "event_time", "load_id", "ingest_time",
)


def table_path(folder: str, name: str) -> str:
    """Path of a standard table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, folder: str,
                  columns: Sequence[str] = ("key", "value", "partition", "offset", "timestamp")
                  ) -> DataFrame:
    """The topic as landed: Kafka's consumer columns."""
    return read_table(spark, folder, "txn_messages", columns)


def read_landing(spark: SparkSession, folder: str,
                 columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Transactions landed as hourly loads."""
    return read_table(spark, folder, "txn_landing", columns)


def interval_index(ts: str | F.Column, seconds: int) -> F.Column:
    """Index of the epoch-aligned interval of ``seconds`` holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def interval_start(index: str | F.Column, seconds: int) -> F.Column:
    c = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(c * F.lit(seconds * 1_000_000))


def read_landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The live landing folder as a stream of new Parquet files.

    Files are picked up in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch (set it to the number of files of one load to keep one load
    per micro-batch).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
