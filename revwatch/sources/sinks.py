"""Result tables: Parquet appends, rewrites and streaming sinks.

Streaming sinks are Parquet folders with their own checkpoint. Spark's file
sink records committed files in ``_spark_metadata``, so a batch re-run after a
failure never duplicates output and partial files stay invisible - always read
results back with ``spark.read``, never by listing files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revwatch.session import work_dir
from revwatch.sources.versions import file_at


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append a batch result to a Parquet table and return the table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def rewrite_table(spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame],
                  target: str | None = None) -> DataFrame:
    """Replace a Parquet table by its ``transform`` and return the new table.

    The new table is written in full beside the old one. Then the old one is moved
    aside, to ``<path>-before-<id>``, and the new one into its place. Nothing is
    deleted, and a failure at any point leaves both.

    A table that a stream appends to keeps a log of its committed files, which
    a rewrite would break. It stays as it is, and the new table is a folder
    of its own in the session's shared work folder. With ``target``, which must not
    exist yet, any table stays and the new one is written there.
    """
    path = path.rstrip("/")
    fs, old = file_at(spark, path)
    streamed = fs.exists(file_at(spark, f"{path}/_spark_metadata")[1])
    run = uuid.uuid4().hex[:12]
    new = target or (work_dir(spark, "rewritten") if streamed else f"{path}-new-{run}")
    transform(spark.read.parquet(path)).write.parquet(new)
    if target or streamed:
        return spark.read.parquet(new)
    for source, to in ((old, file_at(spark, f"{path}-before-{run}")[1]), (file_at(spark, new)[1], old)):
        if not fs.rename(source, to):
            raise RuntimeError(f"could not move {source} to {to}")
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def start_parquet_sink(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                       trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a checkpointed Parquet table (default 30-second trigger)."""
    w = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def start_update_feed(stream: DataFrame, checkpoint: str | None = None,
                      sink: str | Callable = "console", trigger: dict | None = None,
                      options: dict | None = None) -> StreamingQuery:
    """An update-mode feed to a caller-chosen sink.

    ``sink`` is a sink format name (``console``, ``memory``, ...) or a
    ``foreachBatch`` function ``(batch_df, batch_id)``. Update mode emits, per
    micro-batch, the current value of every group the batch changed.
    """
    w = stream.writeStream.outputMode("update").trigger(**(trigger or {"processingTime": "30 seconds"}))
    if callable(sink):
        w = w.foreachBatch(sink)
    else:
        w = w.format(sink)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()
