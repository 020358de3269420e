"""Replay a table as a file stream, one micro-batch per batch number.

Backfills and tests need a stream whose micro-batches are known: one per hourly
load, per broker hour or per test batch. Every batch is laid out as the same
number of Parquet files, so several tasks write and read it, and a file stream
that takes that many files per trigger reads exactly one batch, in batch order.
Batches can be staged in several steps (the first ones, then the rest) to stop
and resume a query.

File streams read files by modification time, so staged files are given rising
ones. Storage that doesn't keep them can't replay batches in order, and staging
fails there. A live job reads the landing folder or the topic directly
(:func:`revwatch.sources.tables.read_landing_stream`,
:func:`revwatch.sources.kafka.read_topic_stream`).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewest files of a batch, and the rows that one file should hold.
FILES_PER_BATCH, ROWS_PER_FILE = 4, 250_000


def files_needed(df: DataFrame, batch_col: str) -> int:
    """Files for the largest batch. All batches get as many, so one trigger can take exactly one batch."""
    largest = df.groupBy(batch_col).count().agg(F.max("count")).first()[0] or 0
    return max(FILES_PER_BATCH, -(-largest // ROWS_PER_FILE))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _data_files(fs, folder) -> list:
    return [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".parquet")]


def stage_batches(df: DataFrame, batch_col: str, source_dir: str, staging_dir: str,
                  files: int = FILES_PER_BATCH) -> list[int]:
    """Write ``df`` as ``files`` Parquet files per value of ``batch_col`` into ``source_dir``.

    One Spark job writes all rows, dealt over the files of their batch by a
    hash of the row. The files are then moved into ``source_dir``, with empty
    ones where a batch has too few rows, and modification times after those of
    every earlier batch. Returns the batch numbers staged, in order.
    """
    spark = df.sparkSession
    tag, part = "_replay_batch", "_replay_file"
    staged = df.withColumn(tag, F.col(batch_col).cast("bigint")).withColumn(
        part, F.pmod(F.xxhash64(*df.columns), F.lit(files)))
    out = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex[:8]}"
    staged.repartition(tag, part).write.option("maxRecordsPerFile", 0).partitionBy(tag, part).parquet(f"{out}/rows")
    df.limit(0).coalesce(1).write.parquet(f"{out}/empty")

    fs, root, jvm = _fs(spark, f"{out}/rows")
    hadoop = jvm.org.apache.hadoop.fs
    empty = _data_files(fs, hadoop.Path(f"{out}/empty"))[0]
    dest_fs, dest, _ = _fs(spark, source_dir)
    dest_fs.mkdirs(dest)
    batches = sorted((int(s.getPath().getName().split("=", 1)[1]), s.getPath()) for s in fs.listStatus(root)
                     if s.getPath().getName().startswith(f"{tag}="))
    latest = _latest_mtime(dest_fs, dest)
    stamp = max(int(time.time() * 1000), latest + 1000)
    for i, (batch, folder) in enumerate(batches):
        written = [f for s in fs.listStatus(folder) for f in _data_files(fs, s.getPath())]
        if len(written) > files:
            raise RuntimeError(f"batch {batch} was written as {len(written)} files, not {files}")
        times = []
        for k in range(files):
            target = hadoop.Path(dest, f"batch-{batch:012d}-{uuid.uuid4().hex[:8]}-{k:04d}.parquet")
            if k < len(written):
                fs.rename(written[k], target)
            else:
                hadoop.FileUtil.copy(fs, empty, dest_fs, target, False, fs.getConf())
            dest_fs.setTimes(target, stamp + 1000 * i, -1)
            times.append(dest_fs.getFileStatus(target).getModificationTime())
        if min(times) <= latest:
            raise RuntimeError(f"{source_dir} doesn't keep modification times, so batches can't be replayed in order")
        latest = max(times)
    return [b for b, _ in batches]


def _latest_mtime(fs, folder) -> int:
    return max((s.getModificationTime() for s in fs.listStatus(folder)), default=0)


def replay_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                  files: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over batches staged with as many ``files``: one batch per trigger."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files)
        .option("maxCachedFiles", 1000 * files)  # whole batches, else triggers would cut them
        .option("pathGlobFilter", "batch-*.parquet")
        .parquet(source_dir)
    )
