"""Tables that grow by one folder for each micro-batch: ``<root>/batch=<n>``.

A micro-batch that is run again after a failure overwrites its own folder, so it
never counts twice. Only folders that Spark finished writing count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_at(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    """Write the rows of one micro-batch, in place of an earlier try."""
    path = version_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def written_versions(spark: SparkSession, root: str, mark: str = "_SUCCESS") -> list[int]:
    """Numbers of the finished micro-batches, in order."""
    fs, folder = file_at(spark, root)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n[6:]) for n in names if n.startswith("batch=") and fs.exists(file_at(spark, f"{root}/{n}/{mark}")[1]))


def mark_version(spark: SparkSession, root: str, batch_id: int, mark: str = "_SUCCESS") -> None:
    """Make an empty file that marks a micro-batch. It is there or not, never half written."""
    fs, file = file_at(spark, f"{version_path(root, batch_id)}/{mark}")
    fs.create(file, True).close()


def delete_version(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, folder = file_at(spark, path)
    fs.delete(folder, True)


class CarriedTable:
    """A small table that every micro-batch reads as the one before left it, and writes anew.

    A re-run of the latest micro-batch needs the table before it, so two stay. Older
    ones are deleted by the run that wrote them; those of earlier runs stay.
    """

    def __init__(self, root: str):
        self.root = root
        self._written: set[int] = set()

    def _latest(self, spark: SparkSession, batch_id: int) -> int | None:
        return max((n for n in written_versions(spark, self.root) if n < batch_id), default=None)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        latest = self._latest(spark, batch_id)
        return None if latest is None else spark.read.parquet(version_path(self.root, latest))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_version(rows, self.root, batch_id)
        self._written.add(batch_id)
        needed = self._latest(rows.sparkSession, batch_id)
        for n in sorted(n for n in self._written if needed is not None and n < needed):
            delete_version(rows.sparkSession, version_path(self.root, n))
            self._written.discard(n)
