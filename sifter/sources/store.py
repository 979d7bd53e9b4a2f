"""Stored layer folders on any Hadoop-compatible file system.

Plain Parquet has no atomic overwrite, so a table that is replaced (a report, merged silver rows)
is written as numbered versions ``<table>/v=<n>``; readers take the greatest version whose write
finished (Spark's ``_SUCCESS`` marker). A failed write therefore never replaces the previous
table, and a replayed write of version ``n`` simply rewrites ``n``. Append-only tables (bronze,
quarantine, metrics) are one folder per micro-batch, overwritten on replay, so a replay adds no
rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sifter.session import new_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet files below a folder."""
    fs, p = _fs(spark, path)
    found = fs.listFiles(p, True) if fs.exists(p) else None
    count = 0
    while found is not None and found.hasNext():
        count += found.next().getPath().getName().endswith(".parquet")
    return count


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder, such as a stream's checkpoint, file by file."""
    fs, p = _fs(spark, source)
    to_fs, to = _fs(spark, target)
    to_fs.mkdirs(to.getParent())
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, p, to_fs, to, False, conf)


def folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """What follows ``prefix`` in the names of the folders in ``path``, sorted."""
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return sorted(n.removeprefix(prefix) for n in names if n.startswith(prefix))


def versions(spark: SparkSession, table: str, prefix: str = "v=") -> list[int]:
    """Completed version numbers of a versioned table, ascending."""
    return sorted(int(v) for v in folders(spark, table, prefix) if exists(spark, f"{table}/{prefix}{v}/_SUCCESS"))


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    done = [v for v in versions(spark, table) if before is None or v < before]
    return done[-1] if done else None


def _save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    fs, p = _fs(spark, f"{path}/_schema.json")
    out = fs.create(p, True)
    out.write(bytearray(schema.json(), "utf-8"))
    out.close()


def saved_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema that a partitioned version was written with."""
    fs, p = _fs(spark, f"{path}/_schema.json")
    if not fs.exists(p):
        return None
    source = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return T.StructType.fromJson(json.loads(text))


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """One version of a table. An empty partitioned one has no data file to take columns from."""
    path = f"{table}/v={version}"
    schema = saved_schema(spark, path)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def read_latest(
    spark: SparkSession, table: str, schema: T.StructType | None = None, before: int | None = None
) -> DataFrame | None:
    """The newest completed version (below ``before`` if given); an empty frame or None if none."""
    v = latest_version(spark, table, before)
    if v is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return read_version(spark, table, v)


def write_version(df: DataFrame, table: str, version: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write version ``version`` of a table, optionally laid out in folders by ``partition_by``."""
    path = f"{table}/v={version}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    if partition_by:
        _save_schema(df.sparkSession, path, df.schema)
    return path


def next_version(spark: SparkSession, table: str) -> int:
    v = latest_version(spark, table)
    return 0 if v is None else v + 1


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as Parquet in a new folder, for a block that reads it several times.

    Unlike cached rows it takes no executor memory, each reader loads only its own columns, and a
    large part of it is read by several tasks. The folder is removed when the block ends.
    """
    spark = df.sparkSession
    path = new_root(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, p = _fs(spark, path)
        fs.delete(p, True)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch of an append-only table; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batches of an append-only table (``batch`` is dropped); empty if none yet."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", folder).parquet(folder)
    return df.select(*[f.name for f in schema.fields])


def newest_batch(spark: SparkSession, folder: str) -> int | None:
    """Number of the last complete micro-batch of an append-only table."""
    return max(versions(spark, folder, "batch="), default=None)
