"""Versioned state folders: stored tables that change between runs.

A stored table lives under ``<root>/<name>/`` as numbered versions
``v00000001``, ``v00000002`` ...  A version is complete once Spark has written
its ``_SUCCESS`` marker; readers take the newest complete version, so the
previous state stays readable until the new one is whole.  A rerun that stops
half way leaves an incomplete version that is ignored and later superseded.
Spark never overwrites a path it is reading from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[1:]), done))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    complete = [v for v, done in _versions(spark, root) if done]
    return f"{root.rstrip('/')}/v{complete[-1]:08d}" if complete else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete version, or ``None`` when nothing is stored."""
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_version(spark: SparkSession, root: str, df: DataFrame,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return its path."""
    from coverwise.sources.sinks import cluster_for_partitions

    numbers = [v for v, _ in _versions(spark, root)]
    nxt = (numbers[-1] + 1) if numbers else 1
    path = f"{root.rstrip('/')}/v{nxt:08d}"
    if partition_by:
        df = cluster_for_partitions(df, partition_by)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()
