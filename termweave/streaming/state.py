"""Versioned result tables written idempotently from ``foreachBatch``.

Micro-batch ``n`` reads the latest version written by an earlier batch, combines
it with its own rows and writes version ``n`` (replacing only a version ``n``
left by an interrupted attempt of the same batch).  A replayed batch therefore
produces the same version again, and readers take the highest version.
"""

import os

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(conf), path


def versions(spark: SparkSession, folder: str) -> list:
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(folder: str, n: int) -> str:
    return os.path.join(folder, f"{VERSION_PREFIX}{n:012d}")


def read_before(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """The latest version written by a batch before ``batch_id`` (empty if none)."""
    vs = [v for v in versions(spark, folder) if v < batch_id]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, vs[-1]))


def read_latest(spark: SparkSession, folder: str, schema) -> DataFrame:
    vs = versions(spark, folder)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, vs[-1]))


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(folder, batch_id))


def upsert(spark: SparkSession, folder: str, batch_id: int, updates: DataFrame, key: list) -> None:
    """Version ``batch_id`` = previous version with the updated keys replaced."""
    prev = read_before(spark, folder, batch_id, updates.schema)
    merged = prev.join(updates.select(*key), key, "left_anti").unionByName(updates)
    write_version(merged, folder, batch_id)


def read_all(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All versions together (for folders where each holds only its own batch's rows)."""
    paths = [version_path(folder, v) for v in versions(spark, folder)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
