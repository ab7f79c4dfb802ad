"""Read landed inputs and store tables with explicit schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from termweave.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table from a folder of Parquet tables, with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


#: Bytes of landed files that a micro-batch takes, however many files they are.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of landed files.

    A micro-batch takes BATCH_BYTES of files, so that many small files don't make many
    batches, or ``max_files_per_trigger`` files if that is given.
    ``path`` is a folder that files land in, or one Parquet file (streamed from
    its folder with a file-name filter).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
