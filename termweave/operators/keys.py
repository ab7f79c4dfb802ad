"""Surrogate keys, assigned in parallel, and rows dealt out by long text keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dealt_by(df: DataFrame, *cols: str) -> DataFrame:
    """The rows, dealt out by ``cols`` to as many tasks as shuffles have partitions.

    URLs, IRIs and landed bodies compress so well that adaptive execution takes a partition for
    small and merges it with others, until a few tasks hold and sort everything.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def next_id(df: DataFrame, col: str = "id") -> int:
    """One more than the largest id in ``df`` (1 for an empty table)."""
    m = df.agg(F.max(col)).first()[0]
    return 1 if m is None else int(m) + 1


def assign_ids(df: DataFrame, order_cols: list, start: int, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_cols`` (a unique key).

    A global ``row_number()`` would pull every row into one task.  Instead rows
    are range-partitioned on the key and materialized once (so the range bounds
    are fixed), each partition numbers its rows, and a running sum over the
    per-partition counts (one small row per partition) gives each partition's
    offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order_cols)
    numbered = ranged.withColumn("_rn", F.row_number().over(local))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_part", "_off", "_rn"))
