"""Hourly fetch health per ontology, from pages as they land."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import schemas
from termweave.sources.tables import stream_table
from termweave.streaming import state

ATTEMPT = ["ontology", "crawl_id", "page", "fetched_at", "status"]


def fetch_health_stream(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts, failures, throttles and good pages per ontology and hour.

    An attempt is a distinct (crawl_id, page, fetched_at).  Each micro-batch writes its
    own attempts, without bodies; copies are removed and hours counted over all of them,
    so late and repeated files count rightly.
    """
    folder = os.path.join(out_root, "attempts")

    def land(batch: DataFrame, batch_id: int) -> None:
        state.write_version(batch.distinct(), folder, batch_id)

    query = (stream_table(spark, source, schemas.TERM_PAGES, max_files_per_trigger).select(*ATTEMPT)
             .writeStream.option("checkpointLocation", os.path.join(out_root, "checkpoint"))
             .foreachBatch(land).trigger(availableNow=True).start())
    query.awaitTermination()
    attempts = state.read_all(spark, folder, "ontology string, crawl_id bigint, page int, fetched_at timestamp_ntz, status int")
    once = attempts.dropDuplicates(["ontology", "crawl_id", "page", "fetched_at"])
    good = F.when(F.col("status") == 200, F.struct("crawl_id", "page"))
    return once.groupBy("ontology", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if(F.col("status") == 429).alias("throttled"), F.count_distinct(good).alias("pages_ok"))
