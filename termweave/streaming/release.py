"""Release landed pages in feed order: a page waits until those before it in its crawl are in.

Two small tables carry this from one micro-batch to the next, without bodies: how far each
crawl has come, and which pages wait.  Bodies are written once, with the batch that brought
them, and read again only from the batches that a released page came with.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import schemas
from termweave.operators import feed
from termweave.streaming import state

PROGRESS = "crawl_id bigint, ontology string, next int, ended boolean"
WAITING = "crawl_id bigint, page int, good boolean, last boolean, batch bigint"


def release(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The pages that this batch completes: crawl_id, ontology, page and terms.

    Of several answers for a page the one that landed first counts.  A crawl ends after its
    last page, and at a page that is empty or can't be read.  A replayed batch releases the
    same pages again.
    """
    landed, progress_at, waiting_at = (os.path.join(folder, name) for name in ("landed", "progress", "waiting"))
    state.write_version(batch.where("status = 200"), landed, batch_id)
    progress = state.read_before(spark, progress_at, batch_id, PROGRESS)
    waiting = state.read_before(spark, waiting_at, batch_id, WAITING)
    came = feed.used_pages(_landed(spark, landed, [batch_id])).where("page >= 0").select(
        "crawl_id", "page", "good", "last", F.lit(batch_id).cast("long").alias("batch"))
    crawls = (progress.unionByName(batch.select("crawl_id", "ontology", F.lit(0).alias("next"), F.lit(False).alias("ended")))
              .groupBy("crawl_id").agg(F.min("ontology").alias("ontology"), F.max("next").alias("next"), F.max("ended").alias("ended")))
    here = (waiting.unionByName(came.join(waiting, ["crawl_id", "page"], "left_anti"))
            .join(crawls.where("NOT ended"), "crawl_id").where("page >= next"))

    # A crawl goes on to the first page that is not in yet, is not good, or follows its last page.
    beyond = here.select("crawl_id", (F.col("page") + 1).alias("page"), (F.col("good") & F.col("last")).alias("ended"))
    missing = (beyond.select("crawl_id", "page").union(crawls.select("crawl_id", "next"))
               .join(here, ["crawl_id", "page"], "left_anti").select("crawl_id", "page", F.lit(False).alias("ended")))
    stops = (missing.union(beyond.where("ended")).union(here.where("NOT good").select("crawl_id", "page", F.lit(True)))
             .groupBy("crawl_id").agg(F.min(F.struct("page", (~F.col("ended")).alias("open"))).alias("stop"))
             .select("crawl_id", F.col("stop.page").alias("stop"), (~F.col("stop.open")).alias("ends")))
    reached = crawls.join(stops, "crawl_id", "left").select(
        "crawl_id", "ontology", F.when(F.col("ended"), F.col("next")).otherwise(F.col("stop")).alias("next"),
        (F.col("ended") | F.col("ends")).alias("ended"))
    state.write_version(reached, progress_at, batch_id)
    settled = here.join(stops, "crawl_id")
    state.write_version(settled.where("page > stop AND NOT ends").select("crawl_id", "page", "good", "last", "batch"), waiting_at, batch_id)

    released = settled.where("page < stop").select("crawl_id", "page", "ontology", "batch")
    batches = [r[0] for r in released.select("batch").distinct().collect()]
    return (feed.used_pages(_landed(spark, landed, batches)).join(released, ["crawl_id", "page"])
            .select("crawl_id", "ontology", "page", "terms"))


def _landed(spark: SparkSession, folder: str, batches: list[int]) -> DataFrame:
    paths = [state.version_path(folder, n) for n in batches]
    return spark.read.schema(schemas.TERM_PAGES).parquet(*paths) if paths else spark.createDataFrame([], schemas.TERM_PAGES)
