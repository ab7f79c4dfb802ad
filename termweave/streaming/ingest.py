"""Streaming load: merge pages as they land, then resolve edges and publish as one run.

Each micro-batch releases the pages that are complete up to there (see ``release``), turns
them into records, checks these, and writes what they say about each term: its latest
record, synonyms, links and cross-references.  These parts carry feed positions, so they
merge into the same result whatever batches they came in, and can be looked at while the
stream runs (``merged_so_far``).  Only edges wait for the end, since a parent may arrive
after its child.  A replayed batch writes the same parts again; a restart goes on after
the last batch.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import schemas
from termweave.operators import changes as C
from termweave.operators import feed
from termweave.operators import records as R
from termweave.plans import load
from termweave.sources.tables import stream_table
from termweave.streaming import state
from termweave.streaming.release import release


def _parts(released: DataFrame, stored_terms: DataFrame, mode: str, staged: bool = True) -> dict[str, DataFrame]:
    """What released pages add: rejected records, the status of the others, and the parts of the feed's state."""
    judged = R.with_fingerprint(R.judged_terms(feed.records_of(released)).drop("term"))
    if staged:
        judged = load.stage(judged)
    classified = C.classify(R.valid_of(judged), stored_terms)
    active = classified.where("status <> 'unchanged'") if mode == "incremental" else classified
    return {"rejected": R.rejected_of(judged), "judged": classified.select("term_id", "status"), **load.FeedState.of(active).__dict__}


def _written(spark: SparkSession, root: str, stored_terms: DataFrame, mode: str) -> dict[str, DataFrame]:
    none = spark.createDataFrame([], "crawl_id bigint, ontology string, page int, terms array<variant>")
    return {name: state.read_all(spark, os.path.join(root, name), df.schema)
            for name, df in _parts(none, stored_terms, mode, staged=False).items()}


def merged_so_far(spark: SparkSession, out_root: str, stored_terms: DataFrame, mode: str = "full") -> load.FeedState:
    """Latest record, synonyms, links and cross-references per term over all pages released until now."""
    parts = _written(spark, os.path.join(out_root, "stream"), stored_terms, mode)
    return load.FeedState(*(parts[name] for name in load.FeedState.__dataclass_fields__)).merged()


def ingest_stream(spark: SparkSession, pages_source: str, responses: DataFrame, store: load.Store,
                  out_root: str, mode: str = "full", run_ts=load.DEFAULT_RUN_TS,
                  history: DataFrame | None = None, max_files_per_trigger: int | None = None) -> load.LoadResult:
    """Load every page that has arrived, with those of earlier starts under ``out_root``.

    Pages are taken in the order in which they land.  Starts that continue each other
    must be given the same store and mode.
    """
    if mode not in ("full", "incremental"):
        raise ValueError(f"unknown mode {mode!r}")
    root = os.path.join(out_root, "stream")

    def merge(batch: DataFrame, batch_id: int) -> None:
        for name, df in _parts(release(spark, batch, batch_id, root), store.terms, mode).items():
            state.write_version(df, os.path.join(root, name), batch_id)

    def build(quarantine: str) -> tuple[load.Built, dict]:
        query = (stream_table(spark, pages_source, schemas.TERM_PAGES, max_files_per_trigger)
                 .writeStream.foreachBatch(merge)
                 .option("checkpointLocation", os.path.join(root, "checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        parts = _written(spark, root, store.terms, mode)
        parts["rejected"].write.mode("errorifexists").parquet(quarantine)
        invalid = parts["rejected"].agg(F.count("*").alias("terms_invalid"))
        fetched = parts["judged"].select("term_id").union(parts["rejected"].select("obo_id")).agg(F.count("*").alias("terms_fetched"))
        counts = C.load_counts(fetched, invalid, parts["judged"], mode).first().asDict()
        feed_state = merged_so_far(spark, out_root, store.terms, mode)
        return load.build_store(feed_state, responses, store, run_ts), counts

    return load.run_logged(spark, build, store, out_root, mode, run_ts, history)
