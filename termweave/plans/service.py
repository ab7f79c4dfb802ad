"""Loads that ask the remote service themselves, and the repair of lookups that failed.

Answers are landed once, before anything reads them, in the layout of the tables that
loads read.  So a lost executor repeats no request that was answered, and what a load
saw can be looked at afterwards.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import schemas
from termweave.functions import json as J
from termweave.operators import records as R
from termweave.operators.integrity import touched_violations
from termweave.plans import load
from termweave.sources.service import NOT_FOUND, Transport, fetch_listings, look_up_links


def _land(spark: SparkSession, answers: DataFrame, folder: str) -> DataFrame:
    path = os.path.join(folder, uuid.uuid4().hex)
    answers.write.parquet(path)
    return spark.read.parquet(path)


def land_listings(spark: SparkSession, listings: DataFrame, transport: Transport, out_root: str) -> DataFrame:
    """Every answer for the listings, landed under ``out_root/answers/pages``."""
    return _land(spark, fetch_listings(listings, transport), os.path.join(out_root, "answers", "pages"))


def land_lookups(spark: SparkSession, links: DataFrame, transport: Transport, out_root: str) -> DataFrame:
    """Every answer for the links, landed under ``out_root/answers/links``; how they went is written to ``answers/outcomes``."""
    landed = _land(spark, look_up_links(links, transport), os.path.join(out_root, "answers", "links"))
    R.lookup_outcomes(landed).write.mode("append").parquet(os.path.join(out_root, "answers", "outcomes"))
    return landed


def pages_of(answers: DataFrame) -> DataFrame:
    """Landed answers as pages for a load: the last answer for each page counts."""
    return answers.where("final").select(*schemas.TERM_PAGES.fieldNames())


def failed_pages(answers: DataFrame) -> DataFrame:
    """Pages that ended their listing because no request for them succeeded."""
    usable = F.col("status").between(200, 399) & J.parse_object(F.col("body")).isNotNull()
    return answers.where("final").where(~F.coalesce(usable, F.lit(False))).select("crawl_id", "ontology", "page", "attempt", "status")


def unanswered(responses: DataFrame) -> DataFrame:
    """Links whose latest response says neither which parents a term has nor that it has none."""
    told = (F.col("status") == NOT_FOUND) | (F.col("status") == 200) & J.parse_object(F.col("body")).isNotNull()
    return R.latest_responses(responses).where(~F.coalesce(told, F.lit(False))).select("url", "status")


def load_from_service(spark: SparkSession, listings: DataFrame, transport: Transport, store: load.Store, out_root: str,
                      run_ts=load.DEFAULT_RUN_TS, history: DataFrame | None = None) -> load.LoadResult:
    """An incremental load of the listings, which looks up only the parents of new and changed terms.

    Pages and links that failed don't fail the run; they are written to ``out_root/failed_pages``
    and ``out_root/failed_links``.
    """
    def pages() -> DataFrame:
        answers = land_listings(spark, listings, transport, out_root)
        failed_pages(answers).write.mode("append").parquet(os.path.join(out_root, "failed_pages"))
        return pages_of(answers)

    def responses(links: DataFrame) -> DataFrame:
        answers = land_lookups(spark, links, transport, out_root)
        unanswered(answers).write.mode("append").parquet(os.path.join(out_root, "failed_links"))
        return answers

    return load.run_load(spark, pages, responses, store, out_root, "incremental", run_ts, history=history)


def repeat_lookups(spark: SparkSession, links: DataFrame, responses: DataFrame, transport: Transport, store: load.Store,
                   out_root: str, run_ts=load.DEFAULT_RUN_TS, history: DataFrame | None = None) -> DataFrame:
    """Look up again what never got an answer, and add the edges that loads missed to a new version of the store.

    ``links`` are those of the feed (``iri``, ``term_id``, ``url``) and ``responses`` what was
    landed for them.  Returns the edges found now: ``child_term_id``, ``parent_term_id`` and
    ``added``, false where the store had the edge.  Links without an answer this time either are
    written to ``out_root/failed_links``.
    """
    known = responses.select("url").distinct()
    urls = links.select("url").distinct()
    open_links = urls.join(known, "url", "left_anti").union(urls.join(unanswered(responses), "url", "left_semi"))
    answers = land_lookups(spark, open_links, transport, out_root)
    unanswered(answers).write.mode("append").parquet(os.path.join(out_root, "failed_links"))
    candidates, resolved = load.resolve_edges(links, R.parent_iris(answers), store.terms)
    resolved = load.stage(resolved)
    key = ["child_id", "parent_id"]
    new, relationships = load.insert_absent(store.relationships, resolved.select(*key), key,
                                            {"relationship_type": F.lit(load.EDGE_TYPE)}, schemas.RELATIONSHIPS)

    def build(quarantine: str) -> tuple[load.Built, dict]:
        synonyms, xrefs = (df.limit(0) for df in (store.synonyms, store.xrefs))
        gate = touched_violations(store.terms, store.terms.select("term_id").limit(0), synonyms, new, xrefs)
        return (load.Built(store.terms, candidates, resolved, synonyms, new, xrefs, store.synonyms, relationships, store.xrefs, gate),
                dict.fromkeys(load.LEDGER_COUNTERS, 0))

    load.run_logged(spark, build, store, out_root, "incremental", run_ts, history)
    return resolved.join(new.select(*key, F.lit(True).alias("added")), key, "left").select(
        "child_term_id", "parent_term_id", F.coalesce("added", F.lit(False)).alias("added"))
