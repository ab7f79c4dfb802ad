"""Every job over a folder of tables, as a function of (spark, tables_dir).

The folder holds one Parquet table per name (``term_pages.parquet``,
``stored_terms.parquet``, ...).  Each function reads what it needs with the
fixed schemas and returns a DataFrame; jobs that load, delete or quarantine also
write their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import changes as C
from termweave.operators import feed
from termweave.operators import hierarchy as H
from termweave.operators import integrity as I
from termweave.operators import ledger as L
from termweave.operators import names as N
from termweave.operators import records as R
from termweave.operators import store as S
from termweave.plans import load, service
from termweave.session import ensure_checkpoint_dir, work_folder
from termweave.sources.service import Recorded, Transport
from termweave.sources.tables import Tables

# Defaults of the parameterized jobs.
DEFAULT_TERM_ID = "VXO:000000002"
DEFAULT_TOP_K = 20
DEFAULT_MODE = "full"
DEFAULT_TEST_LIMIT = 100
DEFAULT_MAX_HOURS = 6.0


def _t(spark, tables_dir) -> Tables:
    return Tables(spark, tables_dir)


def _store(t: Tables) -> load.Store:
    return load.Store(t.stored_terms, t.stored_synonyms, t.stored_relationships, t.stored_xrefs)


# ---------------------------------------------------------------- feed

def _records(t: Tables) -> DataFrame:
    return feed.term_records(t.term_pages)


def _valid(t: Tables) -> DataFrame:
    return R.valid_terms(_records(t))


def _fingerprints(t: Tables) -> DataFrame:
    return R.with_fingerprint(_valid(t))


def term_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term record of each crawl's feed, in feed order."""
    return _records(_t(spark, tables_dir)).select(
        "crawl_id", "ontology", "page", "pos", "obo_id", "iri", "label")


def page_outcomes(spark, tables_dir) -> DataFrame:
    """Per crawl: how its pages were fetched and why and where its feed ended."""
    return feed.page_outcomes(_t(spark, tables_dir).term_pages)


def crawl_restarts(spark, tables_dir) -> DataFrame:
    """Stopped crawls with the later crawl of the same ontology that completed."""
    return feed.crawl_restarts(feed.page_outcomes(_t(spark, tables_dir).term_pages))


def valid_terms(spark, tables_dir) -> DataFrame:
    """Normalized feed records that have a term id, an IRI and a label."""
    return _valid(_t(spark, tables_dir)).select(
        "crawl_id", "page", "pos", "term_id", "iri", "label", "description")


def rejected_terms(spark, tables_dir, quarantine: str | None = None) -> DataFrame:
    """Records that fail validation, written to a quarantine table and returned."""
    rej = R.rejected_terms(_records(_t(spark, tables_dir))).select(
        "crawl_id", "page", "pos", "obo_id", "label", "reason")
    path = quarantine or work_folder(spark, "quarantine")
    rej.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def term_fingerprints(spark, tables_dir) -> DataFrame:
    """Content fingerprint of every valid feed record."""
    return _fingerprints(_t(spark, tables_dir)).select("crawl_id", "page", "pos", "term_id", "content_hash")


def term_history(spark, tables_dir) -> DataFrame:
    """Every version of each term's label and description over all crawls."""
    t = _t(spark, tables_dir)
    texts = _fingerprints(t).select("term_id", "label", "description", "content_hash", "crawl_id", "page", "pos")
    return C.term_history(load.stage(texts), t.term_pages)


def latest_term_records(spark, tables_dir) -> DataFrame:
    """Per term id the last valid record in feed order."""
    return R.latest_term_columns(R.latest_term_records(_fingerprints(_t(spark, tables_dir))))


def feed_synonyms(spark, tables_dir) -> DataFrame:
    """Distinct cleaned synonyms per term over all its valid records."""
    return R.feed_synonyms(_valid(_t(spark, tables_dir)))


def parent_link_urls(spark, tables_dir) -> DataFrame:
    """The one parent-lookup URL to follow per child IRI."""
    return R.parent_link_urls(_valid(_t(spark, tables_dir)))


def parent_iris(spark, tables_dir) -> DataFrame:
    """Parent IRIs per lookup URL from the latest landed responses."""
    return R.parent_iris(_t(spark, tables_dir).parent_responses)


def feed_xrefs(spark, tables_dir) -> DataFrame:
    """MeSH cross-references per term as a load stores them."""
    return R.feed_xrefs(_valid(_t(spark, tables_dir)))


def feed_term_counts(spark, tables_dir) -> DataFrame:
    """Per ontology: records read, accepted, rejected, and distinct terms."""
    recs = _records(_t(spark, tables_dir))
    return C.feed_term_counts(recs, R.valid_terms(recs), R.rejected_terms(recs))


def xref_vocabulary_audit(spark, tables_dir) -> DataFrame:
    """Cross-reference database names and prefixes in the feed, and whether MeSH accepts them."""
    return R.xref_vocabulary(_valid(_t(spark, tables_dir)))


def link_shape_audit(spark, tables_dir) -> DataFrame:
    """How records shape their parent links and how many yield a URL."""
    return R.link_shapes(_valid(_t(spark, tables_dir)))


def fetch_outcomes(spark, tables_dir) -> DataFrame:
    """Parent lookups by the status of each URL's latest response."""
    return R.lookup_outcomes(_t(spark, tables_dir).parent_responses)


# ---------------------------------------------------------------- change detection

def change_set(spark, tables_dir) -> DataFrame:
    """Each valid record as new, changed or unchanged against the stored fingerprints."""
    t = _t(spark, tables_dir)
    return C.change_set(_fingerprints(t), t.stored_terms)


def conflicting_records(spark, tables_dir) -> DataFrame:
    """Term ids whose valid records disagree in content."""
    return C.conflicting_records(_fingerprints(_t(spark, tables_dir)))


def label_changes(spark, tables_dir) -> DataFrame:
    """Stored terms whose latest feed label or description differs."""
    t = _t(spark, tables_dir)
    latest = R.latest_term_columns(R.latest_term_records(_fingerprints(t)))
    return C.label_changes(latest, t.stored_terms)


def stale_terms(spark, tables_dir) -> DataFrame:
    """Stored terms that no valid feed record carries."""
    t = _t(spark, tables_dir)
    return S.stale_terms(t.stored_terms, _valid(t))


def null_hash_terms(spark, tables_dir) -> DataFrame:
    """Stored terms without a fingerprint and whether the feed carries them."""
    t = _t(spark, tables_dir)
    return S.null_hash_terms(t.stored_terms, _valid(t))


def synonym_drift(spark, tables_dir) -> DataFrame:
    """Per stored term: synonyms the feed adds and stored ones it no longer has."""
    t = _t(spark, tables_dir)
    v = _valid(t)
    return C.synonym_drift(R.feed_synonyms(v), v, t.stored_terms, t.stored_synonyms)


def xref_drift(spark, tables_dir) -> DataFrame:
    """Per stored term: MeSH ids the feed adds or drops."""
    t = _t(spark, tables_dir)
    return C.xref_drift(R.feed_xrefs(_valid(t)), t.stored_terms, t.stored_xrefs)


def _edges(t: Tables) -> load.EdgePlan:
    return load.plan_edges(t.term_pages, t.parent_responses, t.stored_terms)


def resolved_edges(spark, tables_dir) -> DataFrame:
    """The is_a edges a full load derives from the feed's links and the lookups."""
    p = _edges(_t(spark, tables_dir))
    return p.resolved.withColumn("relationship_type", F.lit(load.EDGE_TYPE))


def dropped_edges(spark, tables_dir) -> DataFrame:
    """Parent references a load drops because the child or parent is unknown."""
    p = _edges(_t(spark, tables_dir))
    return load.dropped_edges(p.candidates, p.terms)


def edge_drift(spark, tables_dir) -> DataFrame:
    """Per stored child: parents the feed adds or drops against the stored edges."""
    t = _t(spark, tables_dir)
    return C.edge_drift(_edges(t).resolved, t.stored_terms, t.stored_relationships)


def iri_conflicts(spark, tables_dir) -> DataFrame:
    """IRIs a full load would give to several term ids."""
    return I.iri_conflicts(_edges(_t(spark, tables_dir)).terms)


def load_counts(spark, tables_dir, mode: str = DEFAULT_MODE) -> DataFrame:
    """The counters a run records, for mode full or incremental."""
    t = _t(spark, tables_dir)
    recs = _records(t)
    fp = R.with_fingerprint(R.valid_terms(recs))
    n_fetched = recs.agg(F.count(F.lit(1)).alias("terms_fetched"))
    n_invalid = R.rejected_terms(recs).agg(F.count(F.lit(1)).alias("terms_invalid"))
    return C.load_counts(n_fetched, n_invalid, C.change_set(fp, t.stored_terms), mode)


# ---------------------------------------------------------------- loads

def _run(spark, tables_dir, mode, run_ts=load.DEFAULT_RUN_TS, limit=0, out_root=None):
    t = _t(spark, tables_dir)
    root = out_root or work_folder(spark, "loads")
    res = load.run_load(spark, t.term_pages, t.parent_responses, _store(t), root, mode,
                        run_ts, limit, history=t.run_history)
    return res


def ingest_full(spark, tables_dir, run_ts=load.DEFAULT_RUN_TS, out_root=None) -> DataFrame:
    """Full load of every valid record; returns the terms table after the run."""
    return _run(spark, tables_dir, "full", run_ts, out_root=out_root).terms


def ingest_incremental(spark, tables_dir, run_ts=load.DEFAULT_RUN_TS, out_root=None) -> DataFrame:
    """Incremental load: unchanged fingerprints are skipped before lookups and writes."""
    return _run(spark, tables_dir, "incremental", run_ts, out_root=out_root).terms


def ingest_test_run(spark, tables_dir, limit: int = DEFAULT_TEST_LIMIT, run_ts=load.DEFAULT_RUN_TS,
                    out_root=None) -> DataFrame:
    """Test load of the first ``limit`` fetched records (0 means all)."""
    return _run(spark, tables_dir, "test", run_ts, limit=limit, out_root=out_root).terms


def chained_loads(spark, tables_dir, out_root=None) -> DataFrame:
    """One incremental load per month of crawls, each on the last published store; reports on the final terms."""
    t = _t(spark, tables_dir)
    final = load.run_monthly(spark, t.term_pages, t.parent_responses, _store(t), out_root or work_folder(spark, "loads"),
                             t.run_history)
    profile = S.term_profile(final.terms, final.synonyms, final.relationships, final.xrefs)
    return profile.join(final.terms.select("id", "created_at", "updated_at"), "id").select(
        "term_id", "label", "created_at", "updated_at", "synonyms", "parents", "mesh_refs")


# ---------------------------------------------------------------- remote service

def _recorded(t: Tables, run_ts=load.DEFAULT_RUN_TS) -> Recorded:
    return Recorded(dt.datetime.fromisoformat(run_ts), t.listing_replies, t.lookup_replies)


def fetch_pages_source(spark, tables_dir, transport: Transport | None = None, listings: DataFrame | None = None,
                       out_root=None) -> DataFrame:
    """Read paged listings from the service, with retries, and land every answer; by default the recorded service answers."""
    recorded = _recorded(_t(spark, tables_dir))
    if listings is None:
        listings = recorded.known_listings()
    landed = service.land_listings(spark, listings, transport or recorded, out_root or work_folder(spark, "fetches"))
    return landed.select("crawl_id", "ontology", "page", "attempt", "status", "backoff_s", "body")


def lookup_parent_links(spark, tables_dir, transport: Transport | None = None, out_root=None) -> DataFrame:
    """Look up every distinct parent link of the feed, with retries, and land the answers."""
    t = _t(spark, tables_dir)
    landed = service.land_lookups(spark, R.parent_link_urls(_valid(t)), transport or _recorded(t),
                                  out_root or work_folder(spark, "fetches"))
    return landed.select("url", "attempt", "status", "body")


def repeat_failed_lookups(spark, tables_dir, transport: Transport | None = None, out_root=None) -> DataFrame:
    """After a full load, look up again the links that never got an answer and add the edges it missed."""
    t = _t(spark, tables_dir)
    root = out_root or work_folder(spark, "loads")
    loaded = _run(spark, tables_dir, "full", out_root=root)
    store = load.Store.read(spark, loaded.version) if loaded.version else _store(t)
    return service.repeat_lookups(spark, load.stage(loaded.links.select("iri", "term_id", "url")), t.parent_responses,
                                  transport or _recorded(t), store, root, history=t.run_history)


def load_from_service(spark, tables_dir, transport: Transport | None = None, listings: DataFrame | None = None,
                      run_ts=load.DEFAULT_RUN_TS, out_root=None) -> DataFrame:
    """Incremental load straight from the service; returns the published hierarchy and which edges are new."""
    t = _t(spark, tables_dir)
    recorded = _recorded(t, run_ts)
    loaded = service.load_from_service(spark, recorded.known_listings() if listings is None else listings, transport or recorded,
                                       _store(t), out_root or work_folder(spark, "loads"), run_ts, t.run_history)
    store = load.Store.read(spark, loaded.version) if loaded.version else _store(t)
    return S.edges_since(store.terms, store.relationships, t.stored_relationships)


def verify_published_store(spark, tables_dir, run_ts=load.DEFAULT_RUN_TS, out_root=None) -> DataFrame:
    """Full load, then the verification counts over the published files, beside those from before."""
    root = out_root or work_folder(spark, "loads")
    _run(spark, tables_dir, "full", run_ts, out_root=root)
    before = _store(_t(spark, tables_dir))
    version = load.open_views(spark, root)
    after = spark.sql(S.VERIFICATION_SQL.format(**{p: f"published_{p}" for p in load.STORE_PARTS})) if version else None
    counted = spark.sql(S.VERIFICATION_SQL, **before.__dict__).withColumnRenamed("n", "n_before")
    if after is None:
        return counted.withColumn("n_after", F.col("n_before"))
    return counted.join(after.withColumnRenamed("n", "n_after"), "check_name")


def delete_terms_cascade(spark, tables_dir, out_root=None) -> DataFrame:
    """Delete requested terms with their synonyms, xrefs and edges; write the
    remaining tables and report rows before, deleted and after per table."""
    t = _t(spark, tables_dir)
    before = {"stored_terms": t.stored_terms, "stored_synonyms": t.stored_synonyms,
              "stored_relationships": t.stored_relationships, "stored_xrefs": t.stored_xrefs}
    kept, _ = I.cascade_delete(t.delete_requests, *before.values())
    root = out_root or work_folder(spark, "deletes")
    out = None
    for name, df in kept.items():
        path = os.path.join(root, name)
        df.select(*before[name].columns).write.mode("errorifexists").parquet(path)
        after = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
        n = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        row = n.crossJoin(after).select(F.lit(name).alias("table_name"), "rows_before",
                                        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                                        "rows_after")
        out = row if out is None else out.unionByName(row)
    return out


def constraint_violations(spark, tables_dir) -> DataFrame:
    """One count per integrity rule over the store and the ledger."""
    t = _t(spark, tables_dir)
    return I.constraint_violations(t.stored_terms, t.stored_synonyms, t.stored_relationships,
                                   t.stored_xrefs, t.run_history)


# ---------------------------------------------------------------- store reports

def table_summary(spark, tables_dir) -> DataFrame:
    """Row counts of the four store tables in one row."""
    return S.table_summary(*_store(_t(spark, tables_dir)).__dict__.values())


def table_counts(spark, tables_dir) -> DataFrame:
    """Row count per store table."""
    return S.table_counts(*_store(_t(spark, tables_dir)).__dict__.values())


def term_profile(spark, tables_dir) -> DataFrame:
    """Per stored term: distinct synonyms, parent term ids and MeSH ids."""
    return S.term_profile(*_store(_t(spark, tables_dir)).__dict__.values())


def term_fanout(spark, tables_dir, term_id: str = DEFAULT_TERM_ID) -> DataFrame:
    """For one term id: label, description and distinct child-table counts."""
    return S.term_fanout(*_store(_t(spark, tables_dir)).__dict__.values(), term_id=term_id)


def orphan_synonyms(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.orphan_synonyms(t.stored_terms, t.stored_synonyms)


def orphan_relationships(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.orphan_relationships(t.stored_terms, t.stored_relationships)


def description_mentions(spark, tables_dir) -> DataFrame:
    """Names of other terms in each term's description."""
    t = _t(spark, tables_dir)
    return N.description_mentions(t.stored_terms, t.stored_synonyms)


def mesh_pair_similarity(spark, tables_dir) -> DataFrame:
    """How closely terms that share a MeSH id are related in the hierarchy."""
    t = _t(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    return H.mesh_pair_similarity(t.stored_terms, t.stored_relationships, t.stored_xrefs)


def edge_labels(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.edge_labels(t.stored_terms, t.stored_relationships)


def xref_listing(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.xref_listing(t.stored_terms, t.stored_xrefs)


def mesh_to_terms(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.mesh_to_terms(t.stored_terms, t.stored_xrefs)


def shared_synonyms(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.shared_synonyms(t.stored_terms, t.stored_synonyms)


def approx_distinct_synonyms(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.approx_distinct_synonyms(t.stored_terms, t.stored_synonyms)


# ---------------------------------------------------------------- hierarchy

def _tr(spark, tables_dir):
    t = _t(spark, tables_dir)
    return t.stored_terms, t.stored_relationships


def ancestor_closure(spark, tables_dir) -> DataFrame:
    return H.ancestor_closure(*_tr(spark, tables_dir))


def term_depth(spark, tables_dir) -> DataFrame:
    return H.term_depth(*_tr(spark, tables_dir))


def hierarchy_cycles(spark, tables_dir) -> DataFrame:
    return H.cycles(*_tr(spark, tables_dir))


def redundant_edges(spark, tables_dir) -> DataFrame:
    """Edges that a longer path implies already."""
    return H.redundant_edges(*_tr(spark, tables_dir))


def mesh_rollup(spark, tables_dir) -> DataFrame:
    """MeSH ids of each term, and of everything below it."""
    return H.mesh_rollup(*_tr(spark, tables_dir), _t(spark, tables_dir).stored_xrefs)


def descendant_counts(spark, tables_dir) -> DataFrame:
    return H.descendant_counts(*_tr(spark, tables_dir))


def hierarchy_components(spark, tables_dir) -> DataFrame:
    return H.components(*_tr(spark, tables_dir))


def subtree_terms(spark, tables_dir, root_term_id: str = DEFAULT_TERM_ID) -> DataFrame:
    return H.subtree_terms(*_tr(spark, tables_dir), root_term_id)


def parent_fanout_top(spark, tables_dir, k: int = DEFAULT_TOP_K) -> DataFrame:
    return H.parent_fanout_top(*_tr(spark, tables_dir), k)


def root_terms(spark, tables_dir) -> DataFrame:
    return H.root_terms(*_tr(spark, tables_dir))


def leaf_terms(spark, tables_dir) -> DataFrame:
    return H.leaf_terms(*_tr(spark, tables_dir))


def approx_fanout_quantiles(spark, tables_dir) -> DataFrame:
    return H.approx_fanout_quantiles(*_tr(spark, tables_dir))


# ---------------------------------------------------------------- streaming

def ingest_stream(spark, tables_dir, mode: str = DEFAULT_MODE, run_ts=load.DEFAULT_RUN_TS,
                  out_root=None) -> DataFrame:
    """Streaming load of landed pages; ends in the same store as the batch load."""
    from termweave.sources.tables import table_path
    from termweave.streaming.ingest import ingest_stream as run_stream
    t = _t(spark, tables_dir)
    root = out_root or work_folder(spark, "streams")
    res = run_stream(spark, table_path(tables_dir, "term_pages"), t.parent_responses, _store(t), root,
                     mode, run_ts, history=t.run_history)
    return res.terms


def stream_fetch_health(spark, tables_dir, out_root=None) -> DataFrame:
    """Hourly fetch attempts and failures per ontology, maintained as pages land."""
    from termweave.sources.tables import table_path
    from termweave.streaming.health import fetch_health_stream
    root = out_root or work_folder(spark, "streams")
    return fetch_health_stream(spark, table_path(tables_dir, "term_pages"), root)


def stream_run_status(spark, tables_dir, out_root=None) -> DataFrame:
    """Current state of each run, maintained from ledger events as they arrive."""
    from termweave.sources.tables import table_path
    from termweave.streaming.runs import run_status_stream
    root = out_root or work_folder(spark, "streams")
    return run_status_stream(spark, table_path(tables_dir, "run_history"), root)


# ---------------------------------------------------------------- ledger

def _state(spark, tables_dir) -> DataFrame:
    return L.run_state(_t(spark, tables_dir).run_history)


def run_ledger_state(spark, tables_dir) -> DataFrame:
    return _state(spark, tables_dir)


def recent_runs(spark, tables_dir) -> DataFrame:
    return L.recent_runs(_state(spark, tables_dir))


def last_successful_run(spark, tables_dir, mode: str = DEFAULT_MODE) -> DataFrame:
    return L.last_successful_run(_state(spark, tables_dir), mode)


def run_mode_summary(spark, tables_dir) -> DataFrame:
    return L.run_mode_summary(_state(spark, tables_dir))


def stuck_runs(spark, tables_dir, as_of=None, max_hours: float = DEFAULT_MAX_HOURS) -> DataFrame:
    """Runs open longer than max_hours at as_of (default: the ledger's latest event)."""
    events = _t(spark, tables_dir).run_history
    if as_of is None:
        as_of = events.agg(F.max("event_ts")).first()[0]
    return L.stuck_runs(L.run_state(events), as_of, max_hours)
