"""Loads of the feed into the term store: full, incremental and test runs.

One run:

1. read landed pages and lookup responses with explicit schemas, explode the
   crawls' feeds into term records and stage them once (checkpoint);
2. quarantine rejected records;
3. fingerprint valid records and, in incremental mode, drop the records whose
   fingerprint equals the stored one *before* any link or lookup work;
4. merge the last record of each term into the terms (updates keep id and
   created_at; new terms get ids above every stored id in order of their first
   record);
5. insert-if-absent synonyms, resolved is_a edges and MeSH cross-references;
6. check the integrity rules on every added or changed row; only a clean run is
   published, as a new version of all four tables;
7. append ledger events: running at the start, success or failed at the end
   with the run counters.

Links, lookup answers and terms are joined between the tasks, never by broadcast:
URLs and IRIs compress so well that a long list of them looks small, but every
task would hold it whole.

Parquet has no MERGE, so a run never rewrites the tables it reads: it writes a
new version folder, and the closing ledger event names it.  A rerun on the same
input and the published store adds no rows.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import schemas
from termweave.operators import changes as C
from termweave.operators import feed
from termweave.operators import records as R
from termweave.operators.integrity import touched_violations
from termweave.operators.keys import assign_ids, dealt_by, next_id
from termweave.operators.limit import find_boundary, pages_upto, records_upto
from termweave.session import ensure_checkpoint_dir

DEFAULT_RUN_TS = "2026-07-01 00:00:00"
MODES = ("full", "incremental", "test")
EDGE_TYPE = "is_a"
STORE_PARTS = ("terms", "synonyms", "relationships", "xrefs")
#: Landed lookup responses, or a function that looks up the ``url``s of a load's links and lands the answers.
Responses = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass
class Store:
    """The four store tables."""
    terms: DataFrame
    synonyms: DataFrame
    relationships: DataFrame
    xrefs: DataFrame

    @staticmethod
    def read(spark: SparkSession, folder: str) -> "Store":
        """A published store version (folders terms/, synonyms/, ...)."""
        return Store(*[spark.read.schema(s).parquet(os.path.join(folder, p))
                       for p, s in zip(STORE_PARTS, (schemas.TERMS, schemas.SYNONYMS,
                                                      schemas.RELATIONSHIPS, schemas.XREFS))])


@dataclass
class LoadPlan:
    """Every frame of one load, lazily defined."""
    records: DataFrame
    rejected: DataFrame
    classified: DataFrame
    active: DataFrame
    latest: DataFrame
    terms: DataFrame
    links: DataFrame
    parent_refs: DataFrame
    candidates: DataFrame
    resolved: DataFrame
    new_synonyms: DataFrame
    new_edges: DataFrame
    new_xrefs: DataFrame
    synonyms: DataFrame
    relationships: DataFrame
    xrefs: DataFrame
    counts: DataFrame
    violations: DataFrame
    extra: dict = field(default_factory=dict)


def run_timestamp(run_ts) -> F.Column:
    return F.lit(run_ts).cast("timestamp_ntz")


def next_term_id(store: Store) -> int:
    """One more than the largest term id that any stored row has or refers to.

    Stored child rows may refer to terms that are gone; a new term must not inherit them.
    """
    ids = [store.terms.select("id"), store.synonyms.select("term_pk"), store.relationships.select("child_id"),
           store.relationships.select("parent_id"), store.xrefs.select("term_pk")]
    return max(next_id(df, df.columns[0]) for df in ids)


def merge_terms(stored: DataFrame, latest: DataFrame, run_ts, start: int) -> DataFrame:
    """Upsert the latest record of each feed term into the stored terms.

    A full outer join on term_id with presence flags picks each side (a NULL
    description in the feed overwrites).  Matched rows keep id and created_at
    and get updated_at = run_ts whether or not they changed; unmatched stored
    rows stay as they are; new terms get dense ids from ``start`` on, rising
    with the feed position of their first record.
    """
    ts = run_timestamp(run_ts)
    s = stored.withColumn("_s", F.lit(True))
    l = latest.select("term_id", F.col("r.iri").alias("n_iri"), F.col("r.label").alias("n_label"),
                      F.col("r.description").alias("n_description"),
                      F.col("r.content_hash").alias("n_hash"), "first",
                      F.lit(True).alias("_f"))
    j = s.join(l, "term_id", "full_outer")
    fed = F.coalesce(F.col("_f"), F.lit(False))
    kept = F.coalesce(F.col("_s"), F.lit(False))
    merged = j.select(
        "id", "term_id",
        F.when(fed, F.col("n_iri")).otherwise(F.col("iri")).alias("iri"),
        F.when(fed, F.col("n_label")).otherwise(F.col("label")).alias("label"),
        F.when(fed, F.col("n_description")).otherwise(F.col("description")).alias("description"),
        F.when(fed, F.col("n_hash")).otherwise(F.col("content_hash")).alias("content_hash"),
        F.when(kept, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(fed, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        kept.alias("_stored"), F.col("first"))
    old = merged.where(F.col("_stored")).drop("_stored", "first")
    new = merged.where(~F.col("_stored")).drop("_stored", "id")
    new = new.select("*", F.col("first.crawl_id").alias("_c"), F.col("first.page").alias("_p"),
                     F.col("first.pos").alias("_q")).drop("first")
    new = assign_ids(new, ["_c", "_p", "_q"], start).drop("_c", "_p", "_q")
    return old.unionByName(new).select(*schemas.TERMS.fieldNames())


def merged_iris(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """(term_id, iri) of the terms a full merge would hold, without assigning ids:
    a feed term takes the IRI of its latest record, other stored terms keep theirs."""
    l = latest.select("term_id", F.col("r.iri").alias("n_iri"), F.lit(True).alias("_f"))
    j = stored.select("term_id", "iri").join(l, "term_id", "full_outer")
    return j.select("term_id", F.when(F.col("_f"), F.col("n_iri")).otherwise(F.col("iri")).alias("iri"))


def _joined_by_iri(candidates: DataFrame, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Distinct (iri, parent_iri) with the terms that hold them."""
    children = dealt_by(candidates.select("iri", "parent_iri"), "iri").distinct().join(child.hint("merge"), "iri")
    return dealt_by(children, "parent_iri").join(parent.hint("merge"), "parent_iri")


@dataclass
class EdgePlan:
    """The edge side of a full load, on business keys only."""
    terms: DataFrame
    candidates: DataFrame
    resolved: DataFrame


def plan_edges(pages: DataFrame, responses: DataFrame, stored_terms: DataFrame) -> EdgePlan:
    """Candidates and resolved (child_term_id, parent_term_id) pairs of a full load."""
    valid = R.valid_terms(feed.term_records(pages)).drop("term")
    fp = R.with_fingerprint(valid)
    terms = merged_iris(stored_terms, R.latest_term_records(fp))
    cands = R.parent_link_urls(valid).join(R.parent_iris(responses).hint("merge"), "url")
    child = terms.select("iri", F.col("term_id").alias("child_term_id"))
    parent = terms.select(F.col("iri").alias("parent_iri"), F.col("term_id").alias("parent_term_id"))
    resolved = (_joined_by_iri(cands, child, parent)
                .select("child_term_id", "parent_term_id").distinct())
    return EdgePlan(terms, cands, resolved)


def insert_absent(stored: DataFrame, candidates: DataFrame, key: list, extra: dict,
                  schema) -> tuple[DataFrame, DataFrame]:
    """Candidates whose natural key is not stored yet get ids above the stored
    maximum (in key order); returns (new rows, stored + new)."""
    cand = candidates.select(*key).distinct()
    new = cand.join(stored.select(*key).where(F.col(key[0]).isNotNull()).hint("merge"), key, "left_anti")
    new = assign_ids(new, key, next_id(stored))
    for name, value in extra.items():
        new = new.withColumn(name, value)
    new = new.select(*schema.fieldNames())
    return new, stored.select(*schema.fieldNames()).unionByName(new)


def resolve_edges(links: DataFrame, parent_refs: DataFrame, terms: DataFrame):
    """(candidates, resolved) from child links, lookup answers and merged terms.

    candidates: (iri, term_id, url, parent_ref, parent_iri) per link and answer.
    resolved: (child_id, child_term_id, parent_id, parent_term_id), one row per
    matching pair of merged terms; an IRI held by several terms counts for each.
    """
    cands = links.join(parent_refs.hint("merge"), "url")
    child = terms.select(F.col("iri"), F.col("id").alias("child_id"),
                         F.col("term_id").alias("child_term_id"))
    parent = terms.select(F.col("iri").alias("parent_iri"), F.col("id").alias("parent_id"),
                          F.col("term_id").alias("parent_term_id"))
    resolved = (_joined_by_iri(cands, child, parent)
                .select("child_id", "child_term_id", "parent_id", "parent_term_id")
                .distinct())
    return cands, resolved


def dropped_edges(candidates: DataFrame, terms: DataFrame) -> DataFrame:
    """Candidates whose child or parent IRI no merged term holds.

    IRIs compress so well that a long list of them looks small enough to broadcast, which
    would fill the driver; the hint keeps both joins between the tasks.
    """
    iris = terms.select("iri").distinct()
    c = (candidates.select(F.col("iri").alias("child_iri"), "url", "parent_ref", "parent_iri")
         .join(iris.select(F.col("iri").alias("child_iri"), F.lit(True).alias("child_ok")).hint("merge"), "child_iri", "left")
         .join(iris.select(F.col("iri").alias("parent_iri"), F.lit(True).alias("parent_ok")).hint("merge"), "parent_iri", "left"))
    reason = (F.when(F.col("child_ok").isNull(), F.lit("unknown_child"))
              .when(F.col("parent_ok").isNull(), F.lit("unknown_parent")))
    return (c.where(reason.isNotNull())
            .select("child_iri", "url", "parent_ref", "parent_iri", reason.alias("reason"))
            .dropDuplicates(["child_iri", "parent_ref"]))


def stage(df: DataFrame) -> DataFrame:
    """Materialize once in the shared checkpoint folder, cutting the lineage so a
    lost executor does not recompute the parse of every page."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class FeedState:
    """What a load takes from the feed, reduced per key and mergeable.

    latest: per term_id the last record (``r``), the first position and the
    record count; synonyms: distinct (term_id, synonym); links: per child iri
    the last (term_id, url, at); xref_lists: per term_id the last raw MeSH list.
    Every part keeps feed positions, so two states merge by "greatest position
    wins" whatever order batches arrive in.
    """
    latest: DataFrame
    synonyms: DataFrame
    links: DataFrame
    xref_lists: DataFrame

    @staticmethod
    def of(active: DataFrame) -> "FeedState":
        return FeedState(R.latest_term_records(active), R.feed_synonyms(active),
                         R.link_state(active), R.xref_state(active))

    def merged(self) -> "FeedState":
        """One row per key from several states put together: the greatest position wins."""
        at = F.struct(*(F.col(f"r.{c}") for c in feed.FEED_ORDER))
        latest = self.latest.groupBy("term_id").agg(
            F.max_by("r", at).alias("r"), F.sum("n_records").alias("n_records"), F.min("first").alias("first"))
        links = self.links.groupBy("iri").agg(F.max_by(F.struct("term_id", "url", "at"), "at").alias("r")).select("iri", "r.*")
        lists = self.xref_lists.groupBy("term_id").agg(F.max_by(F.struct("ids", "at"), "at").alias("r")).select("term_id", "r.*")
        return FeedState(latest, self.synonyms.distinct(), links, lists)


@dataclass
class Built:
    terms: DataFrame
    candidates: DataFrame
    resolved: DataFrame
    new_synonyms: DataFrame
    new_edges: DataFrame
    new_xrefs: DataFrame
    synonyms: DataFrame
    relationships: DataFrame
    xrefs: DataFrame
    violations: DataFrame


def build_store(state: FeedState, responses: DataFrame, store: Store, run_ts,
                staged: bool = True) -> Built:
    """The store after merging a feed state: terms, then child rows, then the gate."""
    terms = merge_terms(store.terms, state.latest, run_ts, next_term_id(store))
    if staged:
        terms = stage(terms)
    pk = terms.select(F.col("id").alias("term_pk"), "term_id").hint("merge")
    syn_cand = state.synonyms.join(pk, "term_id").select("term_pk", "synonym")
    new_syn, synonyms = insert_absent(store.synonyms, syn_cand, ["term_pk", "synonym"],
                                      {"synonym_type": F.lit(None).cast("string")}, schemas.SYNONYMS)
    links = state.links.select("iri", "term_id", "url")
    cands, resolved = resolve_edges(links, R.parent_iris(responses), terms)
    new_edges, relationships = insert_absent(
        store.relationships, resolved.select("child_id", "parent_id"), ["child_id", "parent_id"],
        {"relationship_type": F.lit(EDGE_TYPE)}, schemas.RELATIONSHIPS)
    x_cand = R.xrefs_from_state(state.xref_lists).join(pk, "term_id").select("term_pk", "mesh_id")
    new_x, xrefs = insert_absent(store.xrefs, x_cand, ["term_pk", "mesh_id"],
                                 {"database": F.lit(R.MESH_DATABASE)}, schemas.XREFS)
    violations = touched_violations(terms, state.latest.select("term_id"), new_syn, new_edges, new_x)
    return Built(terms, cands, resolved, new_syn, new_edges, new_x, synonyms, relationships, xrefs,
                 violations)


def plan_load(pages: DataFrame, responses: Responses, store: Store, mode: str = "full",
              run_ts=DEFAULT_RUN_TS, limit: int = 0, staged: bool = True) -> LoadPlan:
    """Define every frame of a load.  ``limit`` applies only in test mode."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    boundary = find_boundary(pages, limit) if limit and mode == "test" else None
    records = feed.term_records(pages_upto(pages, boundary) if boundary else pages)
    if boundary:
        records = records_upto(records, boundary)
    judged = R.with_fingerprint(R.judged_terms(records).drop("term"))
    if staged:
        judged = stage(judged)
    fp, rejected = R.valid_of(judged), R.rejected_of(judged)
    classified = C.classify(fp, store.terms)
    active = classified.where(F.col("status") != "unchanged") if mode == "incremental" else classified
    state = FeedState.of(active)
    if callable(responses):
        responses = responses(state.links)
    built = build_store(state, responses, store, run_ts, staged)
    n_fetched = judged.select("crawl_id").agg(F.count(F.lit(1)).alias("terms_fetched"))
    n_invalid = rejected.agg(F.count(F.lit(1)).alias("terms_invalid"))
    counts = C.load_counts(n_fetched, n_invalid, classified,
                           "incremental" if mode == "incremental" else "full")
    return LoadPlan(records=records, rejected=rejected, classified=classified, active=active,
                    latest=state.latest, terms=built.terms, links=state.links,
                    parent_refs=R.parent_iris(responses), candidates=built.candidates,
                    resolved=built.resolved, new_synonyms=built.new_synonyms,
                    new_edges=built.new_edges, new_xrefs=built.new_xrefs, synonyms=built.synonyms,
                    relationships=built.relationships, xrefs=built.xrefs, counts=counts,
                    violations=built.violations)


# ---------------------------------------------------------------- ledger

def _event(spark, event_id, execution_id, ts, mode, status, started_at, completed_at=None,
           counts=None, error=None) -> DataFrame:
    c = counts or {}
    row = (event_id, execution_id, ts, mode, status, started_at, completed_at,
           c.get("terms_fetched"), c.get("terms_inserted"), c.get("terms_updated"),
           c.get("terms_skipped"), c.get("terms_invalid"), c.get("terms_unchanged"), error)
    return spark.createDataFrame([row], schemas.RUN_EVENTS)


class Ledger:
    """Append-only run events in a Parquet folder, on top of earlier history."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.history = history

    def events(self) -> DataFrame:
        parts = []
        if self.history is not None:
            parts.append(self.history)
        if _exists(self.spark, self.folder):
            parts.append(self.spark.read.schema(schemas.RUN_EVENTS).parquet(self.folder))
        if not parts:
            return self.spark.createDataFrame([], schemas.RUN_EVENTS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _next(self, col: str) -> int:
        return next_id(self.events(), col)

    def append(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def open_run(self, mode: str, started_at) -> int:
        execution_id = self._next("execution_id")
        self.append(_event(self.spark, self._next("event_id"), execution_id, started_at, mode,
                           "running", started_at))
        return execution_id

    def close_run(self, execution_id: int, mode: str, started_at, completed_at, status: str,
                  counts: dict, error: str | None = None) -> None:
        self.append(_event(self.spark, self._next("event_id"), execution_id, completed_at, mode,
                           status, started_at, completed_at, counts, error))


# ---------------------------------------------------------------- run

@dataclass
class LoadResult:
    execution_id: int
    status: str
    version: str | None
    terms: DataFrame
    counts: dict
    violations: list
    quarantine: str
    #: The parent links of the records loaded (``iri``, ``term_id``, ``url``, ``at``), for steps that follow a load.
    links: DataFrame | None = None


def _as_datetime(run_ts):
    if isinstance(run_ts, dt.datetime):
        return run_ts
    return dt.datetime.fromisoformat(str(run_ts))


LEDGER_COUNTERS = ("terms_fetched", "terms_inserted", "terms_updated", "terms_skipped",
                   "terms_invalid", "terms_unchanged")


def publish(spark: SparkSession, built: Built, counts: dict, ledger: Ledger, execution_id: int,
            mode: str, started, clock: Callable[[], dt.datetime], out_root: str, run: str,
            input_terms: DataFrame, quarantine: str) -> LoadResult:
    """Gate, write one new version of all four tables and close the run."""
    ledger_counts = {k: counts[k] for k in LEDGER_COUNTERS}
    broken = [r.asDict() for r in built.violations.where(F.col("n") > 0).collect()]
    if broken:
        msg = "; ".join(f"{b['table_name']}.{b['rule']}={b['n']}" for b in broken)
        ledger.close_run(execution_id, mode, started, clock(), "failed", ledger_counts,
                         "integrity: " + msg)
        return LoadResult(execution_id, "failed", None, input_terms, counts, broken, quarantine)
    version = os.path.join(out_root, "versions", run)
    tables = {"terms": built.terms.sortWithinPartitions("term_id"),
              "synonyms": built.synonyms.sortWithinPartitions("term_pk"),
              "relationships": built.relationships.sortWithinPartitions("child_id"),
              "xrefs": built.xrefs.sortWithinPartitions("term_pk")}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(version, name))
    ledger.close_run(execution_id, mode, started, clock(), "success", ledger_counts)
    return LoadResult(execution_id, "success", version, Store.read(spark, version).terms, counts, [],
                      quarantine)


def run_logged(spark: SparkSession, build: Callable[[str], tuple[Built, dict]], store: Store, out_root: str, mode: str,
               run_ts=DEFAULT_RUN_TS, history: DataFrame | None = None) -> LoadResult:
    """Publish what ``build`` returns (the tables and the run's counters) when it passes the gate.

    ``build`` gets the folder for rejected records.  The run starts at ``run_ts`` and is
    closed as much later as it took, also when it fails or is interrupted.
    """
    ledger = Ledger(spark, os.path.join(out_root, "ledger"), history)
    started, began = _as_datetime(run_ts), time.monotonic()

    def clock() -> dt.datetime:
        return started + dt.timedelta(seconds=time.monotonic() - began)

    execution_id = ledger.open_run(mode, started)
    run = f"run-{execution_id}-{uuid.uuid4().hex[:8]}"
    quarantine = os.path.join(out_root, "rejected", run)
    try:
        built, counts = build(quarantine)
        return publish(spark, built, counts, ledger, execution_id, mode, started, clock, out_root, run,
                       store.terms, quarantine)
    except BaseException as exc:  # an interrupted run is closed too
        reason = "Interrupted by user" if isinstance(exc, KeyboardInterrupt) else str(exc) or type(exc).__name__
        ledger.close_run(execution_id, mode, started, clock(), "failed", {}, reason)
        raise


def run_load(spark: SparkSession, pages: DataFrame | Callable[[], DataFrame], responses: Responses, store: Store,
             out_root: str, mode: str = "full", run_ts=DEFAULT_RUN_TS, limit: int = 100,
             history: DataFrame | None = None) -> LoadResult:
    """Run one load and publish it under ``out_root`` when it passes the gate.

    Writes ``out_root/versions/<run>/{terms,synonyms,relationships,xrefs}``,
    the quarantine ``out_root/rejected/<run>`` and ledger events in
    ``out_root/ledger``.  ``pages`` may be a function that lands them first.
    Returns the published terms, or the input terms when the run failed.
    """
    links = []

    def build(quarantine: str) -> tuple[Built, dict]:
        plan = plan_load(pages() if callable(pages) else pages, responses, store, mode, run_ts, limit if mode == "test" else 0)
        links.append(plan.links)
        plan.rejected.write.mode("errorifexists").parquet(quarantine)
        return Built(plan.terms, plan.candidates, plan.resolved, plan.new_synonyms, plan.new_edges, plan.new_xrefs, plan.synonyms,
                     plan.relationships, plan.xrefs, plan.violations), plan.counts.first().asDict()

    return replace(run_logged(spark, build, store, out_root, mode, run_ts, history), links=links[0])


def run_monthly(spark: SparkSession, pages: DataFrame, responses: DataFrame, store: Store, out_root: str,
                history: DataFrame | None = None) -> Store:
    """Incremental loads of each month's crawls, oldest first, each on the store published last.

    A crawl belongs to the month of its earliest fetch and is loaded at the start of the
    next one.  A run that fails its gate publishes nothing, and the next one starts from
    the same store.  Returns the store published last.
    """
    month = F.add_months(F.trunc(F.min("fetched_at"), "month"), 1).cast("timestamp_ntz")
    crawls = stage(pages.groupBy("crawl_id").agg(month.alias("due")))
    for (due,) in crawls.select("due").distinct().orderBy("due").collect():
        version = latest_version(spark, out_root)
        run_load(spark, pages.join(crawls.where(F.col("due") == due), "crawl_id", "left_semi").select(pages.columns),
                 responses, Store.read(spark, version) if version else store, out_root, "incremental", str(due), history=history)
    version = latest_version(spark, out_root)
    return Store.read(spark, version) if version else store


def latest_version(spark: SparkSession, out_root: str) -> str | None:
    """The version folder named by the latest successful run in the ledger."""
    events = Ledger(spark, os.path.join(out_root, "ledger")).events()
    from termweave.operators.ledger import run_state
    ok = run_state(events).where(F.col("status") == "success").orderBy(F.col("execution_id").desc()).first()
    if ok is None:
        return None
    root = os.path.join(out_root, "versions")
    prefix = f"run-{ok['execution_id']}-"
    names = [n for n in _list_dirs(spark, root) if n.startswith(prefix)]
    return os.path.join(root, names[0]) if names else None


def open_views(spark: SparkSession, out_root: str) -> str | None:
    """Offer the store published last to any SQL text, as the views published_terms, published_synonyms,
    published_relationships and published_xrefs, and the ledger as run_events.  Returns the version's folder."""
    Ledger(spark, os.path.join(out_root, "ledger")).events().createOrReplaceTempView("run_events")
    version = latest_version(spark, out_root)
    if version:
        for part, df in Store.read(spark, version).__dict__.items():
            df.createOrReplaceTempView(f"published_{part}")
    return version


def _fs_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(conf), path


def _exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs_path(spark, folder)
    return bool(fs.exists(path))


def _list_dirs(spark: SparkSession, folder: str) -> list:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
