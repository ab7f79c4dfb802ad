"""Loads: idempotent reruns, incremental skipping, test limits, the integrity gate,
cascading deletes and the streaming load against the batch load."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termweave.operators import integrity as I
from termweave.plans import catalog, load
from termweave.sources.tables import Tables
from termweave.streaming import state
from termweave.streaming.ingest import ingest_stream, merged_so_far

from .conftest import data_dir

RUN_TS = "2026-07-01 00:00:00"


def rows(df, cols=None):
    return {tuple(r) for r in (df.select(*cols) if cols else df).collect()}


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def store_of(t):
    return load.Store(t.stored_terms, t.stored_synonyms, t.stored_relationships, t.stored_xrefs)


@pytest.fixture(scope="module")
def first_load(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("full"))
    res = load.run_load(spark, tables.term_pages, tables.parent_responses, store_of(tables), root, "full",
                        RUN_TS, history=tables.run_history)
    return root, res


def test_full_load_publishes_and_keeps_ids(spark, tables, first_load):
    root, res = first_load
    assert res.status == "success"
    out = Tables(spark, data_dir("sf0.001"))
    before = {r["term_id"]: (r["id"], r["created_at"]) for r in out.stored_terms.collect()}
    after = {r["term_id"]: r for r in res.terms.collect()}
    assert len(after) == res.terms.count()
    for tid, (i, created) in before.items():
        assert after[tid]["id"] == i and after[tid]["created_at"] == created
    new_ids = sorted(r["id"] for tid, r in after.items() if tid not in before)
    # Child rows that refer to terms that are gone keep their ids from new terms.
    child = out.stored_relationships.select(F.greatest(F.max("child_id"), F.max("parent_id"))).first()[0]
    top = max(*(i for i, _ in before.values()), child, *(
        df.agg(F.max("term_pk")).first()[0] for df in (out.stored_synonyms, out.stored_xrefs)))
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    state = {r["status"] for r in spark.read.parquet(os.path.join(root, "ledger")).collect()}
    assert state == {"running", "success"}


def test_rerun_adds_no_rows(spark, tables, first_load, tmp_path):
    _, res = first_load
    published = load.Store.read(spark, res.version)
    again = load.run_load(spark, tables.term_pages, tables.parent_responses, published, str(tmp_path),
                          "full", RUN_TS)
    second = load.Store.read(spark, again.version)
    for part in ("terms", "synonyms", "relationships", "xrefs"):
        assert getattr(second, part).count() == getattr(published, part).count()
    assert rows(second.terms, ["id", "term_id"]) == rows(published.terms, ["id", "term_id"])
    assert again.counts["terms_inserted"] == 0


def test_incremental_after_full_skips_unchanged(spark, tables, first_load, tmp_path):
    _, res = first_load
    published = load.Store.read(spark, res.version)
    inc = load.run_load(spark, tables.term_pages, tables.parent_responses, published, str(tmp_path),
                        "incremental", "2026-07-02 00:00:00")
    c = inc.counts
    assert c["terms_inserted"] == 0
    assert c["terms_fetched"] == (c["terms_invalid"] + c["terms_unchanged"] + c["terms_inserted"]
                                  + c["terms_updated"] + c["superseded"])
    assert c["terms_unchanged"] > 0
    moved = inc.terms.where(F.col("updated_at") == F.lit("2026-07-02 00:00:00").cast("timestamp_ntz")).count()
    assert moved == c["terms_updated"]


def test_test_mode_takes_first_records(spark, tables, tmp_path):
    res = load.run_load(spark, tables.term_pages, tables.parent_responses, store_of(tables), str(tmp_path),
                        "test", RUN_TS, limit=30)
    assert res.counts["terms_fetched"] == 30
    ev = spark.read.parquet(os.path.join(str(tmp_path), "ledger")).collect()
    assert {e["execution_mode"] for e in ev} == {"test"}


def test_gate_blocks_duplicate_iri(spark, tables, tmp_path):
    # A made-up stored term that holds the IRI of a feed term under another id.
    feed_iri = catalog.latest_term_records(spark, data_dir("sf0.001")).select("iri").first()["iri"]
    extra = spark.createDataFrame(
        [(10_000_000, "ZZZ:1", feed_iri, "clash", None, None)],
        "id bigint, term_id string, iri string, label string, description string, content_hash string"
    ).select("*", F.lit(RUN_TS).cast("timestamp_ntz").alias("created_at"),
             F.lit(RUN_TS).cast("timestamp_ntz").alias("updated_at"))
    store = store_of(tables)
    store.terms = store.terms.unionByName(extra)
    res = load.run_load(spark, tables.term_pages, tables.parent_responses, store, str(tmp_path), "full", RUN_TS)
    assert res.status == "failed" and res.version is None
    assert any(b["rule"] == "unique_iri" for b in res.violations)
    assert res.terms.count() == store.terms.count()
    closing = [e for e in spark.read.parquet(os.path.join(str(tmp_path), "ledger")).collect()
               if e["status"] != "running"]
    assert [e["status"] for e in closing] == ["failed"]


def test_cascade_delete_leaves_no_references(spark, tables, tmp_path):
    out = catalog.delete_terms_cascade(spark, data_dir("sf0.001"), out_root=str(tmp_path))
    got = {r["table_name"]: r for r in out.collect()}
    for r in got.values():
        assert r["rows_after"] == r["rows_before"] - r["rows_deleted"]
    kept, deleted = I.cascade_delete(tables.delete_requests, tables.stored_terms, tables.stored_synonyms,
                                     tables.stored_relationships, tables.stored_xrefs)
    gone = {r["id"] for r in deleted.collect()}
    rel = spark.read.parquet(os.path.join(str(tmp_path), "stored_relationships")).collect()
    assert not any(r["child_id"] in gone or r["parent_id"] in gone for r in rel)
    syn = spark.read.parquet(os.path.join(str(tmp_path), "stored_synonyms")).collect()
    assert not any(r["term_pk"] in gone for r in syn)
    assert got["stored_terms"]["rows_deleted"] == len(gone)


def _land(name, folder, pieces):
    """Write term_pages as several files in landing order."""
    table = pq.read_table(os.path.join(data_dir(name), "term_pages.parquet")).sort_by("fetched_at")
    os.makedirs(folder)
    cuts = [i * table.num_rows // pieces for i in range(pieces + 1)]
    for i in range(pieces):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (i + 1, i + 1))


def _same_store(spark, streamed, batch):
    streamed, published = (load.Store.read(spark, res.version) for res in (streamed, batch))
    assert rows(streamed.terms) == rows(published.terms)
    for part, key in (("synonyms", ["term_pk", "synonym"]), ("relationships", ["child_id", "parent_id"]),
                      ("xrefs", ["term_pk", "mesh_id"])):
        assert rows(getattr(streamed, part), key) == rows(getattr(published, part), key)


def test_stream_merges_early_restarts_and_equals_batch(spark, tables, first_load, tmp_path, monkeypatch):
    src, root = str(tmp_path / "landing"), str(tmp_path / "out")
    _land("sf0.001", src, 4)
    write, broken = state.write_version, []

    def write_until_cut_off(df, folder, batch_id):
        # The third batch breaks off after it has written its first parts.
        if batch_id == 2 and folder.endswith("synonyms") and not broken:
            broken.append(batch_id)
            raise RuntimeError("cut off")
        write(df, folder, batch_id)

    monkeypatch.setattr(state, "write_version", write_until_cut_off)
    with pytest.raises(Exception, match="cut off"):
        ingest_stream(spark, src, tables.parent_responses, store_of(tables), root, "full", RUN_TS, max_files_per_trigger=1)
    early = merged_so_far(spark, root, tables.stored_terms)
    fed = catalog.latest_term_records(spark, data_dir("sf0.001"))
    assert 0 < early.latest.count() < fed.count() and early.synonyms.count() > 0
    res = ingest_stream(spark, src, tables.parent_responses, store_of(tables), root, "full", RUN_TS, max_files_per_trigger=1)
    _same_store(spark, res, first_load[1])
    assert res.counts == first_load[1].counts


@pytest.mark.parametrize("name", ["odd"])
def test_incremental_stream_equals_batch(spark, name, tmp_path):
    t = Tables(spark, data_dir(name))
    _land(name, str(tmp_path / "landing"), 5)
    batch = load.run_load(spark, t.term_pages, t.parent_responses, store_of(t), str(tmp_path / "batch"), "incremental", RUN_TS)
    res = ingest_stream(spark, str(tmp_path / "landing"), t.parent_responses, store_of(t), str(tmp_path / "out"), "incremental", RUN_TS, max_files_per_trigger=1)
    assert res.status == batch.status and res.counts == batch.counts
    if batch.version:
        _same_store(spark, res, batch)


@pytest.mark.parametrize("error, message", [(RuntimeError("x" * 5000), "x" * 5000), (KeyboardInterrupt(), "Interrupted by user")])
def test_broken_run_closes_later_and_keeps_the_reason(spark, tables, tmp_path, error, message):
    root = str(tmp_path)

    def broken():
        raise error

    with pytest.raises(type(error)):
        load.run_load(spark, broken, tables.parent_responses, store_of(tables), root, "full", RUN_TS)
    closing = [e for e in spark.read.parquet(os.path.join(root, "ledger")).collect() if e["status"] == "failed"]
    assert len(closing) == 1 and closing[0]["error_message"] == message
    assert closing[0]["completed_at"] > closing[0]["started_at"]


def test_links_and_terms_are_never_broadcast(tables):
    edges = load.plan_edges(tables.term_pages, tables.parent_responses, tables.stored_terms).resolved
    plan = edges._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+) \[(\w+)#\d+L?(?:, (\w+)#\d+)?\], \[", plan)
    assert {("SortMergeJoin", "url", ""), ("SortMergeJoin", "iri", ""), ("SortMergeJoin", "parent_iri", "")} <= set(joins)
    # Parsed pages are found by crawl and page, so a long crawl is spread over the tasks.
    assert ("SortMergeJoin", "crawl_id", "page") in joins
    assert not [j for j in joins if j[0] == "BroadcastHashJoin" and j[1] != "crawl_id"]
