"""Change reports over feed and store against the plain-Python model."""

from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termweave.plans import catalog, load
from termweave.sources.tables import Tables

from . import feed_model as M
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    valid, _ = M.validate(M.term_records(pq.read_table(f"{folder}/term_pages.parquet").to_pylist())[0])
    return folder, sorted(valid, key=M.key), pq.read_table(f"{folder}/stored_terms.parquet").to_pylist()


def test_history_equals_runs_of_equal_content(spark, case):
    folder, valid, _ = case
    records, want = defaultdict(list), set()
    for v in valid:
        records[v["term_id"]].append(v)
    for term, own in records.items():
        versions = [list(g) for _, g in groupby(own, M.fingerprint)]
        for n, version in enumerate(versions, 1):
            first = version[0]
            want.add((term, n, first["label"], first["description"], M.fingerprint(first), first["crawl_id"],
                      version[-1]["crawl_id"], len(version), n == len(versions)))
    got = catalog.term_history(spark, folder).drop("first_seen").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_statuses_of_the_feed(spark, case):
    folder, valid, stored = case
    hashes = {}
    for row in sorted(stored, key=lambda r: r["id"]):
        hashes.setdefault(row["term_id"], row["content_hash"])
    want = Counter((v["term_id"], "new" if v["term_id"] not in hashes else
                    "unchanged" if hashes[v["term_id"]] == M.fingerprint(v) else "changed") for v in valid)
    assert Counter((r["term_id"], r["status"]) for r in catalog.change_set(spark, folder).collect()) == want


def test_stored_terms_to_look_at(spark, case):
    folder, valid, stored = case
    fed = {v["term_id"] for v in valid}
    assert {r["term_id"] for r in catalog.stale_terms(spark, folder).collect()} == {r["term_id"] for r in stored} - fed
    assert {r["term_id"] for r in catalog.null_hash_terms(spark, folder).collect()} == {
        r["term_id"] for r in stored if r["content_hash"] is None}


def test_monthly_loads_build_on_each_other(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    first = F.to_timestamp_ntz(F.lit("2026-03-01 00:00:00"))
    one, two = (r[0] for r in t.term_pages.select("crawl_id").distinct().orderBy("crawl_id").limit(2).collect())
    # The same crawls, moved to January and March.
    pages = t.term_pages.where(F.col("crawl_id").isin(one, two)).withColumn(
        "fetched_at", F.when(F.col("crawl_id") == two, first).otherwise(first - F.expr("INTERVAL 40 DAYS")))
    store = load.Store(t.stored_terms, t.stored_synonyms, t.stored_relationships, t.stored_xrefs)
    final = load.run_monthly(spark, pages, t.parent_responses, store, scratch)
    events = spark.read.parquet(f"{scratch}/ledger").where("status = 'success'").orderBy("execution_id").collect()
    assert [str(e["started_at"]) for e in events] == ["2026-02-01 00:00:00", "2026-04-01 00:00:00"]
    assert all(e["completed_at"] > e["started_at"] for e in events)
    stamps = {str(r[0]) for r in final.terms.select("updated_at").distinct().collect()}
    assert "2026-02-01 00:00:00" in stamps
    assert final.terms.count() >= t.stored_terms.count()
