"""Plan checks: work stays in the JVM, scans read only the columns they need."""

import datetime as dt

import pytest

from termweave.operators import feed, limit
from termweave.operators import records as R
from termweave.plans import catalog, load
from termweave.sources.tables import Tables

from .conftest import data_dir

QUERIES = ["term_records", "page_outcomes", "change_set", "feed_xrefs", "parent_iris", "term_profile",
           "edge_labels", "run_ledger_state", "resolved_edges"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(catalog, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_attempt_statistics_do_not_read_bodies(spark):
    text = plan_text(catalog.page_outcomes(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert any("body" not in s.split("]")[0] for s in scans)
    body_scans = [s for s in scans if "body" in s.split("]")[0]]
    assert body_scans and all("(status" in s and "= 200)" in s for s in body_scans)


def test_report_scans_are_pruned(spark):
    text = plan_text(catalog.term_profile(spark, data_dir("sf0.001")))
    for line in text.splitlines():
        if "FileScan parquet" in line and "stored_terms" in line:
            assert "description" not in line.split("]")[0] and "content_hash" not in line.split("]")[0]


def test_test_mode_filters_the_scan(spark):
    cut = limit.pages_upto(Tables(spark, data_dir("sf0.001")).term_pages, limit.Boundary(3, 1, 5))
    scan = [line for line in plan_text(cut).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "crawl_id" in scan.split("PushedFilters")[1]


def test_iris_of_dropped_edges_are_not_broadcast(spark):
    refs = spark.createDataFrame([("a", "u", "b", "b")], "iri string, url string, parent_ref string, parent_iri string")
    dropped = load.dropped_edges(refs, spark.createDataFrame([("a",)], "iri string"))
    assert "Broadcast" not in plan_text(dropped)
    assert [r["reason"] for r in dropped.collect()] == ["unknown_parent"]


def test_landed_bodies_are_spread_over_all_tasks(spark):
    # Made-up answers, so small that adaptive execution would give them all to one task.
    at = dt.datetime(2026, 1, 5)
    responses = spark.createDataFrame([(f"u{i}", 200, at, '{"_embedded": {"terms": [{"iri": "p"}, {"iri": "p"}, 1]}}') for i in range(20)],
                                      "url string, status int, fetched_at timestamp_ntz, body string")
    refs = R.parent_iris(responses)
    assert refs.count() == 20 and refs.rdd.getNumPartitions() == 4
    pages = spark.createDataFrame([(i, 0, 200, at, '{"_embedded": {"terms": [{}]}}') for i in range(20)],
                                  "crawl_id bigint, page int, status int, fetched_at timestamp_ntz, body string")
    assert feed.used_pages(pages).select("crawl_id", "good").rdd.getNumPartitions() == 4
