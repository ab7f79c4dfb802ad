"""Feed operators against the plain-Python model, on real and odd tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termweave.operators import feed
from termweave.operators import records as R
from termweave.sources.tables import Tables

from . import feed_model as M
from .conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    d = data_dir(request.param)
    t = Tables(spark, d)
    pages = _rows(f"{d}/term_pages.parquet")
    records, outcomes = M.term_records(pages)
    valid, rejected = M.validate(records)
    return t, records, outcomes, valid, rejected, _rows(f"{d}/parent_responses.parquet")


def test_term_records(case):
    t, records, *_ = case
    got = {tuple(r) for r in feed.term_records(t.term_pages)
           .select("crawl_id", "ontology", "page", "pos", "obo_id", "iri", "label").collect()}
    want = {(r["crawl_id"], r["ontology"], r["page"], r["pos"], r["obo_id"], r["iri"], r["label"])
            for r in records}
    assert got == want


def test_page_outcomes(case):
    t, _, outcomes, *_ = case
    got = {r["crawl_id"]: r.asDict() for r in feed.page_outcomes(t.term_pages).collect()}
    assert got == outcomes


def test_valid_and_rejected(case):
    t, _, _, valid, rejected, _ = case
    recs = feed.term_records(t.term_pages)
    got_v = {tuple(r) for r in R.valid_terms(recs).select(
        "crawl_id", "page", "pos", "term_id", "iri", "label", "description").collect()}
    want_v = {(v["crawl_id"], v["page"], v["pos"], v["term_id"], v["iri"], v["label"], v["description"])
              for v in valid}
    assert got_v == want_v
    got_r = {tuple(r) for r in R.rejected_terms(recs).select(
        "crawl_id", "page", "pos", "obo_id", "label", "reason").collect()}
    want_r = {(r["crawl_id"], r["page"], r["pos"], r["obo_id"], r["label"], r["reason"]) for r in rejected}
    assert got_r == want_r


def test_fingerprints_and_latest(case):
    t, _, _, valid, _, _ = case
    fp = R.with_fingerprint(R.valid_terms(feed.term_records(t.term_pages)))
    got = {(r["crawl_id"], r["page"], r["pos"]): r["content_hash"]
           for r in fp.select("crawl_id", "page", "pos", "content_hash").collect()}
    want = {M.key(v): M.fingerprint(v) for v in valid}
    assert got == want
    latest, n, *_ = M.derived(valid)
    got_l = {r["term_id"]: (r["crawl_id"], r["page"], r["pos"], r["n_records"])
             for r in R.latest_term_columns(R.latest_term_records(fp)).collect()}
    assert got_l == {k: M.key(v) + (n[k],) for k, v in latest.items()}


def test_synonyms_links_xrefs(case):
    t, _, _, valid, _, responses = case
    v = R.valid_terms(feed.term_records(t.term_pages))
    _, _, syn, link_last, xrefs = M.derived(valid)
    assert {tuple(r) for r in R.feed_synonyms(v).collect()} == syn
    got_links = {r["iri"]: (r["term_id"], r["url"]) for r in R.parent_link_urls(v).collect()}
    assert got_links == link_last
    got_x = {(r["term_id"], r["mesh_id"]) for r in R.feed_xrefs(v).collect()}
    assert got_x == xrefs
    got_p = {tuple(r) for r in R.parent_iris(t.parent_responses).collect()}
    assert got_p == M.parent_iris(responses)


def test_hash_vectors(spark):
    from termweave.functions.fingerprint import content_hash
    df = spark.createDataFrame([("Alpha", "first", ["A1", " a2 ", "A1"]), ("Beta", None, None)],
                               "label string, description string, syn array<string>")
    got = [r[0] for r in df.select(content_hash(F.col("label"), F.col("description"), F.col("syn"))).collect()]
    assert got == ["f5cb980b3584d687395cdb2f420e77d58c23b1ceacd916077abf24dcc6f7d147",
                   "f4dabfcdf2ff257c4a77ca84d273db9df5080b32cb164e30abbc06fa2d1d907a"]
