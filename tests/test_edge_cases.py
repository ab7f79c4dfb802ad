"""Edge cases of the feed rules on made-up pages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from termweave import schemas
from termweave.functions.iri import canonical_iri
from termweave.operators import feed
from termweave.operators import records as R

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def page(spark_rows, spark):
    return spark.createDataFrame(spark_rows, schemas.TERM_PAGES)


def body(terms, number=0, total=1):
    return json.dumps({"_embedded": {"terms": terms}, "page": {"number": number, "totalPages": total}})


def test_canonical_iri(spark):
    refs = {
        "http://h/x?iri=http%3A%2F%2Fa&lang=en": "http%3A%2F%2Fa",
        "http://h/terms/http%3A%2F%2Fa%23b": "http://a%23b",
        "http://purl.org/dc/terms/title": "title",
        "http://h/terms/http%3a%2f%2fa": "http%3a%2f%2fa",
        "http://a/b": "http://a/b",
        "http://h/x?iri=a?iri=b": "a",
    }
    df = spark.createDataFrame([(k,) for k in refs], "ref string")
    got = dict(df.select("ref", canonical_iri(F.col("ref"))).collect())
    assert got == refs


def test_record_fields(spark):
    # Made-up term records covering the cleaning rules.
    terms = [
        {"obo_id": "X:1", "iri": "i1", "label": " \tAlpha ", "description": ["  first ", "no"],
         "synonyms": ["a", " a ", "A", "  ", None, 7, ""],
         "_links": {"parents": [3, {"href": ""}, {"href": "u"}, {"href": "v"}]},
         "obo_xref": [{"database": "mesh", "id": " D1 "}, {"database": "MSH2", "id": "D2"},
                      {"database": "DOID", "id": "D3"}, {"database": None, "id": "D4"}],
         "annotation": {"database_cross_reference": ["MSH:D5", "MSH:", "MESH:D6", "msh:D7", "MSH:MSH:D8", 9]}},
        {"obo_id": None, "iri": "i2", "label": "B"},
        {"iri": "i3", "label": "C"},
        {"obo_id": "X:4", "iri": "i4", "label": "　"},
        {"obo_id": "X:5", "iri": "i5", "label": "E", "description": [""]},
        {"obo_id": "X:6", "iri": "i6", "label": "F", "description": ["   "]},
        {"obo_id": "X:7", "iri": "i7", "label": "G", "description": "bare"},
        {"obo_id": "X:8", "iri": "i8", "label": "H", "description": [], "_links": {"parents": "s"}},
        "not an object",
    ]
    pages = page([(1, "x", 0, 200, T0, body(terms))], spark)
    recs = feed.term_records(pages)
    assert sorted(r["pos"] for r in recs.collect()) == list(range(8))
    valid = R.valid_terms(recs)
    got = {r["term_id"]: r for r in valid.collect()}
    assert set(got) == {"X:1", "X:5", "X:6", "X:7", "X:8"}
    assert got["X:1"]["label"] == "Alpha" and got["X:1"]["description"] == "first"
    assert got["X:5"]["description"] == ""
    assert got["X:6"]["description"] is None and got["X:7"]["description"] is None
    assert got["X:8"]["description"] is None
    reasons = {r["pos"]: r["reason"] for r in R.rejected_terms(recs).collect()}
    assert reasons == {1: "missing_term_id", 2: "missing_term_id", 3: "missing_label"}
    syn = {r["synonym"] for r in R.feed_synonyms(valid).where("term_id = 'X:1'").collect()}
    assert syn == {"a", "A"}
    links = {r["iri"]: r["url"] for r in R.parent_link_urls(valid).collect()}
    assert links == {"i1": "u", "i8": "s"}
    xr = {r["mesh_id"] for r in R.feed_xrefs(valid).collect()}
    assert xr == {"D1", "D2", "D5", "MSH:D8"}


def test_feed_ends(spark):
    one = [{"obo_id": "X:1", "iri": "i", "label": "l"}]
    rows = [
        # crawl 1: page 1 fails twice then lands; page 2 is the last page.
        (1, "x", 0, 200, T0, body(one, 0, 3)),
        (1, "x", 1, 500, T0 + dt.timedelta(seconds=1), None),
        (1, "x", 1, 429, T0 + dt.timedelta(seconds=2), None),
        (1, "x", 1, 200, T0 + dt.timedelta(minutes=9), body(one, 1, 3)),
        (1, "x", 1, 200, T0 + dt.timedelta(minutes=9), body(one, 1, 3)),
        (1, "x", 2, 200, T0 + dt.timedelta(seconds=3), body(one, 2, 3)),
        (1, "x", 3, 200, T0 + dt.timedelta(seconds=4), body(one, 3, 3)),
        # crawl 2: page 1 is cut off, page 2 never read.
        (2, "x", 0, 200, T0, body(one, 0, 5)),
        (2, "x", 1, 200, T0, '{"_embedded": {"terms": [{"obo_id": "X:2"'),
        (2, "x", 2, 200, T0, body(one, 2, 5)),
        # crawl 3: a repeated key makes page 0 unusable.
        (3, "y", 0, 200, T0, '{"page": 1, "page": 2, "_embedded": {"terms": [{}]}}'),
        # crawl 4: page 1 missing; crawl 5: empty page.
        (4, "y", 0, 200, T0, body(one, 0, 9)),
        (4, "y", 2, 200, T0, body(one, 2, 9)),
        (5, "y", 0, 200, T0, body(one, 0, 9)),
        (5, "y", 1, 200, T0, body([], 1, 9)),
        # crawl 6: only failed attempts.
        (6, "y", 0, 503, T0, None),
    ]
    out = {r["crawl_id"]: r for r in feed.page_outcomes(page(rows, spark)).collect()}
    assert (out[1]["end_reason"], out[1]["end_page"], out[1]["feed_pages"], out[1]["records"]) == ("last_page", None, 3, 3)
    assert (out[1]["attempts"], out[1]["failed_attempts"], out[1]["retried_pages"]) == (6, 2, 1)
    assert (out[2]["end_reason"], out[2]["end_page"], out[2]["records"]) == ("bad_body", 1, 1)
    assert (out[3]["end_reason"], out[3]["end_page"], out[3]["records"]) == ("bad_body", 0, 0)
    assert (out[4]["end_reason"], out[4]["end_page"]) == ("missing", 1)
    assert (out[5]["end_reason"], out[5]["end_page"]) == ("empty", 1)
    assert (out[6]["end_reason"], out[6]["end_page"]) == ("failed", 0)
    restarts = {r["crawl_id"]: r["resumed_by"] for r in feed.crawl_restarts(feed.page_outcomes(page(rows, spark))).collect()}
    assert restarts == {2: None, 3: 5, 4: 5, 6: None}
