"""The remote service: retry rules, recorded and live transports, and the loads that use them."""

import datetime as dt
import io
import json
import os
import urllib.error
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termweave.operators import records as R
from termweave.plans import catalog, load
from termweave.sources import service
from termweave.sources.tables import Tables

from . import feed_model as M
from .conftest import data_dir

START = dt.datetime(2026, 7, 1)


def _page(number, total=3, terms=1):
    return json.dumps({"_embedded": {"terms": [{"obo_id": f"T:{number}"}] * terms}, "page": {"number": number, "totalPages": total}})


def _read(*answers):
    """What is asked of a listing whose answers are made up: (page, attempt, status, body)."""
    session = service._Replay((((p, a), s, b) for p, a, s, b in answers), START)
    return [(x.page, x.attempt, x.status, x.backoff_s, x.final) for x in service.read_listing(session)]


def test_listing_stops_after_the_last_page():
    assert _read((0, 1, 200, _page(0, 2)), (1, 1, 200, _page(1, 2)), (2, 1, 200, _page(2))) == [
        (0, 1, 200, 0, True), (1, 1, 200, 0, True)]


def test_failures_are_repeated_with_growing_pauses():
    assert _read((0, 1, 500, None), (0, 2, 429, None), (0, 3, 200, _page(0, 1))) == [
        (0, 1, 500, 1, False), (0, 2, 429, 4, False), (0, 3, 200, 0, True)]


def test_unusable_bodies_and_missing_answers_are_failures():
    assert _read((0, 1, 200, '{"page": '), (0, 2, 200, '{"a": 1, "a": 2}')) == [
        (0, 1, 200, 1, False), (0, 2, 200, 2, False), (0, 3, 0, 4, True)]


@pytest.mark.parametrize("status", [400, 403, 404])
def test_refused_pages_are_not_repeated(status):
    assert _read((0, 1, status, None), (0, 2, 200, _page(0))) == [(0, 1, status, 0, True)]


def test_listing_stops_at_a_page_without_terms():
    assert _read((0, 1, 200, _page(0)), (1, 1, 200, _page(1, terms=0)), (2, 1, 200, _page(2))) == [
        (0, 1, 200, 0, True), (1, 1, 200, 0, True)]


def test_links_are_asked_for_until_they_settle():
    def asked(*replies):
        session = service._Replay((((i,), s, None) for i, s in enumerate(replies, 1)), START)
        return [status for _, status, _, _ in service.read_link(session)]
    assert asked(500, 404, 200) == [500, 404]
    assert asked(403, 200) == [403, 200]
    assert asked(429, 0, 503, 200) == [429, 0, 503]


class _Answer(io.BytesIO):
    status = 200


def _open(url, timeout):
    """A made-up service: page 1 of ontology "b" is refused, every link has one parent."""
    if "/ontologies/b/terms?page=1" in url:
        raise urllib.error.HTTPError(url, 403, "no", None, None)
    return _Answer((_page(int(url[-1])) if "page=" in url else '{"_embedded": {"terms": [{"iri": "p"}]}}').encode())


def test_live_service_as_a_table(spark):
    class Listings(service.TermListings):
        def transport(self):
            return service.Http(self.options["url"], open=_open, sleep=lambda seconds: None)

    spark.dataSource.register(Listings)
    got = spark.read.format("term_listings").options(url="https://host/api/", ontologies="a, b", first_crawl_id="7").load()
    assert [(r.crawl_id, r.ontology, r.page, r.status) for r in got.orderBy("crawl_id", "page").collect()] == [
        (7, "a", 0, 200), (7, "a", 1, 200), (7, "a", 2, 200), (8, "b", 0, 200), (8, "b", 1, 403)]


def test_live_transport_in_tasks(spark):
    http = service.Http("https://host/api", connections=3, open=_open, sleep=lambda seconds: None)
    listings = spark.createDataFrame([(1, "a"), (2, "b")], "crawl_id long, ontology string")
    assert service.fetch_listings(listings, http).count() == 5
    links = spark.createDataFrame([(f"https://host/{i % 40}",) for i in range(80)] + [(None,)], "url string")
    looked_up = service.look_up_links(links, http)
    assert looked_up.count() == 40 and R.parent_iris(looked_up).select("parent_iri").distinct().collect() == [("p",)]


def _replies(rows, *key):
    found = {}
    for r in rows:
        found[tuple(r[k] for k in key)] = (r["status"], r["body"])
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recorded_listings_follow_the_rules(spark, name):
    rows = Tables(spark, data_dir(name)).listing_replies.collect()
    replies, want = _replies(rows, "crawl_id", "page", "attempt"), set()
    for crawl in {r["crawl_id"] for r in rows}:
        ontology = min(r["ontology"] for r in rows if r["crawl_id"] == crawl and r["ontology"] is not None)
        page, more = 0, True
        while more:
            for attempt in (1, 2, 3):
                status, body = replies.get((crawl, page, attempt), (0, None))
                doc = M.parse_object(body) if 200 <= status <= 399 else None
                refused = 400 <= status <= 499 and status != 429
                pause = 0 if doc is not None or refused else {1: 1, 2: 2, 3: 4}[attempt] * (2 if status == 429 else 1)
                want.add((crawl, ontology, page, attempt, status, pause, body))
                if doc is not None or refused:
                    break
            terms = M._dig(doc, "_embedded", "terms") if doc else None
            number, total = (M._dig(doc, "page", k) if doc else None for k in ("number", "totalPages"))
            more = isinstance(terms, list) and len(terms) > 0 and not (number is not None and total and number >= total - 1)
            page += 1
    got = catalog.fetch_pages_source(spark, data_dir(name)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def _parents(replies, url):
    """The last answer of up to three requests, and the parents it names."""
    for attempt in (1, 2, 3):
        status, body = replies.get((url, attempt), (0, None))
        if status in (200, 404):
            break
    return attempt, status, {M.canonical(t["iri"]) for t in (M._dig(M.parse_object(body) or {}, "_embedded", "terms") or [])
                             if status == 200 and isinstance(t, dict) and t.get("iri")}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_lookups_and_late_edges(spark, name, tmp_path):
    t = Tables(spark, data_dir(name))
    replies = _replies(t.lookup_replies.collect(), "url", "attempt")
    links = catalog.parent_link_urls(spark, data_dir(name)).collect()
    want = {(r["url"], a) for r in links for a in range(1, _parents(replies, r["url"])[0] + 1)}
    answers = catalog.lookup_parent_links(spark, data_dir(name)).collect()
    assert len(answers) == len(want) and {(a.url, a.attempt) for a in answers} == want
    assert all((a.status, a.body) == replies.get((a.url, a.attempt), (0, None)) for a in answers)

    latest = {}
    for r in t.parent_responses.collect():
        if r["url"] not in latest or r["fetched_at"] > latest[r["url"]]["fetched_at"]:
            latest[r["url"]] = r
    told = {u for u, r in latest.items() if r["status"] == 404 or r["status"] == 200 and M.parse_object(r["body"]) is not None}
    got = catalog.repeat_failed_lookups(spark, data_dir(name), out_root=str(tmp_path)).collect()
    terms = defaultdict(set)
    store = load.Store.read(spark, load.latest_version(spark, str(tmp_path)))
    for r in store.terms.collect():
        terms[r["iri"]].add(r["term_id"])
    edges = {(c, p) for r in links if r["url"] not in told for parent in _parents(replies, r["url"])[2]
             for c in terms[r["iri"]] for p in terms[parent]}
    had = {(r.child_term_id, r.parent_term_id) for r in catalog.resolved_edges(spark, data_dir(name)).collect()}
    ids = {r["id"]: r["term_id"] for r in t.stored_terms.collect()}
    had |= {(ids.get(r["child_id"]), ids.get(r["parent_id"])) for r in t.stored_relationships.collect()}
    assert len(got) == len(edges) and {tuple(r) for r in got} == {(*e, e not in had) for e in edges}
    # The store published last holds them, and what failed again is listed.
    ids = {r["id"]: r["term_id"] for r in store.terms.collect()}
    published = {(ids.get(r["child_id"]), ids.get(r["parent_id"])) for r in store.relationships.collect()}
    assert edges <= published
    again = {r["url"] for r in links if r["url"] not in told and _parents(replies, r["url"])[1] not in (200, 404)}
    assert again <= {r["url"] for r in spark.read.parquet(os.path.join(str(tmp_path), "failed_links")).collect()}


def test_repeated_lookups_read_the_feed_once(spark, tmp_path, monkeypatch):
    parsed, parse = [], load.feed.term_records
    monkeypatch.setattr(load.feed, "term_records", lambda pages: parsed.append(pages) or parse(pages))
    catalog.repeat_failed_lookups(spark, data_dir("sf0.001"), out_root=str(tmp_path))
    assert len(parsed) == 1


def test_load_from_service_looks_up_changed_terms_only(spark, tmp_path):
    name = data_dir("sf0.001")
    t = Tables(spark, name)
    got = catalog.load_from_service(spark, name, out_root=str(tmp_path))
    pairs = [(r.child_term_id, r.parent_term_id) for r in got.collect()]
    assert len(pairs) == len(set(pairs)) and got.where("added").count() > 0
    answers = spark.read.parquet(*[str(p) for p in (tmp_path / "answers" / "pages").iterdir()])
    pages = [dict(r.asDict(), status=200 if r["body"] else r["status"]) for r in answers.where("final").collect()]
    valid, _ = M.validate(M.term_records(pages)[0])
    stored = {r["term_id"]: r["content_hash"] for r in t.stored_terms.collect()}
    active = [v for v in valid if stored.get(v["term_id"]) != M.fingerprint(v)]
    urls = {url for _, url in M.derived(active)[3].values()}
    looked_up = spark.read.parquet(*[str(p) for p in (tmp_path / "answers" / "links").iterdir()])
    assert {r["url"] for r in looked_up.select("url").collect()} == urls
    assert {r["execution_mode"] for r in spark.read.parquet(str(tmp_path / "ledger")).collect()} == {"incremental"}


def test_verification_finds_orphans_unchanged(spark):
    got = {r.check_name: (r.n_before, r.n_after) for r in catalog.verify_published_store(spark, data_dir("sf0.01")).collect()}
    assert len(got) == 6 and all(after >= before for before, after in got.values())
    for check in ("orphaned_synonyms", "orphaned_relationships"):
        assert got[check][0] == got[check][1] > 0
    assert spark.sql("SELECT count(*) FROM published_terms").first()[0] == got["total_terms"][1]
    assert spark.table("run_events").where(F.col("status") == "success").count() == 1
