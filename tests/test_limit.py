"""Test loads take the first records and read no page behind them."""

import pytest

from termweave.operators import feed, limit
from termweave.plans import load
from termweave.sources.tables import Tables

from . import feed_model as M
from .conftest import data_dir


@pytest.mark.parametrize("name, wanted", [("sf0.001", 1), ("sf0.001", 45), ("sf0.01", 100), ("odd", 700)])
def test_no_page_behind_the_boundary_is_read(spark, monkeypatch, name, wanted):
    pages = Tables(spark, data_dir(name)).term_pages
    records, _ = M.term_records([r.asDict() for r in pages.collect()])
    first = sorted(map(M.key, records))[:wanted]
    read, parse = set(), feed.used_pages

    def used_pages(some):
        read.update(map(tuple, some.select("crawl_id", "page").distinct().collect()))
        return parse(some)

    monkeypatch.setattr(feed, "used_pages", used_pages)
    boundary = limit.find_boundary(pages, wanted)
    assert boundary[:2] == first[-1][:2]
    found = limit.records_upto(feed.term_records(limit.pages_upto(pages, boundary)), boundary)
    assert sorted(map(tuple, found.select("crawl_id", "page", "pos").collect())) == first
    assert max(read) == boundary[:2]


def test_feed_shorter_than_the_limit(spark):
    pages = Tables(spark, data_dir("sf0.001")).term_pages
    assert limit.find_boundary(pages, 10**9) is None
    assert limit.find_boundary(pages.where("false"), 5) is None
    store = load.Store(*(getattr(Tables(spark, data_dir("sf0.001")), f"stored_{p}") for p in load.STORE_PARTS))
    plan = load.plan_load(pages, Tables(spark, data_dir("sf0.001")).parent_responses, store, "test", limit=10**9)
    assert plan.records.count() == feed.term_records(pages).count()
