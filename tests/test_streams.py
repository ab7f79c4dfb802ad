"""Streaming reports against the same computation over the whole table."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from termweave.operators.ledger import run_state
from termweave.sources.tables import Tables
from termweave.streaming import state
from termweave.streaming.health import fetch_health_stream
from termweave.streaming.runs import run_status_stream

from .conftest import data_dir


def _land_in_pieces(name, folder, order, pieces=3, reverse=False):
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")).sort_by(order)
    os.makedirs(folder)
    n = table.num_rows
    cuts = [i * n // pieces for i in range(pieces + 1)]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(pieces)]
    if reverse:
        parts.reverse()
    for i, p in enumerate(parts):
        pq.write_table(p, os.path.join(folder, f"part-{i}.parquet"))


def test_run_status_in_any_order(spark, tmp_path):
    src = os.path.join(str(tmp_path), "events")
    # Later events land first, so the stream must not rely on arrival order.
    _land_in_pieces("run_history", src, "event_ts", reverse=True)
    got = {tuple(r) for r in run_status_stream(spark, src, os.path.join(str(tmp_path), "out"), 1).collect()}
    want = {tuple(r) for r in run_state(Tables(spark, data_dir("odd")).run_history).collect()}
    assert got == want


def test_fetch_health_equals_batch(spark, tmp_path):
    src = os.path.join(str(tmp_path), "pages")
    # The newest pages land first.
    _land_in_pieces("term_pages", src, "fetched_at", reverse=True)
    root = os.path.join(str(tmp_path), "out")
    got = {tuple(r) for r in fetch_health_stream(spark, src, root, 1).collect()}
    # A second start from the same checkpoint finds nothing new and counts nothing twice.
    again = {tuple(r) for r in fetch_health_stream(spark, src, root, 1).collect()}
    pages = Tables(spark, data_dir("odd")).term_pages.dropDuplicates(["crawl_id", "page", "fetched_at"])
    hour = F.date_trunc("hour", F.col("fetched_at"))
    want = {tuple(r) for r in pages.groupBy("ontology", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_distinct(F.when(F.col("status") == 200, F.struct("crawl_id", "page"))).alias("pages_ok"),
    ).collect()}
    assert got == want
    assert again == want


def test_small_files_share_a_batch(spark, tmp_path):
    src, root = os.path.join(str(tmp_path), "events"), os.path.join(str(tmp_path), "out")
    _land_in_pieces("run_history", src, "event_ts", pieces=5)
    assert run_status_stream(spark, src, root).count() > 0
    assert len(state.versions(spark, os.path.join(root, "runs"))) == 1
