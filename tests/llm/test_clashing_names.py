"""Extra columns may bear the names that the operators use inside, and the stages run one after another on such a table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termweave.llm import benchmark_leaks, mixing, near_copies, quality, sharding

CLASHING = ["_id", "_tag", "_f", "_hash", "_range", "_bytes", "_row", "_key0", "_taken", "_spans", "target", "blocks", "turn", "slots",
            "source_no", "size", "text_hash", "row", "row_before", "kept", "n_words", "base_failed", "a.b", "root", "text_crc"]
PROSE = "it is the story of a man and his dog, who lived by the sea and went out with the boats each day number{} in all weathers"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: different stories, one exact copy, a null, an empty and a short text."""
    def story(i):
        return " ".join(f"{w}{'abcdefghij'[(i + k) % 10]}" if k % 3 else w for k, w in enumerate(PROSE.format(i).split())) + " the end of it"
    rows = [(i, story(i), "ab"[i % 2]) for i in range(10)] + [(10, story(3), None), (11, None, "a"), (12, "", "b"), (13, "short", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.select("*", *(F.concat(F.lit(f"{c}="), "doc_id").alias(c) for c in CLASHING))


def _intact(before, after, changed=()):
    """All columns are there in order, and those that clash hold what they held."""
    assert after.columns[:len(before.columns)] == before.columns
    rows = after.collect()
    for row in rows:
        for name in set(CLASHING) - set(changed):
            assert row[name] == f"{name}={row['doc_id']}"
    return rows


def test_filters_keep_columns(spark, docs):
    assert {r["doc_id"] for r in _intact(docs, quality.keep_good(docs))} == set(range(11))
    assert {r["doc_id"] for r in _intact(docs, near_copies.drop_near_copies(docs))} == {*range(10), 11, 12, 13}
    item = spark.createDataFrame([(0, docs.where("doc_id = 5").first()["text"])], "item_id long, text string")
    assert 5 not in {r["doc_id"] for r in _intact(docs, benchmark_leaks.drop_leaks(docs, item))}


def test_added_columns_replace_those_of_the_same_name(docs):
    judged = _intact(docs, quality.judge_quality(docs), ["kept", "n_words", "base_failed"])
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(11)) and len(judged) == 14
    dealt = _intact(docs, sharding.assign_shards(docs.withColumn("size", F.lit(1)), 4), ["size"])
    counts = Counter(r["shard"] for r in dealt)
    assert sorted(counts) == [0, 1, 2, 3] and counts.total() == 14 and max(counts.values()) - min(counts.values()) <= 1


def test_mix_keeps_columns(docs):
    assert _intact(docs, mixing.mix_documents(docs))


def test_pipeline_runs_all_stages(spark, docs, scratch):
    docs.drop("a.b").write.parquet(f"{scratch}/documents.parquet")
    leaked = docs.where("doc_id = 5").first()["text"]
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    found = {r["doc_id"] for r in rows}
    assert found and found <= set(range(10)) - {5}
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
