"""Texts stay where they are unless their neighbours may matter."""

from termweave.llm import near_copies, packed, repeats
from termweave.llm.key_filter import KEY, split_by_keys
from termweave.llm.packed import with_key
from tests.test_plans import plan_text


def test_documents_that_no_key_names_stay_where_they_are(spark):
    docs = with_key(spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string"))
    some, rest = split_by_keys(docs, docs.where("doc_id < 20").select(KEY))
    named, others = ([r.doc_id for r in part.collect()] for part in (some, rest))
    assert set(range(20)) <= set(named) and len(others) > 400 and sorted(named + others) == list(range(500))
    assert "hashpartitioning" not in plan_text(rest)


def test_texts_without_near_copies_are_not_shuffled(spark):
    # Made-up texts: 0 and 1 are copies.
    docs = spark.createDataFrame([(i, f"made up text number {max(i, 1)} for this test") for i in range(50)], "doc_id long, text string")
    kept = near_copies.drop_near_copies(docs)
    lines = plan_text(kept).splitlines()
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    last = next(i for i, line in enumerate(lines) if i > union and line.startswith("+- ", lines[union].index("Union")))
    assert not any("hashpartitioning" in line for line in lines[last:])
    assert {r.doc_id for r in kept.collect()} == set(range(50)) - {1}


def test_texts_without_repeats_are_not_shuffled(spark):
    # Made-up texts that share no passage.
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(20)], "doc_id long, text string")
    kept = repeats.remove_repeats(docs)
    lines = plan_text(kept).splitlines()
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    last = next(i for i, line in enumerate(lines) if i > union and line.startswith("+- ", lines[union].index("Union")))
    assert not any("hashpartitioning" in line for line in lines[last:])
    assert [r.n_removed for r in kept.collect()] == [0] * 20


def test_buckets_follow_the_amount_of_text(spark, monkeypatch):
    docs = spark.createDataFrame([("word " * 20,)] * 10 + [(None,)], "text string")
    assert packed.count_buckets(docs) == 4
    monkeypatch.setattr(packed, "BUCKET_BYTES", 100)
    assert packed.count_buckets(docs) == 10
