"""Near copies in a crowd: many variants of one text, most of them just too different to link."""

import random

import pytest
from pyspark.sql import functions as F

from termweave.llm import near_copies


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _components(texts):
    """The smallest number reachable by links, from comparing all pairs."""
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 5 * len(a & sets[j]) >= 4 * len(a | sets[j]):
                high, low = sorted((top(i), top(j)), reverse=True)
                root[high] = low
    return [top(i) for i in range(len(texts))]


@pytest.mark.parametrize("seed, size, edits", [(1, 150, (2, 4)), (2, 80, (1, 3)), (3, 150, (3, 5))])
def test_variants_around_the_threshold(spark, seed, size, edits):
    rng = random.Random(seed)
    base = [f"word{i}" for i in range(size)]
    texts = [" ".join(base)]
    for i in range(260):
        words = list(base)
        # Places repeat between variants, so that some are linked with each other but not with the original.
        for place in rng.sample(range(0, size, 9), rng.randint(*edits)):
            words[place] = f"new{i}x{place}" if rng.random() < 0.7 else f"other{place}"
        texts.append(" ".join(words[:size - rng.choice([0, 0, 0, 6])]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_copies.link_near_copies(docs).collect()}
    want = _components(texts)
    assert len(set(want)) > 3 and got == dict(enumerate(want))


def test_a_crowd_is_compared_without_a_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 64)
    rng = random.Random(4)
    base, sets = set(range(100)), [set(range(100))]
    for i in range(240):
        # Half of the sets lack the same shingles, so they are linked with each other and not with the original.
        gone = set(range(15)) if i % 2 else set(rng.sample(range(100), 15))
        sets.append(base - gone | {1000 + 20 * i + k for k in range(6)})
    rows = [(i, sorted(s)) for i, s in enumerate(sets)]
    classes = spark.createDataFrame(rows, "class long, shingles array<long>").checkpoint()
    still = classes.select(F.lit(7).alias("key"), "class", F.col("class").alias("root"),
                           F.when(F.col("class") == 0, 0.0).otherwise(0.1).alias("own"))
    links = near_copies._by_differences(still, classes).collect()
    assert len(links) <= len(sets) * 4
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 5 * len(a & b) >= 4 * len(a | b)}

    def groups(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            high, low = max(root[a], root[b]), min(root[a], root[b])
            root = [low if r == high else r for r in root]
        return root
    assert len(want) > 5000 and groups(links) == groups(want)
