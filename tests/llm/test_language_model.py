"""The hidden Markov language model: exact counts, and scores that do not depend on how the rows are spread."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.llm import hidden_markov
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: more words than have symbols of their own, repeated rows, nulls."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(w)}" if w < 400 else f"Rare{int(w)}," for w in (9000 * rng.random(rng.integers(1, 300)) ** 2)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (7, texts[8]), (301, None), (302, ""), (303, " \t"), (None, "w1 w2")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def _scores(docs):
    held = F.col("doc_id") % 7 == 2
    rows = hidden_markov.score_documents(docs, held).collect()
    return sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in rows)


def test_scores_do_not_depend_on_partitions_and_base_counts_are_exact(docs):
    few, many = _scores(docs.coalesce(1)), _scores(docs.repartition(12))
    assert len(few) == docs.count()
    assert [r[:3] for r in few] == [r[:3] for r in many]
    assert np.array([r[3:] for r in few]) == pytest.approx(np.array([r[3:] for r in many]), rel=1e-6)

    tokens = [(r.doc_id, [*(r.text or "").lower().split(), None]) for r in docs.collect()]
    seen = Counter(t for i, ts in tokens if i is None or i % 7 != 2 for t in ts)
    assert len(seen) > hidden_markov.FREQUENT + 1000
    room = math.log10(seen.total() + len(seen) + 1)
    want = sorted((-1 if i is None else i, len(ts), sum(t in seen for t in ts), sum(math.log10(seen[t] + 1) - room for t in ts))
                  for i, ts in tokens)
    assert [r[:3] for r in few] == [w[:3] for w in want]
    assert [r[3] for r in few] == pytest.approx([w[3] for w in want])


def test_long_texts_in_stretches_give_the_same_counts(monkeypatch):
    rng = np.random.default_rng(1)
    normal = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = (normal(rng.random(3), 0), normal(rng.random((3, 3)), 1), normal(rng.random((hidden_markov.SYMBOLS, 3)), 0))
    grid = rng.integers(0, hidden_markov.SYMBOLS, (50, 1))
    whole = [*hidden_markov.expected_counts(*model, grid), hidden_markov.log_probabilities(*model, grid)]
    monkeypatch.setattr(hidden_markov, "LATTICE", 7)
    parts = [*hidden_markov.expected_counts(*model, grid), hidden_markov.log_probabilities(*model, grid)]
    for a, b in zip(whole, parts):
        assert a == pytest.approx(b)
    assert whole[1].sum() == pytest.approx(49) and whole[2].sum() == pytest.approx(50)


def test_language_model_scores_texts_before_it_joins_them(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(10)], "doc_id long, text string")
    scores = hidden_markov.score_documents(docs, F.col("doc_id") == 2)
    assert "MapInArrow" not in plan_text(scores).split("Join")[0]
    assert scores.count() == 10
