"""Mentions of names and relatedness of terms against plain Python."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from termweave.operators import names as N
from termweave.plans import catalog
from termweave.sources.tables import Tables

from .conftest import data_dir


def _words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text or "")
    return [w.lower() for w in kept.split(" ") if w]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_description_mentions(spark, name):
    t = Tables(spark, data_dir(name))
    terms = t.stored_terms.collect()
    bears = defaultdict(set)
    for r in terms:
        bears[" ".join(_words(r["label"]))].add(r["id"])
    ids = {r["id"] for r in terms}
    for r in t.stored_synonyms.collect():
        if r["term_pk"] in ids:
            bears[" ".join(_words(r["synonym"]))].add(r["term_pk"])
    bears.pop("", None)
    lengths = {n.count(" ") + 1 for n in bears}
    want = set()
    for r in terms:
        said = _words(r["description"])
        found = Counter(" ".join(said[i:i + n]) for n in lengths for i in range(len(said) - n + 1))
        want |= {(r["id"], r["term_id"], n, k, len(bears[n])) for n, k in found.items() if n in bears and r["id"] not in bears[n]}
    got = catalog.description_mentions(spark, data_dir(name)).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_mesh_pair_similarity(spark, name):
    t = Tables(spark, data_dir(name))
    ids = {r["id"] for r in t.stored_terms.collect()}
    parents, mesh = defaultdict(set), defaultdict(set)
    for r in t.stored_relationships.collect():
        if {r["child_id"], r["parent_id"]} <= ids:
            parents[r["child_id"]].add(r["parent_id"])
    for r in t.stored_xrefs.collect():
        if r["term_pk"] in ids and r["mesh_id"] is not None:
            mesh[r["mesh_id"]].add(r["term_pk"])
    above, size = {}, Counter()
    for i in ids:
        above[i], todo = {i}, [i]
        while todo:
            for p in parents[todo.pop()] - above[i]:
                above[i].add(p)
                todo.append(p)
        size.update(above[i])
    ic = {i: -math.log(size[i] / len(ids)) for i in ids}
    shared = Counter(pair for terms in mesh.values() for pair in combinations(sorted(terms), 2))
    got = {(r.id_a, r.id_b): r for r in catalog.mesh_pair_similarity(spark, data_dir(name)).collect()}
    assert got.keys() == shared.keys()
    for (a, b), n in shared.items():
        common = min(above[a] & above[b], key=lambda i: (size[i], i), default=None)
        both = ic[a] + ic[b]
        want = 0.0 if common is None else 1.0 if both == 0 else 2 * ic[common] / both
        row = got[a, b]
        assert (row.shared, row.common_id) == (n, common) and abs(row.similarity - want) < 1e-9


def test_windows_without_a_name_are_dropped_early(spark):
    names = spark.range(500).selectExpr("id", "concat('name ', id) AS name")
    windows = names.union(spark.range(5000).selectExpr("id", "concat('other ', id) AS name"))
    left = [r["name"] for r in N._maybe_named(windows, names).collect()]
    assert sum(n.startswith("name") for n in left) == 500
    assert len(left) < 520
