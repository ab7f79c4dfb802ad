"""Approximate reports against their exact counterparts."""

import pytest
from pyspark.sql import functions as F
from termweave.operators import store as S
from termweave.sources.tables import Tables

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_synonyms_within_five_percent(spark, folder):
    t = Tables(spark, data_dir(folder))
    got = {r["prefix"]: (r["distinct_synonyms"], r["n_rows"])
           for r in S.approx_distinct_synonyms(t.stored_terms, t.stored_synonyms).collect()}
    terms = t.stored_terms.select(F.col("id").alias("term_pk"),
                                  F.split_part("term_id", F.lit(":"), F.lit(1)).alias("prefix"))
    exact = {r["prefix"]: (r["d"], r["n"]) for r in t.stored_synonyms.join(terms, "term_pk")
             .groupBy("prefix").agg(F.count_distinct("synonym").alias("d"), F.count(F.lit(1)).alias("n"))
             .collect()}
    assert set(got) == set(exact)
    for k, (d, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - d) <= 0.05 * d
