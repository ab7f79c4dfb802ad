"""Integrity rules of the store and ledger, and deletes that cascade.

Parquet has no constraints, so the rules a database would enforce are computed
as one count per rule: null checks and lengths are filters, uniqueness is rows
minus distinct keys, foreign keys are anti-joins.  A load evaluates the same
rules on the rows it adds or changes and publishes nothing when any breaks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.ledger import RUN_MODES, RUN_STATUSES

MAX_KEY_LENGTH = 50


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n")


def _dupes(df: DataFrame, cols: list, table: str, rule: str) -> DataFrame:
    """Rows minus distinct non-null key values."""
    keyed = df.select(*cols)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    rows = keyed.agg(F.count(F.lit(1)).alias("rows"))
    distinct = keyed.where(not_null).distinct().agg(F.count(F.lit(1)).alias("keys"))
    return rows.crossJoin(distinct).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                           (F.col("rows") - F.col("keys")).alias("n"))


def _any_null(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _orphans(df: DataFrame, col: str, terms: DataFrame) -> DataFrame:
    ids = terms.select(F.col("id").alias(col)).distinct()
    return df.join(ids, col, "left_anti")


def constraint_violations(terms, synonyms, relationships, xrefs, runs) -> DataFrame:
    """(table_name, rule, n) for every rule; n may be 0."""
    parts = [
        _count(terms.where(_any_null(["id", "term_id", "iri", "label", "created_at", "updated_at"])),
               "stored_terms", "not_null"),
        _dupes(terms, ["id"], "stored_terms", "unique_id"),
        _dupes(terms, ["term_id"], "stored_terms", "unique_term_id"),
        _dupes(terms, ["iri"], "stored_terms", "unique_iri"),
        _count(terms.where(F.length("term_id") > MAX_KEY_LENGTH), "stored_terms", "term_id_length"),
        _count(synonyms.where(_any_null(["id", "term_pk", "synonym"])), "stored_synonyms", "not_null"),
        _dupes(synonyms, ["term_pk", "synonym"], "stored_synonyms", "unique_pair"),
        _count(_orphans(synonyms.where(F.col("term_pk").isNotNull()), "term_pk", terms),
               "stored_synonyms", "fk_term"),
        _count(relationships.where(_any_null(["id", "child_id", "parent_id"])),
               "stored_relationships", "not_null"),
        _dupes(relationships, ["child_id", "parent_id"], "stored_relationships", "unique_pair"),
        _count(_orphans(relationships.where(F.col("child_id").isNotNull()), "child_id", terms),
               "stored_relationships", "fk_child"),
        _count(_orphans(relationships.where(F.col("parent_id").isNotNull()), "parent_id", terms),
               "stored_relationships", "fk_parent"),
        _count(xrefs.where(_any_null(["id", "term_pk", "mesh_id"])), "stored_xrefs", "not_null"),
        _dupes(xrefs, ["term_pk", "mesh_id"], "stored_xrefs", "unique_pair"),
        _count(_orphans(xrefs.where(F.col("term_pk").isNotNull()), "term_pk", terms),
               "stored_xrefs", "fk_term"),
        _count(xrefs.where(F.length("mesh_id") > MAX_KEY_LENGTH), "stored_xrefs", "mesh_id_length"),
        _count(runs.where(~F.coalesce(F.col("status").isin(*RUN_STATUSES), F.lit(False))),
               "run_history", "bad_status"),
        _count(runs.where(~F.coalesce(F.col("execution_mode").isin(*RUN_MODES), F.lit(False))),
               "run_history", "bad_mode"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def touched_violations(merged_terms: DataFrame, touched_ids: DataFrame, new_synonyms: DataFrame,
                       new_edges: DataFrame, new_xrefs: DataFrame) -> DataFrame:
    """The same rules, counted only on rows a load adds or changes.

    touched_ids: (term_id) of the terms the load writes.  A touched term breaks
    a uniqueness rule when its key is held by another row of the merged table.
    New child rows reference merged ids by construction, so only their null and
    length rules can break.
    """
    touched = merged_terms.join(touched_ids.distinct(), "term_id", "left_semi")
    tid_count = merged_terms.groupBy("term_id").agg(F.count(F.lit(1)).alias("k"))
    iri_count = merged_terms.groupBy("iri").agg(F.count_distinct("term_id").alias("k"))
    id_count = merged_terms.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    parts = [
        _count(touched.where(_any_null(["id", "term_id", "iri", "label", "created_at", "updated_at"])),
               "stored_terms", "not_null"),
        _count(touched.join(id_count.where(F.col("k") > 1), "id", "left_semi"), "stored_terms", "unique_id"),
        _count(touched.join(tid_count.where(F.col("k") > 1), "term_id", "left_semi"),
               "stored_terms", "unique_term_id"),
        _count(touched.join(iri_count.where(F.col("k") > 1), "iri", "left_semi"), "stored_terms", "unique_iri"),
        _count(touched.where(F.length("term_id") > MAX_KEY_LENGTH), "stored_terms", "term_id_length"),
        _count(new_synonyms.where(_any_null(["id", "term_pk", "synonym"])), "stored_synonyms", "not_null"),
        _count(new_edges.where(_any_null(["id", "child_id", "parent_id"])), "stored_relationships", "not_null"),
        _count(new_xrefs.where(_any_null(["id", "term_pk", "mesh_id"])), "stored_xrefs", "not_null"),
        _count(new_xrefs.where(F.length("mesh_id") > MAX_KEY_LENGTH), "stored_xrefs", "mesh_id_length"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iri_conflicts(merged_terms: DataFrame) -> DataFrame:
    """IRIs held by two or more distinct term ids."""
    pairs = merged_terms.select("iri", "term_id").distinct()
    multi = pairs.groupBy("iri").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (pairs.join(multi, "iri").groupBy("iri", "n")
            .agg(F.array_sort(F.collect_list("term_id")).alias("term_ids"))
            .select("iri", "term_ids", F.col("n").cast("bigint").alias("n")))


def cascade_delete(requests: DataFrame, terms, synonyms, relationships, xrefs):
    """The four tables without the requested terms and every row referring to them.

    Requests match term_id exactly; repeats count once and unknown ids delete
    nothing.  Rows that were already orphans stay.  Returns (kept tables dict,
    deleted ids frame).
    """
    deleted = (terms.join(requests.select("term_id").distinct(), "term_id", "left_semi")
               .select("id").distinct())
    kept = {
        "stored_terms": terms.join(deleted, "id", "left_anti"),
        "stored_synonyms": synonyms.join(deleted.withColumnRenamed("id", "term_pk"), "term_pk", "left_anti"),
        "stored_relationships": (relationships
                                 .join(deleted.withColumnRenamed("id", "child_id"), "child_id", "left_anti")
                                 .join(deleted.withColumnRenamed("id", "parent_id"), "parent_id", "left_anti")),
        "stored_xrefs": xrefs.join(deleted.withColumnRenamed("id", "term_pk"), "term_pk", "left_anti"),
    }
    return kept, deleted


# Reference SQL of the integrity report (DuckDB dialect, tables as views).
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'stored_terms' AS table_name, 'not_null' AS rule, count(*) AS n FROM stored_terms
  WHERE id IS NULL OR term_id IS NULL OR iri IS NULL OR label IS NULL OR created_at IS NULL OR updated_at IS NULL
UNION ALL SELECT 'stored_terms', 'unique_id', count(*) - count(DISTINCT id) FROM stored_terms
UNION ALL SELECT 'stored_terms', 'unique_term_id', count(*) - count(DISTINCT term_id) FROM stored_terms
UNION ALL SELECT 'stored_terms', 'unique_iri', count(*) - count(DISTINCT iri) FROM stored_terms
UNION ALL SELECT 'stored_terms', 'term_id_length', count(*) FROM stored_terms WHERE length(term_id) > 50
UNION ALL SELECT 'stored_synonyms', 'not_null', count(*) FROM stored_synonyms
  WHERE id IS NULL OR term_pk IS NULL OR synonym IS NULL
UNION ALL SELECT 'stored_synonyms', 'unique_pair', count(*) - (SELECT count(*) FROM (
  SELECT DISTINCT term_pk, synonym FROM stored_synonyms WHERE term_pk IS NOT NULL AND synonym IS NOT NULL))
  FROM stored_synonyms
UNION ALL SELECT 'stored_synonyms', 'fk_term', count(*) FROM stored_synonyms s
  WHERE term_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = s.term_pk)
UNION ALL SELECT 'stored_relationships', 'not_null', count(*) FROM stored_relationships
  WHERE id IS NULL OR child_id IS NULL OR parent_id IS NULL
UNION ALL SELECT 'stored_relationships', 'unique_pair', count(*) - (SELECT count(*) FROM (
  SELECT DISTINCT child_id, parent_id FROM stored_relationships
  WHERE child_id IS NOT NULL AND parent_id IS NOT NULL)) FROM stored_relationships
UNION ALL SELECT 'stored_relationships', 'fk_child', count(*) FROM stored_relationships r
  WHERE child_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = r.child_id)
UNION ALL SELECT 'stored_relationships', 'fk_parent', count(*) FROM stored_relationships r
  WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = r.parent_id)
UNION ALL SELECT 'stored_xrefs', 'not_null', count(*) FROM stored_xrefs
  WHERE id IS NULL OR term_pk IS NULL OR mesh_id IS NULL
UNION ALL SELECT 'stored_xrefs', 'unique_pair', count(*) - (SELECT count(*) FROM (
  SELECT DISTINCT term_pk, mesh_id FROM stored_xrefs WHERE term_pk IS NOT NULL AND mesh_id IS NOT NULL))
  FROM stored_xrefs
UNION ALL SELECT 'stored_xrefs', 'fk_term', count(*) FROM stored_xrefs x
  WHERE term_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = x.term_pk)
UNION ALL SELECT 'stored_xrefs', 'mesh_id_length', count(*) FROM stored_xrefs WHERE length(mesh_id) > 50
UNION ALL SELECT 'run_history', 'bad_status', count(*) FROM run_history
  WHERE status IS NULL OR status NOT IN ('running', 'success', 'failed')
UNION ALL SELECT 'run_history', 'bad_mode', count(*) FROM run_history
  WHERE execution_mode IS NULL OR execution_mode NOT IN ('full', 'incremental', 'test')
"""
