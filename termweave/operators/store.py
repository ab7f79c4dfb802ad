"""Reports over the term store: counts, profiles, listings, reverse indexes.

Child tables are aggregated per term *before* they are joined to the terms, so a
term with many synonyms and many parents never multiplies rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import sorted_distinct

STORE_TABLES = ("stored_relationships", "stored_synonyms", "stored_terms", "stored_xrefs")


def table_counts(terms: DataFrame, synonyms: DataFrame, relationships: DataFrame,
                 xrefs: DataFrame) -> DataFrame:
    """(table_name, row_count) per store table, all rows counted, in name order."""
    parts = {"stored_terms": terms, "stored_synonyms": synonyms,
             "stored_relationships": relationships, "stored_xrefs": xrefs}
    out = None
    for name in STORE_TABLES:
        c = parts[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out.orderBy("table_name")


def table_summary(terms, synonyms, relationships, xrefs) -> DataFrame:
    """Row counts of the four store tables in one row."""
    def n(df, name):
        return df.agg(F.count(F.lit(1)).alias(name))
    return (n(terms, "total_terms").crossJoin(n(synonyms, "total_synonyms"))
            .crossJoin(n(relationships, "total_relationships")).crossJoin(n(xrefs, "total_mesh_refs")))


def _collect_sorted(col):
    """Distinct values sorted by code point; NULL (not empty) when there are none."""
    arr = F.array_sort(F.collect_set(col))
    return F.when(F.size(arr) > 0, arr)


def term_profile(terms, synonyms, relationships, xrefs) -> DataFrame:
    """Per stored term: its distinct synonyms, parent term ids and MeSH ids."""
    syn = synonyms.groupBy(F.col("term_pk").alias("id")).agg(_collect_sorted("synonym").alias("synonyms"))
    ids = terms.select(F.col("id").alias("parent_id"), F.col("term_id").alias("parent_term_id"))
    par = (relationships.select(F.col("child_id").alias("id"), "parent_id").distinct()
           .join(ids, "parent_id")
           .groupBy("id").agg(_collect_sorted("parent_term_id").alias("parents")))
    mesh = xrefs.groupBy(F.col("term_pk").alias("id")).agg(_collect_sorted("mesh_id").alias("mesh_refs"))
    return (terms.select("id", "term_id", "label")
            .join(syn, "id", "left").join(par, "id", "left").join(mesh, "id", "left")
            .select("id", "term_id", "label", "synonyms", "parents", "mesh_refs"))


def term_fanout(terms, synonyms, relationships, xrefs, term_id: str) -> DataFrame:
    """For one term id: label, description and distinct synonym, parent and MeSH counts."""
    t = terms.where(F.col("term_id") == F.lit(term_id)).select("id", "term_id", "label", "description")
    ids = t.select("id")
    syn = (synonyms.join(ids.withColumnRenamed("id", "term_pk"), "term_pk", "left_semi")
           .groupBy(F.col("term_pk").alias("id")).agg(F.count_distinct("synonym").alias("synonym_count")))
    par = (relationships.join(ids.withColumnRenamed("id", "child_id"), "child_id", "left_semi")
           .groupBy(F.col("child_id").alias("id")).agg(F.count_distinct("parent_id").alias("parent_count")))
    mesh = (xrefs.join(ids.withColumnRenamed("id", "term_pk"), "term_pk", "left_semi")
            .groupBy(F.col("term_pk").alias("id")).agg(F.count_distinct("mesh_id").alias("mesh_xref_count")))
    return (t.join(syn, "id", "left").join(par, "id", "left").join(mesh, "id", "left")
            .select("term_id", "label", "description",
                    F.coalesce("synonym_count", F.lit(0)).cast("bigint").alias("synonym_count"),
                    F.coalesce("parent_count", F.lit(0)).cast("bigint").alias("parent_count"),
                    F.coalesce("mesh_xref_count", F.lit(0)).cast("bigint").alias("mesh_xref_count")))


def orphan_synonyms(terms, synonyms) -> DataFrame:
    """Number of synonym rows whose term does not exist."""
    ids = terms.select(F.col("id").alias("term_pk"))
    return synonyms.join(ids, "term_pk", "left_anti").agg(F.count(F.lit(1)).alias("orphaned_synonyms"))


def orphan_relationships(terms, relationships) -> DataFrame:
    """Number of edge rows missing either end, each edge counted once."""
    ids = terms.select("id")
    child_ok = ids.select(F.col("id").alias("child_id"), F.lit(True).alias("c_ok"))
    parent_ok = ids.select(F.col("id").alias("parent_id"), F.lit(True).alias("p_ok"))
    e = relationships.join(child_ok, "child_id", "left").join(parent_ok, "parent_id", "left")
    return e.agg(F.count_if(F.col("c_ok").isNull() | F.col("p_ok").isNull())
                 .alias("orphaned_relationships"))


def edge_labels(terms, relationships) -> DataFrame:
    """Each edge whose both ends exist, with the child's id and label and the parent's label."""
    child = terms.select(F.col("id").alias("child_id"), "term_id", "label")
    parent = terms.select(F.col("id").alias("parent_id"), F.col("term_id").alias("parent_term_id"),
                          F.col("label").alias("parent_label"))
    return (relationships.select(F.col("id").alias("edge_id"), "child_id", "parent_id")
            .join(child, "child_id").join(parent, "parent_id")
            .select("edge_id", "term_id", "label", "parent_term_id", "parent_label"))


def edges_since(terms: DataFrame, relationships: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each linked pair of terms with both labels, and whether ``earlier`` edges lack it."""
    pair = ["child_id", "parent_id"]
    child, parent = (terms.select(F.col("id").alias(f"{end}_id"), F.col("term_id").alias(f"{end}_term_id"),
                                  F.col("label").alias(f"{end}_label")) for end in ("child", "parent"))
    linked = relationships.select(*pair).distinct().join(
        earlier.select(*pair, F.lit(False).alias("added")).distinct(), pair, "left")
    return linked.join(child, "child_id").join(parent, "parent_id").select(
        "child_term_id", "parent_term_id", "child_label", "parent_label", F.coalesce("added", F.lit(True)).alias("added"))


def xref_listing(terms, xrefs) -> DataFrame:
    """Each cross-reference whose term exists, with the term's id and label."""
    t = terms.select(F.col("id").alias("term_pk"), "term_id", "label")
    return (xrefs.join(t, "term_pk")
            .select(F.col("id").alias("xref_id"), "term_id", "label", "mesh_id", "database"))


def mesh_to_terms(terms, xrefs) -> DataFrame:
    """Per MeSH id of non-orphan xrefs: the distinct term ids that reference it."""
    t = terms.select(F.col("id").alias("term_pk"), "term_id")
    return (xrefs.join(t, "term_pk").groupBy("mesh_id")
            .agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"))
            .select("mesh_id", F.size("term_ids").cast("bigint").alias("n_terms"), "term_ids"))


def shared_synonyms(terms, synonyms) -> DataFrame:
    """Synonym values used by two or more distinct stored terms."""
    t = terms.select(F.col("id").alias("term_pk"), "term_id")
    pairs = synonyms.join(t, "term_pk").select("synonym", "term_id").distinct()
    return (pairs.groupBy("synonym").agg(F.count(F.lit(1)).alias("n_terms"))
            .where(F.col("n_terms") >= 2)
            .join(pairs, "synonym")
            .groupBy("synonym", "n_terms")
            .agg(F.array_sort(F.collect_list("term_id")).alias("term_ids"))
            .select("synonym", "n_terms", "term_ids"))


def approx_distinct_synonyms(terms, synonyms, rsd: float = 0.01) -> DataFrame:
    """Per term-id prefix: estimated distinct synonym strings (HyperLogLog++) and exact rows."""
    t = terms.select(F.col("id").alias("term_pk"),
                     F.split_part(F.col("term_id"), F.lit(":"), F.lit(1)).alias("prefix"))
    return (synonyms.join(t, "term_pk").groupBy("prefix")
            .agg(F.approx_count_distinct("synonym", rsd).cast("double").alias("distinct_synonyms"),
                 F.count(F.lit(1)).alias("n_rows")))


def null_hash_terms(terms, valid_term_ids: DataFrame) -> DataFrame:
    """Stored terms without a fingerprint, and whether the feed carries their term id."""
    feed = valid_term_ids.select("term_id").distinct().withColumn("in_feed", F.lit(True))
    return (terms.where(F.col("content_hash").isNull()).select("id", "term_id")
            .join(feed, "term_id", "left")
            .select("id", "term_id", F.coalesce("in_feed", F.lit(False)).alias("in_feed")))


def stale_terms(terms, valid_term_ids: DataFrame) -> DataFrame:
    """Stored terms whose term id no valid feed record carries."""
    return (terms.join(valid_term_ids.select("term_id"), "term_id", "left_anti")
            .select("id", "term_id", "label", "updated_at"))


__all__ = ["table_counts", "table_summary", "term_profile", "term_fanout", "orphan_synonyms",
           "orphan_relationships", "edge_labels", "xref_listing", "mesh_to_terms", "shared_synonyms",
           "approx_distinct_synonyms", "null_hash_terms", "stale_terms", "sorted_distinct"]


# Reference SQL of the reports above (DuckDB dialect, store tables as views).
TABLE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM stored_terms) AS total_terms,
       (SELECT count(*) FROM stored_synonyms) AS total_synonyms,
       (SELECT count(*) FROM stored_relationships) AS total_relationships,
       (SELECT count(*) FROM stored_xrefs) AS total_mesh_refs
"""

TABLE_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'stored_terms' AS table_name, count(*) AS row_count FROM stored_terms
  UNION ALL SELECT 'stored_synonyms', count(*) FROM stored_synonyms
  UNION ALL SELECT 'stored_relationships', count(*) FROM stored_relationships
  UNION ALL SELECT 'stored_xrefs', count(*) FROM stored_xrefs
) ORDER BY table_name
"""

TERM_PROFILE_SQL = """
WITH syn AS (SELECT term_pk AS id, list_sort(list(DISTINCT synonym)) AS synonyms
             FROM stored_synonyms GROUP BY term_pk),
     par AS (SELECT r.child_id AS id, list_sort(list(DISTINCT p.term_id)) AS parents
             FROM stored_relationships r JOIN stored_terms p ON p.id = r.parent_id GROUP BY r.child_id),
     mesh AS (SELECT term_pk AS id, list_sort(list(DISTINCT mesh_id)) AS mesh_refs
              FROM stored_xrefs GROUP BY term_pk)
SELECT t.id, t.term_id, t.label, syn.synonyms, par.parents, mesh.mesh_refs
FROM stored_terms t LEFT JOIN syn USING (id) LEFT JOIN par USING (id) LEFT JOIN mesh USING (id)
"""

TERM_FANOUT_SQL = """
SELECT t.term_id, t.label, t.description,
       (SELECT count(DISTINCT synonym) FROM stored_synonyms s WHERE s.term_pk = t.id) AS synonym_count,
       (SELECT count(DISTINCT parent_id) FROM stored_relationships r WHERE r.child_id = t.id) AS parent_count,
       (SELECT count(DISTINCT mesh_id) FROM stored_xrefs x WHERE x.term_pk = t.id) AS mesh_xref_count
FROM stored_terms t WHERE t.term_id = 'VXO:000000002'
"""

ORPHAN_SYNONYMS_SQL = """
SELECT count(*) AS orphaned_synonyms FROM stored_synonyms s
WHERE NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = s.term_pk)
"""

ORPHAN_RELATIONSHIPS_SQL = """
SELECT count(*) AS orphaned_relationships FROM stored_relationships r
WHERE NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = r.child_id)
   OR NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.id = r.parent_id)
"""

EDGE_LABELS_SQL = """
SELECT r.id AS edge_id, c.term_id, c.label, p.term_id AS parent_term_id, p.label AS parent_label
FROM stored_relationships r JOIN stored_terms c ON c.id = r.child_id JOIN stored_terms p ON p.id = r.parent_id
"""

XREF_LISTING_SQL = """
SELECT x.id AS xref_id, t.term_id, t.label, x.mesh_id, x.database
FROM stored_xrefs x JOIN stored_terms t ON t.id = x.term_pk
"""

MESH_TO_TERMS_SQL = """
SELECT x.mesh_id, count(DISTINCT t.term_id) AS n_terms, list_sort(list(DISTINCT t.term_id)) AS term_ids
FROM stored_xrefs x JOIN stored_terms t ON t.id = x.term_pk GROUP BY x.mesh_id
"""

SHARED_SYNONYMS_SQL = """
SELECT s.synonym, count(DISTINCT t.term_id) AS n_terms, list_sort(list(DISTINCT t.term_id)) AS term_ids
FROM stored_synonyms s JOIN stored_terms t ON t.id = s.term_pk
GROUP BY s.synonym HAVING count(DISTINCT t.term_id) >= 2
"""

#: What to count in a store after a load.  The names in braces stand for its tables.
VERIFICATION_SQL = """
SELECT 'total_terms' AS check_name, count(*) AS n FROM {terms}
UNION ALL SELECT 'total_synonyms', count(*) FROM {synonyms}
UNION ALL SELECT 'total_relationships', count(*) FROM {relationships}
UNION ALL SELECT 'total_mesh_refs', count(*) FROM {xrefs}
UNION ALL SELECT 'orphaned_synonyms', count(*) FROM {synonyms} s LEFT JOIN {terms} t ON s.term_pk = t.id WHERE t.id IS NULL
UNION ALL SELECT 'orphaned_relationships', count(*) FROM {relationships} r
    LEFT JOIN {terms} c ON r.child_id = c.id LEFT JOIN {terms} p ON r.parent_id = p.id WHERE c.id IS NULL OR p.id IS NULL
"""
