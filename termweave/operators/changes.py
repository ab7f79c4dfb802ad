"""Change detection: the feed against the stored fingerprints and child tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["crawl_id", "page", "pos"]


def stored_hashes(terms: DataFrame) -> DataFrame:
    """(term_id, stored_hash, present) per stored term id; a repeated id keeps its lowest row."""
    return (terms.groupBy("term_id")
            .agg(F.min_by("content_hash", "id").alias("stored_hash"))
            .withColumn("present", F.lit(True)))


def classify(fingerprinted: DataFrame, terms: DataFrame) -> DataFrame:
    """Valid records with stored_hash and status: new, changed or unchanged.

    Each record is judged on its own against the hash stored at the start of
    the run, so one term can have records of several statuses.
    """
    s = fingerprinted.join(stored_hashes(terms), "term_id", "left")
    status = (F.when(F.col("present").isNull(), F.lit("new"))
              .when(F.col("stored_hash") == F.col("content_hash"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return s.withColumn("status", status).drop("present")


def change_set(fingerprinted: DataFrame, terms: DataFrame) -> DataFrame:
    """Each valid record as new, changed or unchanged against the stored hash."""
    return classify(fingerprinted, terms).select(*KEY, "term_id", "content_hash", "stored_hash", "status")


def conflicting_records(fingerprinted: DataFrame) -> DataFrame:
    """Term ids whose valid records carry more than one distinct fingerprint."""
    per_hash = (fingerprinted.groupBy("term_id", "content_hash")
                .agg(F.count(F.lit(1)).alias("n"), F.min("crawl_id").alias("lo"),
                     F.max("crawl_id").alias("hi")))
    return (per_hash.groupBy("term_id")
            .agg(F.sum("n").cast("bigint").alias("n_records"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.min("lo").alias("first_crawl"), F.max("hi").alias("last_crawl"))
            .where(F.col("n_versions") > 1))


def label_changes(latest: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored terms whose latest feed label or description differs (NULL-safe)."""
    old = terms.select("term_id", F.col("label").alias("old_label"),
                       F.col("description").alias("old_description"))
    new = latest.select("term_id", F.col("label").alias("new_label"),
                        F.col("description").alias("new_description"))
    j = old.join(new, "term_id")
    differs = (~F.col("old_label").eqNullSafe(F.col("new_label"))
               | ~F.col("old_description").eqNullSafe(F.col("new_description")))
    return j.where(differs).select("term_id", "old_label", "new_label", "old_description",
                                   "new_description")


def _drift(keys: DataFrame, feed: DataFrame, stored: DataFrame, value: str) -> DataFrame:
    """added / missing arrays per term from (term_id, value) pairs of both sides.

    keys: (term_id) of the terms to report.  A full outer join of the distinct
    pairs marks each value as feed-only or store-only; one aggregation per term
    builds both arrays.
    """
    f = feed.select("term_id", value).distinct().withColumn("in_feed", F.lit(True))
    s = stored.select("term_id", value).distinct().withColumn("in_store", F.lit(True))
    f = f.join(keys, "term_id", "left_semi")
    s = s.join(keys, "term_id", "left_semi")
    both = f.join(s, ["term_id", value], "full_outer")
    agg = both.groupBy("term_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("in_store").isNull(), F.col(value)))).alias("added"),
        F.array_sort(F.collect_list(F.when(F.col("in_feed").isNull(), F.col(value)))).alias("missing"))
    return (agg.where((F.size("added") > 0) | (F.size("missing") > 0))
            .select("term_id", "added", "missing"))


def synonym_drift(feed_syn: DataFrame, valid_ids: DataFrame, terms: DataFrame,
                  synonyms: DataFrame) -> DataFrame:
    """Per stored term carried by the feed: synonyms the feed adds and ones it no longer has."""
    t = terms.select(F.col("id").alias("term_pk"), "term_id")
    keys = t.select("term_id").join(valid_ids.select("term_id").distinct(), "term_id", "left_semi").distinct()
    stored = synonyms.join(t, "term_pk").select("term_id", "synonym")
    return _drift(keys, feed_syn, stored, "synonym")


def xref_drift(feed_x: DataFrame, terms: DataFrame, xrefs: DataFrame) -> DataFrame:
    """Per stored term with feed xrefs: MeSH ids the feed adds or drops."""
    t = terms.select(F.col("id").alias("term_pk"), "term_id")
    keys = t.select("term_id").join(feed_x.select("term_id").distinct(), "term_id", "left_semi").distinct()
    stored = xrefs.join(t, "term_pk").select("term_id", "mesh_id")
    return _drift(keys, feed_x, stored, "mesh_id")


def edge_drift(resolved: DataFrame, terms: DataFrame, relationships: DataFrame) -> DataFrame:
    """Per stored child of a resolved edge: parents the feed adds or drops."""
    t = terms.select(F.col("id").alias("tid"), "term_id")
    keys = (t.select("term_id")
            .join(resolved.select(F.col("child_term_id").alias("term_id")).distinct(), "term_id", "left_semi")
            .distinct())
    feed = resolved.select(F.col("child_term_id").alias("term_id"), F.col("parent_term_id").alias("parent"))
    stored = (relationships.select("child_id", "parent_id")
              .join(t.select(F.col("tid").alias("child_id"), "term_id"), "child_id")
              .join(t.select(F.col("tid").alias("parent_id"), F.col("term_id").alias("parent")), "parent_id")
              .select("term_id", "parent"))
    return _drift(keys, feed, stored, "parent")


def feed_term_counts(records: DataFrame, valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per ontology: crawls, records, valid and rejected records, distinct valid terms."""
    r = records.groupBy("ontology").agg(F.count_distinct("crawl_id").alias("crawls"),
                                        F.count(F.lit(1)).alias("records"))
    v = valid.groupBy("ontology").agg(F.count(F.lit(1)).alias("valid"),
                                      F.count_distinct("term_id").alias("distinct_terms"))
    j = rejected.groupBy("ontology").agg(F.count(F.lit(1)).alias("rejected"))
    return (r.join(v, "ontology", "left").join(j, "ontology", "left")
            .select("ontology", "crawls", "records",
                    F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                    F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms")))


def load_counts(n_fetched: DataFrame, n_invalid: DataFrame, changes: DataFrame,
                mode: str) -> DataFrame:
    """The run counters.

    n_fetched / n_invalid: one-row frames with the counts of term records and
    rejected records.  changes: change_set rows.  In incremental mode unchanged
    records are skipped; the rest split into distinct new term ids (inserted),
    distinct stored term ids (updated) and the extra records per term id
    (superseded).
    """
    c = changes
    if mode == "incremental":
        unchanged = c.agg(F.count_if(F.col("status") == "unchanged").alias("terms_unchanged"))
        rest = c.where(F.col("status") != "unchanged")
    else:
        unchanged = c.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("terms_unchanged"))
        rest = c
    per_term = rest.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.max(F.col("status") != "new").alias("stored"))
    k = per_term.agg(F.count_if(~F.col("stored")).alias("terms_inserted"),
                     F.count_if(F.col("stored")).alias("terms_updated"),
                     F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("superseded"))
    out = n_fetched.crossJoin(n_invalid).crossJoin(unchanged).crossJoin(k)
    return out.select("terms_fetched", "terms_invalid", "terms_unchanged", "terms_inserted",
                      "terms_updated", "superseded",
                      (F.col("terms_invalid") + F.col("terms_unchanged")).alias("terms_skipped"))


def term_history(fingerprints: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per version of each term: neighbouring records in feed order with equal content.

    Only positions and fingerprints are sorted per term; the text joins them afterwards.
    """
    place = ["crawl_id", "page", "pos"]
    feed_order = Window.partitionBy("term_id").orderBy(*place)
    slim = fingerprints.select("term_id", "content_hash", *place)
    begun = slim.withColumn("begins", ~F.col("content_hash").eqNullSafe(F.lag("content_hash").over(feed_order))
                            | (F.row_number().over(feed_order) == 1))
    numbered = begun.withColumn("version", F.sum(F.col("begins").cast("int")).over(
        feed_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.groupBy("term_id", "version").agg(
        F.min(F.struct(*place)).alias("first"), F.max("crawl_id").alias("last_crawl"), F.count(F.lit(1)).alias("n_records"))
    later = F.lead("version").over(Window.partitionBy("term_id").orderBy("version"))
    versions = versions.select("version", "first.*", "last_crawl", "n_records", later.isNull().alias("is_current"))
    landed = pages.where("status = 200").groupBy("crawl_id", "page").agg(F.min("fetched_at").alias("first_seen"))
    texts = fingerprints.select("term_id", "label", "description", "content_hash", *place)
    return versions.join(texts, place).join(landed, ["crawl_id", "page"]).select(
        "term_id", "version", "label", "description", "content_hash", F.col("crawl_id").alias("first_crawl"), "last_crawl",
        "first_seen", "n_records", "is_current")
