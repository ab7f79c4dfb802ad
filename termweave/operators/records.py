"""Record-level operators over term records: validation, fingerprints, unnesting.

Per-term results (latest record, links, xrefs) are aggregations with ``max_by``
on the feed position rather than ``row_number`` windows: root terms are listed
by every crawl, and an aggregation combines them map-side instead of sending
all their records to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions import json as J
from termweave.functions.fingerprint import content_hash
from termweave.functions.iri import canonical_iri
from termweave.functions.text import strip, strip_or_empty
from termweave.operators.feed import feed_position
from termweave.operators.keys import dealt_by

# Structured cross-reference databases whose upper-cased name contains one of
# these count as MeSH; annotation entries must start with the exact prefix.
MESH_DATABASE_MARKERS = ("MSH", "MESH")
MESH_ANNOTATION_PREFIX = "MSH:"
MESH_DATABASE = "MSH"

KEY = ["crawl_id", "page", "pos"]


def _description(term):
    first = J.get(term, "$.description[0]")
    raw = J.as_string(first)
    stripped = strip(raw)
    value = F.when((stripped == "") & (raw != ""), F.lit(None).cast("string")).otherwise(stripped)
    is_array = J.json_type(J.get(term, "$.description")) == "ARRAY"
    return F.when(is_array, value)


def normalized(records: DataFrame) -> DataFrame:
    """Records with stripped term_id, iri and label (NULL read as '') and a reject reason."""
    t = records.select(
        "*",
        strip_or_empty(F.col("obo_id")).alias("term_id"),
        strip_or_empty(F.col("iri")).alias("iri_s"),
        strip_or_empty(F.col("label")).alias("label_s"),
    )
    reason = (F.when(F.col("term_id") == "", F.lit("missing_term_id"))
              .when(F.col("iri_s") == "", F.lit("missing_iri"))
              .when(F.col("label_s") == "", F.lit("missing_label")))
    return t.withColumn("reason", reason)


def judged_terms(records: DataFrame) -> DataFrame:
    """Every record with its normalized fields and ``reason``, the first failing check (null if valid).

    The record's lists are plain arrays: synonyms_raw (string synonyms, unstripped),
    links (parent link URLs) and mesh_raw (raw MeSH ids).  obo_id and raw_label are as
    found.  Unused columns are pruned by the optimizer.
    """
    term = F.col("term")
    return normalized(records).select(
        "crawl_id", "ontology", "page", "pos", "term", "reason", "term_id", "obo_id", F.col("label").alias("raw_label"),
        F.col("iri_s").alias("iri"), F.col("label_s").alias("label"), _description(term).alias("description"),
        raw_synonyms(term).alias("synonyms_raw"), link_urls(term).alias("links"), raw_mesh_ids(term).alias("mesh_raw"))


def valid_of(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).drop("reason", "obo_id", "raw_label")


def rejected_of(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "crawl_id", "ontology", "page", "pos", "obo_id", F.col("raw_label").alias("label"), "reason")


def valid_terms(records: DataFrame) -> DataFrame:
    """Records with a term id, an IRI and a label, normalized."""
    return valid_of(judged_terms(records))


def rejected_terms(records: DataFrame) -> DataFrame:
    """Records that fail validation, with the first failing check as reason."""
    return rejected_of(judged_terms(records))


def raw_synonyms(term):
    """String elements of the record's synonyms array, unstripped, repeats kept."""
    return J.strings_of(J.array_at(term, "$.synonyms"))


def with_fingerprint(valid: DataFrame) -> DataFrame:
    """Add content_hash over label, description and the non-empty raw synonyms."""
    syn = F.filter(F.col("synonyms_raw"), lambda s: s != "")
    return valid.withColumn("content_hash", content_hash(F.col("label"), F.col("description"), syn))


def latest_term_records(fingerprinted: DataFrame) -> DataFrame:
    """Per term_id the last valid record in feed order, and how many it has."""
    last = F.max_by(F.struct("iri", "label", "description", "content_hash", *KEY), feed_position())
    return (fingerprinted.groupBy("term_id")
            .agg(last.alias("r"), F.count(F.lit(1)).alias("n_records"),
                 F.min(feed_position()).alias("first")))


def latest_term_columns(latest: DataFrame) -> DataFrame:
    return latest.select("term_id", "r.iri", "r.label", "r.description", "r.content_hash",
                         "r.crawl_id", "r.page", "r.pos", "n_records")


def feed_synonyms(valid: DataFrame) -> DataFrame:
    """Distinct stripped non-empty synonyms per term over all its valid records."""
    syn = valid.select("term_id", F.explode("synonyms_raw").alias("s"))
    return (syn.select("term_id", strip(F.col("s")).alias("synonym"))
            .where(F.col("synonym") != "")
            .distinct())


def link_urls(term):
    """Parent link URLs of a record: the href of an object, the hrefs of the object
    elements of an array, or a bare string; only non-empty strings, in order."""
    p = J.get(term, "$._links.parents")
    kind = J.json_type(p)
    urls = (F.when(kind == "OBJECT", F.array(J.string_at(p, "$.href")))
            .when(kind == "ARRAY", F.transform(F.filter(J.array_at(p, "$"), J.is_object),
                                               lambda e: J.string_at(e, "$.href")))
            .when(kind == "STRING", F.array(J.as_string(p))))
    return F.filter(urls, lambda u: u.isNotNull() & (u != ""))


def link_shape(term):
    p = J.get(term, "$._links.parents")
    kind = J.json_type(p)
    return (F.when(p.isNull() | (kind == "VOID"), F.lit("absent"))
            .when(kind == "OBJECT", F.lit("object"))
            .when(kind == "ARRAY", F.lit("array"))
            .when(kind == "STRING", F.lit("string"))
            .otherwise(F.lit("other")))


def link_state(valid: DataFrame) -> DataFrame:
    """Per child iri the last record with links: (iri, term_id, url, at), ``at``
    being that record's feed position, so states of two batches merge by max."""
    linked = valid.select("iri", "term_id", *KEY, "links").where(F.size("links") > 0)
    last = F.max_by(F.struct("term_id", F.col("links")[0].alias("url"), feed_position().alias("at")),
                    feed_position())
    return linked.groupBy("iri").agg(last.alias("r")).select("iri", "r.term_id", "r.url", "r.at")


def parent_link_urls(valid: DataFrame) -> DataFrame:
    """Per child iri, the first link of its last record (in feed order) that has links."""
    return link_state(valid).select("iri", "term_id", "url")


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest landed lookup of each url (copies share fetched_at and are equal)."""
    last = F.max_by(F.struct("status", "body"), "fetched_at")
    return (responses.groupBy("url").agg(last.alias("r"), F.max("fetched_at").alias("fetched_at"))
            .select("url", "r.status", "r.body", "fetched_at"))


def parent_iris(responses: DataFrame) -> DataFrame:
    """Parent references per url from its latest response when that is a 200 with a
    JSON object body, raw (parent_ref) and canonicalized (parent_iri).

    Bodies are read before the latest response is picked, so only references are sorted."""
    terms = F.filter(J.array_at(J.parse_object(F.col("body")), "$._embedded.terms"), J.is_object)
    refs = F.filter(F.transform(terms, lambda t: J.string_at(t, "$.iri")), lambda r: r.isNotNull() & (r != ""))
    read = responses.select("url", "fetched_at", F.when(F.col("status") == 200, F.array_distinct(refs)).alias("refs"))
    latest = dealt_by(read, "url").groupBy("url").agg(F.max_by("refs", "fetched_at").alias("refs"))
    return latest.select("url", F.explode("refs").alias("parent_ref")).select("url", "parent_ref", canonical_iri(F.col("parent_ref")).alias("parent_iri"))


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Parent lookups by the status of each url's latest response."""
    latest = responses.groupBy("url").agg(F.max_by("status", "fetched_at").alias("status"))
    agg = latest.agg(F.count(F.lit(1)).alias("urls"),
                     F.count_if(F.col("status") == 200).alias("succeeded"),
                     F.count_if(F.col("status") == 404).alias("not_found"),
                     F.count_if(~F.col("status").isin(200, 404)).alias("failed"))
    return agg.select("*", F.when(F.col("urls") > 0, F.col("succeeded") / F.col("urls")).alias("success_rate"))


def raw_mesh_ids(term):
    """A record's raw MeSH list: structured ids of MeSH databases, then annotation
    ids after the exact prefix (entries already listed are not repeated)."""
    structured = F.filter(J.array_at(term, "$.obo_xref"), J.is_object)
    db = F.upper

    def mesh_db(e):
        d = J.string_at(e, "$.database")
        cond = F.lit(False)
        for marker in MESH_DATABASE_MARKERS:
            cond = cond | F.coalesce(db(d).contains(marker), F.lit(False))
        return cond

    ids = F.transform(F.filter(structured, mesh_db), lambda e: J.string_at(e, "$.id"))
    ids = F.filter(ids, lambda s: s.isNotNull() & (s != ""))
    notes = J.strings_of(J.array_at(term, "$.annotation.database_cross_reference"))
    prefix_len = len(MESH_ANNOTATION_PREFIX)
    notes = F.transform(F.filter(notes, lambda s: s.startswith(MESH_ANNOTATION_PREFIX)),
                        lambda s: F.substring(s, prefix_len + 1, 1 << 30))
    notes = F.filter(notes, lambda s: s != "")
    empty = F.array().cast("array<string>")
    ids = F.coalesce(ids, empty)
    return F.concat(ids, F.array_except(F.coalesce(notes, empty), ids))


def xref_state(valid: DataFrame) -> DataFrame:
    """Per term the raw MeSH list of its last record with a non-empty one:
    (term_id, ids, at)."""
    lists = valid.select("term_id", *KEY, F.col("mesh_raw").alias("ids")).where(F.size("ids") > 0)
    last = F.max_by(F.struct("ids", feed_position().alias("at")), feed_position())
    return lists.groupBy("term_id").agg(last.alias("r")).select("term_id", "r.ids", "r.at")


def xrefs_from_state(state: DataFrame) -> DataFrame:
    """Distinct stripped, non-empty MeSH ids per term, with the constant database."""
    return (state.select("term_id", F.explode(F.transform("ids", strip)).alias("mesh_id"))
            .where(F.col("mesh_id") != "")
            .distinct()
            .select("term_id", "mesh_id", F.lit(MESH_DATABASE).alias("database")))


def feed_xrefs(valid: DataFrame) -> DataFrame:
    """MeSH ids per term from its last record with a non-empty raw list, stripped."""
    return xrefs_from_state(xref_state(valid))


def xref_vocabulary(valid: DataFrame) -> DataFrame:
    """Database names and annotation prefixes in the feed, with whether MeSH matches."""
    structured = valid.select(F.explode(F.filter(J.array_at(F.col("term"), "$.obo_xref"), J.is_object)).alias("e"))
    s = structured.select(F.lit("obo_xref").alias("source"),
                          J.string_at(F.col("e"), "$.database").alias("value"))
    cond = F.lit(False)
    for marker in MESH_DATABASE_MARKERS:
        cond = cond | F.coalesce(F.upper(F.col("value")).contains(marker), F.lit(False))
    s = s.groupBy("source", "value").agg(F.count(F.lit(1)).alias("entries")).withColumn("matched", cond)
    notes = valid.select(F.explode(J.strings_of(
        J.array_at(F.col("term"), "$.annotation.database_cross_reference"))).alias("n"))
    a = notes.select(F.lit("annotation").alias("source"),
                     F.split_part(F.col("n"), F.lit(":"), F.lit(1)).alias("value"))
    a = (a.groupBy("source", "value").agg(F.count(F.lit(1)).alias("entries"))
         .withColumn("matched", F.coalesce(F.col("value") == MESH_ANNOTATION_PREFIX[:-1], F.lit(False))))
    return s.unionByName(a)


def link_shapes(valid: DataFrame) -> DataFrame:
    """Per shape of the parent-link field: records, records with a URL, with two or more."""
    t = valid.select(link_shape(F.col("term")).alias("shape"), F.size("links").alias("n"))
    return t.groupBy("shape").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(F.col("n"), F.lit(0)) > 0).alias("with_url"),
        F.count_if(F.coalesce(F.col("n"), F.lit(0)) >= 2).alias("multi_url"))


# Reference SQL of the lookup report (DuckDB dialect, parent_responses as a view).
FETCH_OUTCOMES_SQL = """
WITH latest AS (SELECT url, arg_max(status, fetched_at) AS status FROM parent_responses GROUP BY url)
SELECT count(*) AS urls,
       count(*) FILTER (WHERE status = 200) AS succeeded,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status NOT IN (200, 404)) AS failed,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE status = 200)) / count(*) END AS success_rate
FROM latest
"""
