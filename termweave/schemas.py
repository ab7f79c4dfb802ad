"""Explicit schemas of the landed inputs and of the term store."""

from pyspark.sql import types as T

TERM_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("ontology", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

PARENT_RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TERMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("term_id", T.StringType()),
    T.StructField("iri", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SYNONYMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("term_pk", T.LongType()),
    T.StructField("synonym", T.StringType()),
    T.StructField("synonym_type", T.StringType()),
])

RELATIONSHIPS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("child_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("relationship_type", T.StringType()),
])

XREFS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("term_pk", T.LongType()),
    T.StructField("mesh_id", T.StringType()),
    T.StructField("database", T.StringType()),
])

RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("execution_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("execution_mode", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("terms_fetched", T.LongType()),
    T.StructField("terms_inserted", T.LongType()),
    T.StructField("terms_updated", T.LongType()),
    T.StructField("terms_skipped", T.LongType()),
    T.StructField("terms_invalid", T.LongType()),
    T.StructField("terms_unchanged", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("term_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

LISTING_REPLIES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("ontology", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOOKUP_REPLIES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Landed input tables and store tables, by the name they are stored under.
TABLES = {
    "term_pages": TERM_PAGES,
    "parent_responses": PARENT_RESPONSES,
    "stored_terms": TERMS,
    "stored_synonyms": SYNONYMS,
    "stored_relationships": RELATIONSHIPS,
    "stored_xrefs": XREFS,
    "run_history": RUN_EVENTS,
    "delete_requests": DELETE_REQUESTS,
    "listing_replies": LISTING_REPLIES,
    "lookup_replies": LOOKUP_REPLIES,
}
