"""termweave: ontology ingestion and analysis on Spark.

Landed pages of a paged term feed and landed parent-lookup responses are turned
into a normalized term store (terms, synonyms, is_a edges, MeSH cross-references)
with validation, content fingerprints, change detection, idempotent merges,
integrity checks, an append-only run ledger and reports.  Every step is a
DataFrame or Structured Streaming job.
"""

__all__ = ["schemas"]
