"""Canonical IRIs from the forms parent lookups return."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_iri(ref: Column) -> Column:
    """Turn a parent reference into the IRI it names.

    ``...?iri=<iri>&...``: the text after the first ``?iri=`` up to the first
    ``&`` or the next ``?iri=``, left encoded.  ``.../terms/<encoded iri>``: the
    text between the first and second ``/terms/``, with only the upper-case
    escapes ``%3A`` and ``%2F`` decoded.  Anything else is already an IRI.
    An IRI that itself contains ``/terms/`` is cut there, as lookups do.
    """
    after_iri = F.split_part(F.split_part(ref, F.lit("?iri="), F.lit(2)), F.lit("&"), F.lit(1))
    after_terms = F.replace(
        F.replace(F.split_part(ref, F.lit("/terms/"), F.lit(2)), F.lit("%3A"), F.lit(":")),
        F.lit("%2F"), F.lit("/"))
    return (
        F.when(ref.contains("?iri="), after_iri)
        .when(ref.contains("/terms/"), after_terms)
        .otherwise(ref)
    )
