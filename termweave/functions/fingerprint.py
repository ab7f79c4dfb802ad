"""Content fingerprint of a term record."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(label: Column, description: Column, synonyms: Column,
                 parents: Column | None = None) -> Column:
    """Lower-case hex SHA-256 of ``label|description|synonyms|parents``.

    ``synonyms`` and ``parents`` are arrays of strings; each is sorted by code
    point and joined with ``,``.  A NULL description or array counts as empty.
    Separators are not escaped, so ``["a,b"]`` and ``["a", "b"]`` collide; the
    fingerprint covers neither the IRI nor cross-references.
    """
    def joined(arr):
        if arr is None:
            return F.lit("")
        return F.coalesce(F.array_join(F.array_sort(arr), ","), F.lit(""))

    text = F.concat(
        F.coalesce(label, F.lit("")), F.lit("|"),
        F.coalesce(description, F.lit("")), F.lit("|"),
        joined(synonyms), F.lit("|"),
        joined(parents),
    )
    return F.sha2(text, 256)
