"""Typed access into parsed JSON held as VARIANT.

A fixed ``from_json`` schema silently converts or nulls fields of the wrong
shape, so polymorphic feed fields are read through variants and checked by
their JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(body: Column) -> Column:
    """Parse text to a variant; NULL unless it is a JSON object without repeated keys."""
    v = F.try_parse_json(body)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def get(v: Column, path: str) -> Column:
    """The sub-variant at a JSON path, NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Coarse JSON type of a variant: OBJECT, ARRAY, STRING, VOID (null), a number type..."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), F.lit("OBJECT"))
        .when(s.startswith("ARRAY"), F.lit("ARRAY"))
        .otherwise(s)
    )


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers are not converted)."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def string_at(v: Column, path: str) -> Column:
    return as_string(get(v, path))


def array_at(v: Column, path: str) -> Column:
    """The elements of the JSON array at path as array<variant>; NULL if not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def strings_of(arr: Column) -> Column:
    """String elements of an array<variant>, in order; nulls and non-strings dropped."""
    return F.transform(F.filter(arr, is_string), lambda e: F.variant_get(e, "$", "string"))
