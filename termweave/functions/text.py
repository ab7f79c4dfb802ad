"""Text cleaning as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
STRIP_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (the set above); NULL stays NULL."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def strip_or_empty(col: Column) -> Column:
    """Strip, reading NULL as the empty string."""
    return strip(F.coalesce(col, F.lit("")))


def sorted_distinct(col: Column) -> Column:
    """Distinct array elements sorted by code point (Spark compares UTF-8 bytes)."""
    return F.array_sort(F.array_distinct(col))
