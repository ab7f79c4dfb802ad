"""Column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
_BUCKETS = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def boxed(docs: DataFrame, **needed: Column) -> DataFrame:
    """Each row in one column ``row``, beside the columns that the work needs, so that names of the input can't clash.

    A ``text`` that the work needs is not held twice: ``row`` leaves it out.
    """
    inside = [F.col(f"`{c}`") for c in docs.columns if c != "text" or "text" not in needed]
    return docs.select(F.struct(*inside).alias("row"), *(column.alias(name) for name, column in needed.items()))


def unboxed(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``; those named in ``new`` are replaced in their place or added."""
    kept = [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    return kept + [column.alias(name) for name, column in new.items() if name not in docs.columns]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(rows: DataFrame, amounts: dict[str, Column], order: Sequence[Column],
                   within: Sequence[str] = ()) -> DataFrame:
    """Add to each row the totals of all rows before it, and of all rows.

    For each amount NAME this adds NAME_before and NAME_total, over the rows that
    agree in the columns ``within``.  Rows stand in a fixed pseudo-random order: by
    a hash of ``order``, then by ``order``.  The leading bits of the hash deal rows
    into ranges; totals of the ranges are summed first and each range is then
    summed on its own, so no task holds more than one range however many rows a
    group has.  Rows equal in ``order`` are interchangeable.
    """
    keys = {f"_key{i}": c for i, c in enumerate(order)}
    hashed = F.xxhash64(*order)
    dealt = rows.withColumns({"_hash": hashed, "_range": F.shiftrightunsigned(hashed, 64 - _BUCKETS)} | keys
                             | {f"_{a}": c.cast("long") for a, c in amounts.items()})
    ranges = dealt.groupBy(*within, "_range").agg(*(F.sum(f"_{a}").alias(f"_{a}") for a in amounts))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*within)
    starts = ranges.select(
        *(F.col(c).alias(f"_of_{c}") for c in within), F.col("_range").alias("_start"),
        *(F.coalesce(F.sum(f"_{a}").over(earlier), F.lit(0)).alias(f"_{a}_start") for a in amounts),
        *(F.sum(f"_{a}").over(every).alias(f"{a}_total") for a in amounts))
    inside = (Window.partitionBy(*within, "_range").orderBy("_hash", *keys)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = dealt.withColumns({f"_{a}_inside": F.coalesce(F.sum(f"_{a}").over(inside), F.lit(0)) for a in amounts})
    same = F.col("_range") == F.col("_start")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (summed.join(starts, same)
            .withColumns({f"{a}_before": F.col(f"_{a}_start") + F.col(f"_{a}_inside") for a in amounts})
            .select(*rows.columns, *(f"{a}_{x}" for a in amounts for x in ("before", "total"))))
