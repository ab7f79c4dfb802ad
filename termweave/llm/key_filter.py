"""Tell which documents a list of keys may name, so that only their texts move between tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["_id", "_tag"]
#: Bits of the table of keys, whatever the size of the corpus: 2 MB, and a few million keys leave most bits unset.
BITS = 1 << 24


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that ``keys`` may name, and those that it surely does not.

    Both have the columns KEY.  A key sets one bit of a table that every task gets; other keys
    may share the bit, so the first part still needs a join with ``keys``.
    """
    bit = F.pmod(F.xxhash64(*KEY), F.lit(BITS))
    placed = lambda df: df.withColumns({"_long": F.shiftright(bit, 6).cast("int"), "_bit": F.pmod(bit, F.lit(64)).cast("int")})
    table = placed(keys.select(*KEY)).groupBy("_long").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_set")).checkpoint()
    marked = placed(docs).join(F.broadcast(table), "_long", "left")
    named = F.coalesce(F.getbit("_set", "_bit"), F.lit(0)) == 1
    return marked.where(named).select(docs.columns), marked.where(~named).select(docs.columns)
