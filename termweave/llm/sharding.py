"""Deal documents into shards of near-equal byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.columns import boxed, running_totals, unboxed


def byte_size(text: str = "text"):
    """UTF-8 bytes of the text and one byte for its end; a null text has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    Documents stand in one fixed pseudo-random order.  Prefix sums of their sizes are
    cut at equal targets, so each shard is a contiguous stretch of that order and
    shards differ by less than one document's size.  A document that spans a cut
    goes where its middle lies.  Null and repeated keys are ordinary rows; rows with
    the same key and size may swap places.  An empty table gives an empty result.
    With fewer documents than shards, or one larger than a whole target, some shards
    stay empty.  Columns of the input are kept, but for ``shard`` and ``slot``, which are replaced.
    """
    placed = running_totals(boxed(docs, _of=F.col(key), _bytes=F.col(size)), {"_bytes": F.col("_bytes"), "_row": F.lit(1)},
                            [F.col("_of"), F.col("_bytes")])
    middle = F.col("_bytes_before") * 2 + F.col("_bytes")
    cut = F.least(F.lit(shards - 1), F.floor(middle * shards / (F.col("_bytes_total") * 2)).cast("int"))
    placed = placed.withColumn("shard", cut)
    first = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min("_row_before").alias("_first"))
    return (placed.join(first, F.col("shard") == F.col("_shard"))
            .select(*unboxed(docs, shard=F.col("shard"), slot=F.col("_row_before") - F.col("_first"))))
