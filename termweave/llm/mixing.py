"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source form one stream, cut into blocks.  A source's target gives
the number of slots it fills.  Slots are dealt to output shards at random, which
makes the counts of each source over the shards a multinomial draw.  Slot numbers
run through the source's blocks in the order of a pseudo-random permutation, with
another permutation for each pass over the source, and meet the blocks in a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.columns import boxed, count_words, running_totals, unboxed, words

BLOCK_WORDS = 256
MOST_PASSES = 3
#: Primes for the permutations; one that divides a source's block count is skipped.
PRIMES = (1000003, 1299709, 1500007, 1750009, 2000003, 2250011, 2500009, 2750159, 3000017)


def source_targets(docs: DataFrame) -> DataFrame:
    """One row per source: its number, size, target, blocks and slots, from ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share all
    sizes.  No target exceeds MOST_PASSES times the source's size; what lies above is
    shared among the others by weight.
    """
    everyone = Window.partitionBy()
    sized = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sized.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    ranked = ranked.withColumns({"weight": F.col("source_no") % 3 + 1, "most": F.col("source_size") * MOST_PASSES})
    # The capped sources are those with the least room for their weight; the level is the share of weight 1.
    tightest = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = ranked.withColumns({"level": level, "place": F.row_number().over(tightest)})
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    target = F.least(F.col("most").cast("double"), F.min(fits).over(everyone)["level"] * F.col("weight"))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.least(blocks * MOST_PASSES, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    return (leveled.withColumn("target", target)
            .withColumns({"blocks": blocks, "slots": F.when(F.col("source_size") > 0, slots).otherwise(0)})
            .select("source", "source_no", "source_size", "target", "blocks", "slots"))


def measure(docs: DataFrame) -> DataFrame:
    """Add ``size`` in words, and ``text_hash``, which settles the order of rows that share a doc_id."""
    return docs.withColumns({"size": count_words(F.col("text")), "text_hash": F.xxhash64("text")})


def place_documents(measured: DataFrame) -> DataFrame:
    """Documents with their source's figures and their place in the source's stream."""
    sources = source_targets(measured).withColumnRenamed("source", "_source")
    joined = measured.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return running_totals(joined, {"word": F.col("size"), "row": F.lit(1)},
                          [F.col("doc_id"), F.col("size"), F.col("text_hash")], within=["source_no"])


def cut_pieces(placed: DataFrame) -> DataFrame:
    """The stretch of each document that lies in each block; one empty piece for an empty document."""
    last = F.greatest(F.col("word_before"), F.col("word_before") + F.col("size") - 1)
    block = F.explode(F.sequence(F.floor(F.col("word_before") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS)))
    start = F.greatest(F.col("word_before"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("word_before") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return placed.withColumn("block", block).withColumns(
        {"first_word": start - F.col("word_before"), "piece_words": F.greatest(end - start, F.lit(0))})


def draw_slots(pieces: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """The mix as slots: source, pass over the source, block and output shard."""
    numbers = pieces.where("blocks > 0").select("source_no", "block", "blocks", "slots").distinct()
    turn = F.explode(F.filter(F.array(*(F.lit(i) for i in range(MOST_PASSES))),
                              lambda i: F.col("block") + i * F.col("blocks") < F.col("slots")))
    primes = F.filter(F.array(*(F.lit(p).cast("long") for p in PRIMES)), lambda p: F.col("blocks") % p != 0)
    chosen = F.pmod(F.xxhash64(F.lit(seed), "source_no", "turn"), F.size(primes)).cast("int")
    shift = F.pmod(F.xxhash64("source_no", "turn", F.lit(seed)), F.col("blocks"))
    shuffled = (F.col("block") * F.get(primes, chosen) + shift) % F.col("blocks")
    shard = F.pmod(F.xxhash64("source_no", "turn", "block", F.lit(seed)), F.lit(shards)).cast("int")
    return (numbers.withColumn("turn", turn)
            .select("source_no", "turn", shuffled.alias("block"), shard.alias("shard")))


def words_taken(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``.  Null and empty texts have size 0 and
    are never taken.  Repeated rows count as documents of their own.
    """
    keep = ["doc_id", "size", "source_size", "target", "source_no", "row_before"]
    placed = place_documents(measure(docs.select("doc_id", "source", "text")).drop("text"))
    pieces = cut_pieces(placed)
    times = draw_slots(pieces, shards).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    taken = F.sum(F.col("piece_words") * F.coalesce("times", F.lit(0)))
    return (pieces.join(times, ["source_no", "block"], "left").groupBy(*keep).agg(taken.alias("taken"))
            .drop("source_no", "row_before"))


def sources_per_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The draw for each output shard: ``shard``, ``source``, and how many ``slots`` and ``words`` of it the shard gets.

    Sources without a slot in a shard have no row.  Over all shards the words are those that the mix takes.
    """
    pieces = cut_pieces(place_documents(measure(docs.select("doc_id", "source", "text")).drop("text")))
    blocks = pieces.groupBy("source", "source_no", "block").agg(F.sum("piece_words").alias("words"))
    return (draw_slots(pieces, shards).join(blocks, ["source_no", "block"]).groupBy("shard", "source")
            .agg(F.count(F.lit(1)).alias("slots"), F.sum("words").alias("words")))


def mix_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document gives one row for each pass that takes some of it.  Where a pass takes
    all of it, the text is unchanged; else it is the taken words, joined by spaces.
    ``n_chars``, where present, is set to the new length.  Other columns are kept, whatever their names.
    """
    measured = measure(boxed(docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")))
    placed = place_documents(measured)
    pieces = cut_pieces(place_documents(measured.select("doc_id", "source", "size", "text_hash")))
    spans = (pieces.join(draw_slots(pieces, shards), ["source_no", "block"])
             .groupBy("source_no", "row_before", "turn")
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "piece_words"))).alias("_spans"),
                  F.sum("piece_words").alias("_taken")))
    part = F.transform(F.array(words(F.col("text"))), lambda all_words: F.array_join(F.flatten(F.transform(
        "_spans", lambda s: F.slice(all_words, (s["first_word"] + 1).cast("int"), s["piece_words"].cast("int")))), " "))[0]
    mixed = placed.join(spans, ["source_no", "row_before"]).where("_taken > 0").withColumn(
        "text", F.when(F.col("_taken") == F.col("size"), F.col("text")).otherwise(part))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*unboxed(docs, **new))
