"""Names of terms, and where texts mention them.

A text's name is its words, lower-cased and joined by single blanks; a word is a longest
run of letters, marks and numbers.  So case, punctuation and white space don't matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.session import ensure_checkpoint_dir

#: Bits of the table that tells which names may exist, whatever their number.
NAME_BITS = 1 << 27


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def term_names(terms: DataFrame, synonyms: DataFrame) -> DataFrame:
    """The distinct (``id``, ``name``) that stored terms bear by their label and synonyms, with ``n_words``."""
    texts = terms.select("id", F.col("label").alias("text")).union(
        synonyms.select(F.col("term_pk").alias("id"), "synonym").join(terms.select("id"), "id", "left_semi"))
    named = texts.select("id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return named.select("id", F.array_join("words", " ").alias("name"), F.size("words").alias("n_words")).distinct()


def _maybe_named(windows: DataFrame, names: DataFrame) -> DataFrame:
    """``windows`` without most of those whose ``name`` is not in ``names``; none that is gets lost."""
    slot = F.xxhash64("name").bitwiseAND(F.lit(NAME_BITS - 1)).alias("slot")
    bits = names.select(slot).groupBy(F.expr("slot div 64").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).checkpoint()
    return (windows.select("*", slot).join(F.broadcast(bits), F.expr("slot div 64 = place"))
            .where("getbit(bits, cast(slot % 64 as int)) = 1").select(*windows.columns))


def description_mentions(terms: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Names of other terms that stand in a term's description as whole words.

    Every window of words as long as some name is looked up in the names.  A small table of bits
    drops nearly all windows that are no name before anything is shuffled.  The others are counted
    per description first, and each name is one row with its number of terms, so a name that
    many terms bear or many descriptions mention meets each description once.
    """
    ensure_checkpoint_dir(terms.sparkSession)
    names = term_names(terms, synonyms).checkpoint()
    lengths = sorted(r[0] for r in names.select("n_words").distinct().collect())
    described = terms.select("id", "term_id", words(F.col("description")).alias("words")).where(F.size("words") > 0)
    windows = described.select("id", "term_id", "words", F.explode(F.lit(lengths).cast("array<int>")).alias("n")).where(
        "size(words) >= n").select("id", "term_id", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("n") + 1), lambda i: F.array_join(F.slice("words", i, F.col("n")), " "))).alias("name"))
    counted = _maybe_named(windows, names).groupBy("id", "term_id", "name").agg(F.count("*").alias("n_mentions"))
    borne = names.groupBy("name").agg(F.count("*").alias("n_terms"))
    return (counted.join(borne, "name").join(names.select("id", "name"), ["id", "name"], "left_anti")
            .select("id", "term_id", "name", "n_mentions", "n_terms"))
