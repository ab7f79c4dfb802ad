"""Quality rules: a table of thresholds compiled into one projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.columns import boxed, let, unboxed, words

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a al als an and are as at au auf aus avec bei by como con dans das de del den der des die du ein eine el elle en er
es est et for from für have he ich il im in is ist it la las le les lo los mais mit ne nicht no not of on or ou par pas
plus por pour que qui s se sich sie sind son sont su sur that the this to un una und une von was with y zu zum
""".split()

#: Verdict of the rules: each ratio must lie between its bounds.
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", 0.0, 0.25),
    ("exclamations_per_word", 0.0, 0.5),
    ("stop_word_share", 0.02, 1.0),
    ("repeated_line_share", 0.0, 0.5),
)
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of WINDOW words that the text has twice or more."""
    starts = F.when(F.size(tokens) >= WINDOW, F.sequence(F.lit(1), F.size(tokens) - WINDOW + 1))
    hashes = F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                         lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))

    def twice(hashed: Column) -> Column:
        ordered = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = let(ordered, lambda o: F.transform(
            F.filter(F.transform(o, lambda x, k: F.struct(
                x["i"].alias("i"),
                (x["h"].eqNullSafe(F.get(o, k - 1)["h"]) | x["h"].eqNullSafe(F.get(o, k + 1)["h"])).alias("same"))),
                lambda x: x["same"]), lambda x: x["i"]))
        return let(F.sort_array(found), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(twice(h)))


def text_figures(text: Column) -> Column:
    """Counts that the rules need, as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.regexp_count(F.lower(text), F.lit(r"(?<![^\x20\x09-\x0D])(?:" + "|".join(STOP_WORDS)
                                            + r")(?=[.,;:!?]?+(?:[\x20\x09-\x0D]|$))")).cast("long").alias("n_stop_words"),
        repeated_words(w).cast("long").alias("n_repeat_words"))))


def verdicts() -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` from the figures in ``_f``."""
    n = F.greatest(F.col("_f.n_words"), F.lit(1))
    ratios = {
        "mean_word_length": F.col("_f.word_chars") / n,
        "symbols_per_word": F.col("_f.n_symbols") / n,
        "exclamations_per_word": F.col("_f.n_exclamations") / n,
        "stop_word_share": F.col("_f.n_stop_words") / n,
        "repeated_line_share": F.col("_f.n_dup_lines") / F.greatest(F.col("_f.n_lines"), F.lit(1)),
    }
    failed = ((F.col("_f.n_words") < FEWEST_WORDS)
              | (F.col("_f.n_repeat_words") * 100 > F.col("_f.n_words") * MOST_REPEATED_PERCENT))
    kept = ~failed
    for name, least, most in THRESHOLDS:
        kept = kept & ratios[name].between(least, most)
    return failed, kept


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to each document.

    ``base_failed``: fewer than FEWEST_WORDS words, or more than MOST_REPEATED_PERCENT
    of them in repeated windows.  ``kept``: not so, and every ratio of THRESHOLDS is
    within its bounds.  A null or empty text has no words, so it is not kept.  Columns
    of the input with the name of an added one are replaced.
    """
    failed, kept = verdicts()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return boxed(docs, _f=text_figures(F.col(text))).select(
        *unboxed(docs, **{c: F.col(f"_f.{c}") for c in counts}, base_failed=failed, kept=kept))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return boxed(docs, _f=text_figures(F.col("text"))).where(verdicts()[1]).select(*unboxed(docs))
