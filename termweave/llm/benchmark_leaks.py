"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers, units and names become typed placeholders.
Windows meet in a hash join, by their own words and, where enough of these are no
placeholders, by their template words.  Where they meet, the values behind the
placeholders are compared: a window counts if its values are the item's own, or those
that stand for the item's values in most of the copied stretch, else its likeness is chance.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from termweave.llm.columns import boxed, unboxed
from termweave.llm.packed import hash_windows, split_words, to_batches, with_key

WINDOW_WORDS = 5
#: A window needs as many words that are no placeholders to meet others by its template.
LEAST_PLAIN = 3
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: As many of an item's words in a row are a leak, whatever their share of the item.
RUN_WORDS = 13
#: Bits of the table that tells which windows may be in the benchmark, whatever the benchmark's size.
FILTER_BITS = 24
UNITS = set("""% $ € £ ° mm cm m km in ft mi g kg mg t lb oz l ml s ms min h hr hrs hours minutes seconds days weeks months
years km/h mph kw kwh w v a hz k c f usd eur dollars euros cents meters metres miles inches feet grams kilograms pounds
liters litres percent degrees""".encode().split())
_NUMBER = re.compile(rb"[-+(]?[$]?[0-9][0-9.,:/-]*%?[).,;:!?]*")
_TRIM = b".,;:!?\"'()[]"
# The low bits of a word's code.
_PLAIN, _NUMERIC, _CAPITAL, _UNIT, _ENDS = 0, 1, 2, 4, 8
_SLOTS = {1: np.uint64(11), 2: np.uint64(13), 4: np.uint64(17)}


class _Codes(dict):
    """Per word its hash, lower-cased and trimmed, with flags in the low four bits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        bare = word.strip(_TRIM) or word
        flags = _ENDS * word.endswith((b".", b"!", b"?", b":"))
        if _NUMBER.fullmatch(word):
            flags |= _NUMERIC
        elif bare.lower() in UNITS:
            flags |= _UNIT
        elif bare[:1].isupper() and not bare.isupper():
            flags |= _CAPITAL
        code = self[word] = xxh3_64_intdigest(bare.decode().lower()) & ~15 | flags
        return code


def template(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template words of coded words, and which are placeholders."""
    flags = codes & np.uint64(15)
    before = np.concatenate([[np.uint64(_ENDS)], flags[:-1]])[:len(flags)]
    words = codes & ~np.uint64(15)
    numeric = (flags & np.uint64(_NUMERIC)) > 0
    unit = ((flags & np.uint64(_UNIT)) > 0) & ((before & np.uint64(_NUMERIC)) > 0)
    name = ((flags & np.uint64(_CAPITAL)) > 0) & ((before & np.uint64(_ENDS)) == 0)
    for chosen, slot in ((numeric, 1), (name, 2), (unit, 4)):
        words[chosen] = _SLOTS[slot]
    return words, numeric | unit | name


def benchmark_windows(texts: DataFrame, keys: dict[str, str], sought=None) -> DataFrame:
    """Windows by their own words (``values`` null) and by their template (``values`` behind its placeholders).

    Besides ``window``, ``place`` and the key columns each has its ``width``, whether it ``fits`` a template, and how
    many ``windows`` and ``fitting`` ones its text has.  A text shorter than a window is one window.  With ``sought``, a
    broadcast bit table and the widths in the benchmark, windows of these widths are given that may be in the benchmark.
    """
    kinds = {"long": pa.int64(), "int": pa.int32()}
    schema = pa.schema([*((k, kinds[t]) for k, t in keys.items()), ("window", pa.int64()), ("place", pa.int32()),
                        ("width", pa.int32()), ("fits", pa.bool_()), ("windows", pa.int32()), ("fitting", pa.int32()),
                        ("values", pa.list_(pa.string()))])

    def among(windows: np.ndarray) -> np.ndarray:
        if sought is None:
            return np.ones(len(windows), bool)
        bit = (windows & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        return (sought.value[0][bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codes = _Codes()
        for batch in batches:
            for text, *key in zip(batch.column("text"), *(batch.column(k).to_pylist() for k in keys)):
                words = split_words(text.as_py())
                coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
                own = coded & ~np.uint64(15)
                for width in [min(len(words), WINDOW_WORDS)] if sought is None else sought.value[1]:
                    if not 0 < width <= len(words):
                        continue
                    windows = hash_windows(own, width)
                    if width < WINDOW_WORDS:
                        # Such an item is held or not; how often does not matter.
                        windows, places = np.unique(windows, return_index=True)
                        for i in np.flatnonzero(among(windows)).tolist():
                            yield *key, int(windows[i].view(np.int64)), int(places[i]), width, False, 1, 0, None
                        continue
                    plan, slots = template(coded)
                    filled = np.concatenate([[0], np.cumsum(slots)])
                    filled = filled[width:] - filled[:-width]
                    fits = filled <= WINDOW_WORDS - LEAST_PLAIN
                    totals = len(windows), int(fits.sum())
                    for i in np.flatnonzero(among(windows)).tolist():
                        yield *key, int(windows[i].view(np.int64)), i, width, bool(fits[i]), *totals, None
                    # Without placeholders the template is the words themselves.
                    windows = hash_windows(plan, width)
                    for i in np.flatnonzero(fits & (filled > 0) & among(windows)).tolist():
                        values = [words[j].strip(_TRIM).decode() for j in range(i, i + width) if slots[j]]
                        yield *key, int(windows[i].view(np.int64)), i, width, True, *totals, values

    ddl = ", ".join(f"{k} {t}" for k, t in keys.items())
    return texts.select("text", *keys).mapInArrow(
        lambda b: to_batches(rows(b), schema, 5000),
        f"{ddl}, window long, place int, width int, fits boolean, windows int, fitting int, values array<string>")


def _bit_table(items: DataFrame) -> tuple[np.ndarray, list[int]]:
    """One bit per possible low bits of a window hash, so that its size does not depend on the benchmark; and the widths."""
    byte = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = items.groupBy(F.shiftright(byte, 3).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), byte.bitwiseAND(7).cast("int"))).alias("bits"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("width"))).alias("widths")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.uint8)
    widths = int(np.bitwise_or.reduce(cells["widths"].to_numpy(np.int64)))
    return table, [width for width in range(1, WINDOW_WORDS + 1) if widths >> width & 1]


def longest_run(places: set[int]) -> int:
    """Words in the longest run of windows at consecutive places."""
    longest = run = 0
    for place in sorted(places):
        run = run + 1 if place - 1 in places else 1
        longest = max(longest, run)
    return longest and longest + WINDOW_WORDS - 1


def agreeing(met: list[dict]) -> tuple[list[int], list[int], bool, int]:
    """What one copied stretch holds of an item.

    The places that count, those of them that fit a template, whether any value differs, and the most equal words in a row.
    """
    equal = {window["item_place"] for window in met if window["values"] is None}
    filled = [window for window in met if window["values"] is not None]
    seen = defaultdict(Counter)
    for window in filled:
        for own, value in zip(window["item_values"], window["values"]):
            seen[own][value] += 1
    stands = {own: max(values, key=lambda v: (values[v], v == own, v)) for own, values in seen.items()}
    places = equal | {window["item_place"] for window in filled
                      if [stands[own] for own in window["item_values"]] == window["values"]}
    fitting = {window["item_place"] for window in met if window["item_fits"]} & places
    return sorted(places), sorted(fitting), any(window["item_place"] not in equal for window in filled), longest_run(equal)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with what ``agreeing`` tells in place of the windows that met."""
    kinds = {"places": pa.list_(pa.int32()), "fitting": pa.list_(pa.int32()), "differs": pa.bool_(), "run": pa.int32()}
    for batch in batches:
        judged = [agreeing(met) for met in batch.column("met").to_pylist()]
        others = batch.drop_columns(["met"])
        yield pa.RecordBatch.from_arrays(
            [*others.columns, *(pa.array([told[i] for told in judged], kind) for i, kind in enumerate(kinds.values()))],
            [*others.schema.names, *kinds])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaked items per document: ``doc_id``, ``item_id``, ``share`` of the item's windows, ``reworded``; and the row's key.

    Only documents with at least LEAST_SHARE of an item's windows appear, or of those that fit a template (``share`` is
    the larger of the two), or with RUN_WORDS of its words in a row.  ``reworded`` tells that values behind placeholders differ in the longest copied stretch.  An
    item of fewer than WINDOW_WORDS words is found where all its words follow each other.  Texts without words hold
    nothing and match nothing.  Repeated rows give repeated results; a repeated item counts as one if its text is the same.
    """
    items = benchmark_windows(benchmark.select("item_id", F.hash("text").alias("item_tag"), "text").distinct(),
                              {"item_id": "long", "item_tag": "int"})
    sought = docs.sparkSession.sparkContext.broadcast(_bit_table(items))
    keyed = with_key(docs.select("doc_id", "text"))
    probes = benchmark_windows(keyed, {"doc_id": "long", "_id": "long", "_tag": "int"}, sought)
    wanted = items.drop("width").withColumnsRenamed({c: f"item_{c}" for c in ("place", "fits", "windows", "fitting", "values")})
    stretch = ["doc_id", "_id", "_tag", "item_id", "item_tag", "item_windows", "item_fitting"]
    met = (probes.select("doc_id", "_id", "_tag", "window", "place", "values").join(wanted, "window")
           .groupBy(*stretch, (F.col("place") - F.col("item_place")).alias("shift"))
           .agg(F.collect_set(F.struct("item_place", "item_fits", "item_values", "values")).alias("met")).select(*stretch, "met"))
    judged = met.mapInArrow(_judge, ", ".join(f"{c} {t}" for c, t in met.drop("met").dtypes)
                            + ", places array<int>, fitting array<int>, differs boolean, run int")
    share = [F.try_divide(F.size(F.array_distinct(F.flatten(F.collect_list(held)))), F.col(total))
             for held, total in (("places", "item_windows"), ("fitting", "item_fitting"))]
    return (judged.groupBy(*stretch)
            .agg(F.greatest(*share).alias("share"), F.max_by("differs", F.size("places")).alias("reworded"),
                 F.max("run").alias("run"))
            .where((F.col("share") >= LEAST_SHARE) | (F.col("run") >= RUN_WORDS)).select("doc_id", "item_id", "share", "reworded", "_id", "_tag"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark).select("_id", "_tag").distinct()
    keyed = with_key(boxed(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    return keyed.join(leaks, ["_id", "_tag"], "left_anti").select(*unboxed(docs, text=F.col("text")))
