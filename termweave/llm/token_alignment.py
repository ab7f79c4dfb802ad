"""Align the tokens of two tokenizers, to carry probabilities or labels from one to the other.

Both tokenizers spell the same bytes.  Where a token of each ends at the same byte, the
text can be cut; the tokens between two cuts form a group.  The last tokens of a group
end together and are linked.  How often two ids are linked in the whole corpus tells
which id of the one vocabulary stands best for an id of the other.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.tokens import Remembered, Tokenizer

#: A stretch of text up to the next space after another character.  No token spans such a place.
STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
#: Stretches that a worker remembers.
_MOST = 400_000
#: Texts that a task returns at once.
_ROWS = 200
#: How a worker opens a tokenizer: a function of tokens.py, and the path of the file.
Source = tuple[Callable[[str], Tokenizer], str]


def align(a_sizes: list[int], b_sizes: list[int]) -> list[tuple[int, int]]:
    """How many tokens of either tokenizer precede each cut, from the number of bytes of their tokens."""
    a_ends = dict(zip(accumulate(a_sizes), count(1)))
    b_ends = dict(zip(accumulate(b_sizes), count(1)))
    return [(a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())]


@cache
def possible_links(a_source: Source, b_source: Source) -> dict[tuple[int, int], int]:
    """A number for each pair of ids that can end together.

    The shorter of two such tokens is the end of the longer one.  So there are hardly
    more pairs than bytes in both vocabularies, however large the corpus.
    """
    a, b = (load(path).spelled for load, path in (a_source, b_source))
    a_ids, b_ids = defaultdict(list), defaultdict(list)
    for entries, ids in ((a, a_ids), (b, b_ids)):
        for i, spelled in enumerate(entries):
            ids[spelled].append(i)
    pairs = {(i, j): None for i, entry in enumerate(a) for k in range(len(entry)) for j in b_ids.get(entry[k:], ())}
    pairs |= {(i, j): None for j, entry in enumerate(b) for k in range(len(entry)) for i in a_ids.get(entry[k:], ())}
    return dict(zip(pairs, count()))


@cache
def _stretches(a_source: Source, b_source: Source) -> Remembered:
    """Per stretch its groups as text, the tokens of either tokenizer and the numbers of its links.

    None for a stretch that a tokenizer spells otherwise.
    """
    (a_encode, a_spelled), (b_encode, b_spelled) = (load(path) for load, path in (a_source, b_source))
    number = possible_links(a_source, b_source)

    def one(text: str, a: list[int], b: list[int]) -> tuple[str, int, int, bytes] | None:
        a_bytes, b_bytes = [a_spelled[i] for i in a], [b_spelled[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text.encode():
            return None
        groups, links, i, j = [], [], 0, 0
        for k, m in align(map(len, a_bytes), map(len, b_bytes)):
            groups.append(f"{a[i] if k == i + 1 else ','.join(map(str, a[i:k]))}|"
                          f"{b[j] if m == j + 1 else ','.join(map(str, b[j:m]))}")
            links.append(number[a[k - 1], b[m - 1]])
            i, j = k, m
        return ";".join(groups), len(a), len(b), np.array(links, np.int32).tobytes()

    return Remembered(lambda new: map(one, new, a_encode(new), b_encode(new)), _MOST)


def align_tokenizers(docs: DataFrame, a_source: Source, b_source: Source) -> DataFrame:
    """Per document ``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links``.

    Needs ``doc_id`` and ``text``; other columns are left out.  The sources open the two
    tokenizers in a worker.  ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds
    the number (see possible_links) of the pair that ends each group.  A text that is null
    or empty, or that a tokenizer spells otherwise, has no tokens.  One text at a time is
    worked on, whatever its length.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _stretches(a_source, b_source)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                rows = []
                for text in part.column("text"):
                    stretches = known.of(STRETCH.findall(" " + text.as_py())) if text.as_py() else [None]
                    if None in stretches:
                        rows.append(("", 0, 0, b""))
                    else:
                        groups, n_a, n_b, links = zip(*stretches)
                        rows.append((";".join(groups), sum(n_a), sum(n_b), b"".join(links)))
                groups, n_a, n_b, links = zip(*rows)
                ends = np.cumsum([0, *(len(x) // 4 for x in links)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int32)))],
                    ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, groups string, links array<int>")


def weigh_links(aligned: DataFrame, a_source: Source, b_source: Source) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is how often it is linked in all rows.  ``count_sum`` adds up the counts of
    a row's links, and ``n_best`` counts the links whose pair no other pair with the same
    second id beats, ties included.  Reads ``links`` twice, so the input should be a written table.
    """
    number = possible_links(a_source, b_source)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("links").flatten(), minlength=len(total))
        link = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(link.astype(np.int32)), pa.array(total[link])], ["link", "n"])

    # One row per possible link at most, which the vocabularies bound.
    found = aligned.select("links").mapInArrow(tally, "link int, n long").groupBy("link").agg(F.sum("n")).toArrow()
    counts, b_ids = np.zeros(len(number), np.int64), np.array([b for _, b in number])
    counts[found["link"]] = found.columns[1]
    most = np.zeros(b_ids.max() + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[b_ids]))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            ends = np.cumsum([0, *links.value_lengths().to_pylist()])
            sums = (np.diff(np.concatenate([[0], np.cumsum(of[links.flatten()], dtype=np.int64)])[ends]) for of in shared.value)
            count_sum, n_best = map(pa.array, sums)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.diff(ends)), n_best, count_sum],
                                             [*kept, "n_links", "n_best", "count_sum"])

    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(kept).schema
    for c in ("n_links", "n_best", "count_sum"):
        schema = schema.add(c, "long")
    return aligned.mapInArrow(weighed, schema)
