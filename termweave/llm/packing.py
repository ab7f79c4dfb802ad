"""Pack examples of tokens into training sequences with limits on several quantities at once.

A sequence holds at most so many tokens, segments (pieces of examples, each of which
attends to itself only) and tokens that bear loss.  Examples differ in all three: a chat
with a long prompt has few tokens to learn from, short answers fill up the segments.  So
the next example is the one whose needs point the same way as the room that is left: of
those that fit, the one with the largest dot product.  What none fits is filled by a cut.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.packed import to_batches
from termweave.llm.tokens import Remembered

#: Examples that a task chooses from.
_WAITING = 512
#: Words that a worker remembers.
_MOST = 1_000_000


class Limits(NamedTuple):
    """The most that a sequence holds."""
    tokens: int = 2048
    segments: int = 128
    learned: int = 2048


@cache
def _words(path: str) -> Remembered:
    import tokenizers

    loaded = tokenizers.Tokenizer.from_file(path)
    return Remembered(lambda new: (np.array(e.ids, "<u4").tobytes() for e in loaded.encode_batch_fast(
        [w.decode() for w in new], add_special_tokens=False)), _MOST)


def encode_documents(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of each document: its token ids and ``end_id``, as little-endian unsigned 32-bit numbers.

    Needs ``doc_id`` and ``text``.  The tokenizer at ``path`` must drop white space, so that
    it encodes a text word by word.  A null text is empty and has only the end.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _words(path)
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
        yield from to_batches(((doc_id.as_py(), b"".join([*known.of((text.as_py() or "").encode().split()), end]))
                               for batch in batches for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


class _Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of an example, of which those from ``learn`` on bear loss."""
    doc_id: int | None
    ids: bytes
    learn: int
    start: int
    end: int

    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.learn))


def _without_padding(sequence: list[_Piece], limits: Limits) -> tuple[list[_Piece], list[_Piece]]:
    """The sequence cut to a length that needs no padding, and what that leaves over."""
    size = sum(p.end - p.start for p in sequence)
    spare, left = 0 if size == limits.tokens else size - (1 << size.bit_length() - 1), []
    while spare:
        last = sequence.pop()
        cut = max(last.start, last.end - spare)
        left.append(last._replace(start=cut))
        spare -= last.end - cut
        if cut > last.start:
            sequence.append(last._replace(end=cut))
    return sequence, left


def pack(examples: Iterator[_Piece], limits: Limits) -> Iterator[list[_Piece]]:
    """Sequences that hold every token of the examples once, each full or a power of two long."""
    most = np.array(limits, float)
    waiting: list[_Piece] = []
    needs = np.zeros((0, 3))

    def put(pieces: list[_Piece]) -> None:
        nonlocal needs
        waiting.extend(pieces)
        needs = np.concatenate([needs, np.array([p.needs() for p in pieces], float).reshape(-1, 3)])

    def take(i: int) -> _Piece:
        """Take out one piece; the last one moves to its place."""
        nonlocal needs
        piece, waiting[i] = waiting[i], waiting[-1]
        waiting.pop()
        needs[i] = needs[-1]
        needs = needs[:-1]
        return piece

    while True:
        put([p for _, p in zip(range(_WAITING - len(waiting)), examples)])
        if not waiting:
            return
        sequence, room = [], most.copy()
        while waiting and room[0] and room[1]:
            fits = (needs <= room).all(axis=1)
            if fits.any():
                piece = take(int(np.where(fits, needs @ (room / most ** 2), -1).argmax()))
            else:
                # Of each piece, the tokens before its loss begins and those that the room for loss allows.
                cuts = np.minimum(needs[:, 0] - needs[:, 2] + room[2], room[0])
                i = int(cuts.argmax())
                if not cuts[i]:
                    break
                whole = take(i)
                piece = whole._replace(end=whole.start + int(cuts[i]))
                put([whole._replace(start=piece.end)])
            sequence.append(piece)
            room -= piece.needs()
        sequence, left = _without_padding(sequence, limits)
        put(left)
        yield sequence


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The pieces of all examples: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Needs ``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers).  With a column
    ``learn_from``, tokens before that place in an example bear no loss; without it, or where
    it is null, all do.  Other columns are left out, and rows without ids give no piece.

    Sequences are filled one after another from what a task reads, out of a bounded number of
    waiting examples, so nothing is shuffled.  An example is cut where no other fits.  A sequence
    that can't be filled is cut down to a power of two, a length that needs no padding.
    Sequence numbers are unique, and the same whenever the input is split the same way.
    """
    if any(limit < 1 for limit in limits):
        raise ValueError(f"every limit must be at least 1: {limits}")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for doc_id, ids, learn in zip(*batch.columns):
                raw = ids.as_py()
                if raw:
                    yield _Piece(doc_id.as_py(), raw, learn.as_py(), 0, len(raw) // 4)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> Iterator[tuple]:
            first = TaskContext.get().partitionId() << 33
            for number, sequence in enumerate(pack(read(batches), limits), first):
                offset = 0
                for p in sequence:
                    yield (p.doc_id, p.start, p.end - p.start, p.ids[4 * p.start:4 * p.end], len(p.ids) // 4, number, offset)
                    offset += p.end - p.start
        return to_batches(out(), schema, 1000)

    learn = F.coalesce("learn_from", F.lit(0)) if "learn_from" in examples.columns else F.lit(0)
    return examples.select(F.col("doc_id").cast("long"), "ids", learn.cast("long").alias("learn")).mapInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
