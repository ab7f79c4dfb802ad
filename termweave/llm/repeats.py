"""Remove passages that occur more than once in a corpus, word for word.

Each document is cut into reference blocks that do not overlap, and every rolling
window of a block's width, in every document, probes the index of blocks.  A repeat
of PASSAGE_WORDS words holds a whole block wherever the blocks begin, so no repeat
is missed.  Hits are then extended: of the passages around a hit, those whose word
sequence starts elsewhere too are joined into maximal exact repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.key_filter import KEY, split_by_keys
from termweave.llm.packed import (chunks, count_buckets, hash_windows, pack_windows, repeated_places, split_words,
                                  to_batches, window_places, with_key)
from termweave.session import ensure_checkpoint_dir

PASSAGE_WORDS = 35
BLOCK_WORDS = (PASSAGE_WORDS + 1) // 2
#: Bytes sent of a block's hash (its bucket tells more) and of a passage's.  Blocks only propose.
BLOCK_HASH_BYTES = 5
PASSAGE_HASH_BYTES = 8


def _probe_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple]:
    for keys, sizes, hashes in chunks(batches):
        starts, owner, places = window_places(sizes, BLOCK_WORDS)
        probes = hash_windows(hashes, BLOCK_WORDS)[starts]
        yield from pack_windows(keys, probes, places % BLOCK_WORDS == 0, owner, places, buckets, BLOCK_HASH_BYTES)


def _covered(places: list[bytes] | None, size: int, before: int, after: int) -> np.ndarray:
    """Which of ``size`` positions lie from ``before`` ahead of a place to ``after`` behind it (exclusive)."""
    edges = np.zeros(size + 1, np.int64)
    if places and size > 0:
        at = np.frombuffer(b"".join(places), np.int32)
        np.add.at(edges, np.clip(at - before, 0, size), 1)
        np.add.at(edges, np.clip(at + after, 0, size), -1)
    return np.cumsum(edges)[:size] > 0


def _extend_hits(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple]:
    for keys, sizes, hashes in chunks(batches):
        starts, owner, places = window_places(sizes, PASSAGE_WORDS)
        fits = np.maximum(sizes - PASSAGE_WORDS + 1, 0)
        near = np.concatenate([_covered(k[2], n, PASSAGE_WORDS - BLOCK_WORDS, 1) for k, n in zip(keys, fits)])
        passages = hash_windows(hashes, PASSAGE_WORDS)[starts[near]]
        yield from pack_windows(keys, passages, np.ones(len(passages), bool), owner[near], places[near], buckets,
                                PASSAGE_HASH_BYTES)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text, places in zip(*batch.columns):
                words = split_words(text.as_py())
                gone = _covered(places.as_py(), len(words), 0, PASSAGE_WORDS)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                yield doc_id.as_py(), len(words), int(gone.sum()), kept.decode()
    return to_batches(rows(), schema, 1000)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) of each document.

    A word goes if a run of PASSAGE_WORDS words around it also starts elsewhere, in
    the same document or another; every copy goes.  Runs are judged on the input.
    Texts shorter than a run, null or empty ones lose nothing.  Repeated rows count as
    copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_key(docs.select("doc_id", "text"))
    buckets = count_buckets(keyed)
    hits = repeated_places(keyed.select(*KEY, "text"), _probe_blocks, BLOCK_HASH_BYTES, buckets).checkpoint()
    some, rest = split_by_keys(keyed, hits)
    # With doc_id this join moves the same columns as the last one, so Spark moves the texts once.
    near = some.join(hits, KEY).select(*KEY, "places", "doc_id", "text")
    repeats = repeated_places(near, _extend_hits, PASSAGE_HASH_BYTES, buckets)
    found = some.join(repeats, KEY, "left").select("doc_id", "text", "places")
    return found.union(rest.select("doc_id", "text", F.lit(None).cast("array<binary>"))).mapInArrow(
        _keep_rest, "doc_id long, n_words long, n_removed long, kept string")
