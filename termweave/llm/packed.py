"""Word hashes of many documents as arrays, and their exchange between tasks in packed form.

One row per word or window would cost more than the text itself.  So each task
sends, for each bucket of hash values, one row that holds the arrays of all its
documents, and a bucket is searched as arrays too.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Words that a task handles at once.
CHUNK_WORDS = 1_500_000
#: Text whose windows one bucket holds, about 2 million words.
BUCKET_BYTES = 12_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS = ("bucket int, known boolean, hashes binary, marks binary, ids binary, tags binary, counts binary, "
         "places binary")
_HITS = "part int, ids binary, tags binary, places binary"


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text as UTF-8, split at ASCII white space; ``lower`` changes A-Z only."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words, from the hashes of the words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= _MULTIPLIER
        out += hashes[k:k + n]
    out ^= out >> np.uint64(31)
    out *= _MULTIPLIER
    return out ^ (out >> np.uint64(29))


def with_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_id`` and ``_tag``, which tell apart rows that share a doc_id but not a text."""
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "_tag": F.hash(text)})


def chunks(batches: Iterable[pa.RecordBatch], lower: bool = False) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Documents in chunks of about CHUNK_WORDS: their other columns, sizes, and joined word hashes."""
    rows, parts, n = [], [], 0
    for batch in batches:
        names = batch.schema.names
        texts = batch.column(names.index("text"))
        others = zip(range(batch.num_rows), *(batch.column(i).to_pylist() for i, c in enumerate(names) if c != "text"))
        for text, other in zip(texts, others):
            hashed = hash_words(split_words(text.as_py(), lower))
            rows.append(other[1:])
            parts.append(hashed)
            n += len(hashed)
            if n >= CHUNK_WORDS:
                yield rows, np.array([len(p) for p in parts]), np.concatenate(parts)
                rows, parts, n = [], [], 0
    if rows:
        yield rows, np.array([len(p) for p in parts]), np.concatenate(parts)


def window_places(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For joined documents: start of each window that lies in one document, its document, its place there."""
    fits = np.maximum(sizes - width + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), fits)
    place = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
    return (np.cumsum(sizes) - sizes)[owner] + place, owner, place.astype(np.int32)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, byte by byte, so that equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T).tobytes()


def _values(planes: bytes, width: int, kind: type) -> np.ndarray:
    n = len(planes) // width
    out = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, n).T
    return out.view(kind).ravel()


def _ids(steps: bytes) -> np.ndarray:
    """Ids from the steps between them, which are mostly short in a stored table."""
    return np.cumsum(_values(steps, 8, np.int64))


def _packed(bucket: int, known: bool, hashes, marks, owner, places, ids, tags, hash_bytes: int) -> tuple:
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    docs = owner[starts]
    counts = np.diff(starts, append=len(owner)).astype(np.uint32)
    return (bucket, known, b"" if known else _planes(hashes, hash_bytes), b"" if known else np.packbits(marks).tobytes(),
            _planes(np.diff(ids[docs], prepend=0), 8), tags[docs].tobytes(), _planes(counts, 4), _planes(places, 4))


def pack_windows(keys: list[tuple], hashes: np.ndarray, marks: np.ndarray, owner: np.ndarray, places: np.ndarray,
                 buckets: int, hash_bytes: int) -> Iterator[tuple]:
    """Rows of a chunk for the buckets.

    What repeats within the chunk is known already: those places travel as ``known``,
    and the bucket gets one copy without a place, so a window that is everywhere sends
    each bucket one entry per chunk.
    """
    if not len(hashes):
        return
    ids, tags = np.array([k[0] for k in keys], np.int64), np.array([k[1] for k in keys], np.int32)
    order = np.argsort(hashes, kind="stable")
    first = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    starts = np.flatnonzero(first)
    many = np.repeat(np.diff(starts, append=len(order)) > 1, np.diff(starts, append=len(order)))
    repeated = np.zeros(len(order), bool)
    repeated[order[many]] = True
    marks = marks.copy()
    marks[order[starts]] = np.logical_or.reduceat(marks[order], starts)
    if repeated.any():
        yield _packed(int(ids[0] % buckets), True, hashes, marks, owner[repeated], places[repeated], ids, tags, 0)
    sent = np.sort(order[starts])
    bucket = ((hashes[sent] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    places = np.where(repeated, np.int32(-1), places)
    for b in np.flatnonzero(np.diff(cuts)):
        at = sent[by_bucket[cuts[b]:cuts[b + 1]]]
        yield _packed(int(b), False, hashes[at], marks[at], owner[at], places[at], ids, tags, hash_bytes)


def to_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of at most ``size`` rows."""
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _found(table: pa.Table, hash_bytes: int, parts: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Places of a bucket whose hash occurs twice or more and is marked somewhere, packed for parts of the documents."""
    rows = [dict(zip(table.column_names, r)) for r in zip(*(c.to_pylist() for c in table.columns))]
    rows.sort(key=lambda r: r["known"])
    sought = [r for r in rows if not r["known"]]
    places = np.concatenate([_values(r["places"], 4, np.int32) for r in rows])
    counts = [_values(r["counts"], 4, np.uint32) for r in rows]
    ids = np.concatenate([np.repeat(_ids(r["ids"]), n) for r, n in zip(rows, counts)])
    tags = np.concatenate([np.repeat(np.frombuffer(r["tags"], np.int32), n) for r, n in zip(rows, counts)])
    hit = np.ones(len(places), bool)
    if sought:
        hashes = np.concatenate([_values(r["hashes"], hash_bytes, np.uint64) for r in sought])
        marks = np.concatenate([np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=len(r["hashes"]) // hash_bytes)
                                for r in sought]).astype(bool)
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
        lengths = np.diff(starts, append=len(order))
        hit[order] = np.repeat((lengths > 1) & np.logical_or.reduceat(marks[order], starts), lengths)
    hit &= places >= 0
    ids, tags, places = ids[hit], tags[hit], places[hit]
    part = (ids.view(np.uint64) * _MULTIPLIER >> np.uint64(33)).astype(np.int64) % parts
    for p in np.unique(part):
        own = part == p
        yield int(p), _planes(ids[own], 8), _planes(tags[own], 4), _planes(places[own], 4)


def _per_document(table: pa.Table) -> Iterator[tuple[int, int, list[bytes]]]:
    """All places of each document of a part."""
    ids, tags, places = (np.concatenate([_values(x, width, kind) for x in table.column(c).to_pylist()])
                         for c, width, kind in (("ids", 8, np.int64), ("tags", 4, np.int32), ("places", 4, np.int32)))
    order = np.lexsort((tags, ids))
    ids, tags, places = ids[order], tags[order], places[order]
    starts = np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(tags, prepend=~tags[:1]) != 0))
    for s, e in zip(starts, [*starts[1:], len(ids)]):
        yield int(ids[s]), int(tags[s]), [places[s:e].tobytes()]


def count_buckets(docs: DataFrame) -> int:
    """Buckets for the windows of all texts: one per shuffle partition, and more where they would hold over BUCKET_BYTES of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def repeated_places(docs: DataFrame, windows: Callable[[Iterator[pa.RecordBatch], int], Iterator[tuple]],
                    hash_bytes: int, buckets: int) -> DataFrame:
    """Per document the places whose window hash occurs elsewhere too, as ``places`` (lists of int32 arrays).

    ``windows`` turns batches of documents into rows of pack_windows.  Fewer buckets take less
    room, as each names its documents.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *(
        (c, pa.binary()) for c in ("hashes", "marks", "ids", "tags", "counts", "places"))])
    hit_schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("ids", "tags", "places"))])
    doc_schema = pa.schema([("_id", pa.int64()), ("_tag", pa.int32()), ("places", pa.list_(pa.binary()))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(windows(batches, buckets), row_schema)

    def search(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(to_batches(_found(table, hash_bytes, parts), hit_schema), hit_schema)

    def gather(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(to_batches(_per_document(table), doc_schema, 5000), doc_schema)

    return (docs.mapInArrow(send, _ROWS).groupBy("bucket").applyInArrow(search, _HITS)
            .groupBy("part").applyInArrow(gather, "_id long, _tag int, places array<binary>"))


def deal_to_buckets(hashes: np.ndarray, marks: np.ndarray, owner: np.ndarray, ids: np.ndarray, tags: np.ndarray,
                    buckets: int, hash_bytes: int, amounts: np.ndarray | None = None) -> Iterator[tuple]:
    """Rows of a chunk for the buckets: bucket, hashes, marks, ids, tags, counts, and int32 amounts if given."""
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[b]:cuts[b + 1]]
        own = np.zeros(0, np.int32) if amounts is None else amounts[at]
        row = _packed(int(b), False, hashes[at], marks[at], owner[at], own, ids, tags, hash_bytes)
        yield row[:1] + row[2:7 if amounts is None else 8]


def unpack_amounts(table: pa.Table) -> np.ndarray:
    return np.concatenate([_values(a, 4, np.int32) for a in table.column("amounts").to_pylist()])


def unpack_bucket(table: pa.Table, hash_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a bucket that deal_to_buckets filled: hashes, marks, ids, tags."""
    parts = []
    for hashes, marks, ids, tags, counts in zip(*(table.column(c).to_pylist() for c in
                                                  ("hashes", "marks", "ids", "tags", "counts"))):
        counts = _values(counts, 4, np.uint32)
        parts.append((_values(hashes, hash_bytes, np.uint64),
                      np.unpackbits(np.frombuffer(marks, np.uint8), count=len(hashes) // hash_bytes).astype(bool),
                      np.repeat(_ids(ids), counts), np.repeat(np.frombuffer(tags, np.int32), counts)))
    return tuple(map(np.concatenate, zip(*parts)))
