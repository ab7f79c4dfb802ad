"""A hidden Markov language model, trained and applied where the documents are.

The FREQUENT words with the most occurrences are symbols of their own.  All others
are grouped by their ending: the model gives the probability of the group, and the
word's count that of the word within its group, so every word has a probability and
no table of all words is ever in one place.  Each round of Baum-Welch adds up
expected counts over all training documents; the scaled forward recursion gives the
probability of a whole text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from termweave.llm.packed import deal_to_buckets, split_words, to_batches, unpack_amounts, unpack_bucket, with_key
from termweave.session import ensure_checkpoint_dir

STATES = 6
ROUNDS = 5
FREQUENT = 4096
#: Groups of rarer words; a power of two, kept in the low bits of a word's code.
GROUPS = 64
END = FREQUENT
SYMBOLS = FREQUENT + 1 + GROUPS
#: Columns that tell documents apart.
KEYS = ("_id", "_tag", "doc_id", "held_out")
KEY_FIELDS = [("_id", pa.int64()), ("_tag", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_())]
KEY_TYPES = "_id long, _tag int, doc_id long, held_out boolean"
#: Words of the corpus per bucket of codes; the number of buckets grows with the corpus.
BUCKET_WORDS = 4_000_000
#: Bytes sent of a rare word's code; its bucket tells the rest.
CODE_BYTES = 7
#: Words and positions that a task handles at once.
CHUNK_WORDS = 1_000_000
LATTICE = 200_000


class _Codes(dict):
    """Codes of words: a hash whose low bits tell the group of the word's ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        group = xxh3_64_intdigest(word.rstrip(b".,;:!?")[-2:]) % GROUPS
        code = self[word] = xxh3_64_intdigest(word) // GROUPS * GROUPS + group
        return code


def code_words(docs: DataFrame) -> DataFrame:
    """Each text as the codes of its distinct words and, per word, the place of its code among them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codes = _Codes()
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in KEYS))
            for text, key in zip(batch.column("text"), keys):
                words = split_words(text.as_py(), lower=True)
                distinct, places = np.unique(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), return_inverse=True)
                yield *key, len(words), distinct.tobytes(), places.astype(_place_type(len(distinct))).tobytes()

    schema = pa.schema([*KEY_FIELDS, ("n_words", pa.int64()), ("codes", pa.binary()), ("places", pa.binary())])
    return docs.mapInArrow(lambda b: to_batches(rows(b), schema, 1000), f"{KEY_TYPES}, n_words long, codes binary, places binary")


def _place_type(distinct: int) -> type:
    return np.uint8 if distinct <= 1 << 8 else np.uint16 if distinct <= 1 << 16 else np.uint32


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[np.ndarray], list[np.ndarray]]]:
    """Chunks of coded texts: their keys, the codes of their distinct words, and the places of all words among these."""
    rows, codes, places, n = [], [], [], 0
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in KEYS]
        for own, at, row in zip(batch.column("codes"), batch.column("places"), zip(*columns)):
            rows.append(row)
            codes.append(np.frombuffer(own.as_py(), np.uint64))
            places.append(np.frombuffer(at.as_py(), _place_type(len(codes[-1]))))
            n += len(places[-1])
            if n >= CHUNK_WORDS:
                yield rows, codes, places
                rows, codes, places, n = [], [], [], 0
    if rows:
        yield rows, codes, places


def _times(codes: list[np.ndarray], places: list[np.ndarray]) -> np.ndarray:
    """How often each distinct word occurs in its text, for joined texts."""
    return np.concatenate([np.bincount(at, minlength=len(own)) for own, at in zip(codes, places)])


def frequent_words(coded: DataFrame, buckets: int) -> np.ndarray:
    """Sorted codes of frequent words, by exact counts.

    These are the FREQUENT words that occur most, of those that make up more than 1 in
    4 * FREQUENT of all words; of equal counts the smaller codes.  So few rows pass the
    share that their number does not grow with the corpus.
    """
    total = coded.agg(F.sum("n_words")).first()[0] or 0

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, codes, places in _coded(batches):
            words, word = np.unique(np.concatenate(codes), return_inverse=True)
            times = np.bincount(word, _times(codes, places)).astype(np.int64)
            bucket = ((words >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[b]:cuts[b + 1]]
                yield int(b), words[at].tobytes(), times[at].tobytes()

    def top(table: pa.Table) -> pa.Table:
        codes, times = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("codes", "times"))
        words, word = np.unique(codes, return_inverse=True)
        totals = np.bincount(word, times).astype(np.int64)
        many = totals * 4 * FREQUENT > total
        return pa.table({"code": words[many], "times": totals[many]})

    packed = pa.schema([("bucket", pa.int32()), ("codes", pa.binary()), ("times", pa.binary())])
    found = (coded.mapInArrow(lambda b: to_batches(report(b), packed), "bucket int, codes binary, times binary")
             .repartition(buckets, "bucket").groupBy("bucket").applyInArrow(top, "code long, times long")
             .orderBy(F.desc("times"), "code").limit(FREQUENT).collect())
    return np.sort(np.array([r.code for r in found], np.int64).view(np.uint64))


def _symbols(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Symbols of coded words: the place among frequent words, or the group."""
    group = (codes % np.uint64(GROUPS)).astype(np.uint16) + np.uint16(END + 1)
    if not len(frequent):
        return group
    at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    return np.where(frequent[at] == codes, at.astype(np.uint16), group)


def encode(coded: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each document as an array of symbols, with the end."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for keys, codes, places in _coded(batches):
            for key, own, at in zip(keys, codes, places):
                yield *key, np.append(_symbols(own, frequent)[at], np.uint16(END)).tobytes()

    schema = pa.schema([*KEY_FIELDS, ("symbols", pa.binary())])
    return coded.mapInArrow(lambda b: to_batches(rows(b), schema, 1000), f"{KEY_TYPES}, symbols binary")


def rare_word_counts(coded: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Look up training counts of the words that are no symbols.

    A row without ``label`` tells of a document the sum of log10(count + 1), the words
    known and all words.  Rows with ``label`` hold training occurrences and distinct
    words of a group.
    """
    binaries = ("hashes", "marks", "ids", "tags", "counts", "amounts")
    packed = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in binaries)])
    answer = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("tags", pa.binary()), ("sums", pa.binary()),
                        ("label", pa.int32()), ("times", pa.int64()), ("words", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for keys, codes, places in _coded(batches):
            words, times = np.concatenate(codes), _times(codes, places).astype(np.int32)
            owner = np.repeat(np.arange(len(keys)), [len(c) for c in codes])
            rare = _symbols(words, frequent) > END
            training = np.array([not k[3] for k in keys])
            yield from deal_to_buckets(words[rare], training[owner[rare]], owner[rare], np.array([k[0] for k in keys], np.int64),
                                       np.array([k[1] for k in keys], np.int32), buckets, CODE_BYTES, times[rare])

    def count(table: pa.Table) -> pa.Table:
        codes, training, ids, tags = unpack_bucket(table, CODE_BYTES)
        times = unpack_amounts(table)
        words, word = np.unique(codes, return_inverse=True)
        totals = np.bincount(word, times * training).astype(np.int64)
        order = np.lexsort((tags, ids))
        ids, tags, word, times = ids[order], tags[order], word[order], times[order]
        starts = np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(tags, prepend=~tags[:1]) != 0))
        sums = np.stack([np.add.reduceat(x, starts) for x in (
            times * np.log10(totals[word] + 1.0), times * (totals[word] > 0.0), times * 1.0)], axis=1)
        ids, tags = ids[starts], tags[starts]
        part = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % buckets
        out = [(int(p), ids[part == p].tobytes(), tags[part == p].tobytes(), sums[part == p].tobytes(), None, None, None)
               for p in np.unique(part)]
        known = totals > 0
        group = (words % np.uint64(GROUPS)).astype(np.int64)
        per_group = zip(np.bincount(group, totals, GROUPS), np.bincount(group[known], minlength=GROUPS))
        out += [(g % buckets, None, None, None, g, int(n), int(v)) for g, (n, v) in enumerate(per_group) if v]
        return pa.Table.from_batches(to_batches(out, answer), answer)

    sent = coded.mapInArrow(lambda b: to_batches(rows(b), packed), "bucket int, " + ", ".join(f"{c} binary" for c in binaries))
    return _per_document(sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        count, "part int, ids binary, tags binary, sums binary, label int, times long, words long"))


def _per_document(found: DataFrame) -> DataFrame:
    """Add up what the buckets say about each document; rows of groups pass as they are."""
    schema = pa.schema([("_id", pa.int64()), ("_tag", pa.int32()), ("logs", pa.float64()), ("known", pa.float64()),
                        ("rare", pa.float64()), ("label", pa.int32()), ("times", pa.int64()), ("words", pa.int64())])

    def merge(table: pa.Table) -> pa.Table:
        of_group = table.column("label").is_valid()
        groups, table = table.filter(of_group), table.filter(pc.invert(of_group))
        ids, tags = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("ids", np.int64), ("tags", np.int32)))
        sums = np.frombuffer(b"".join(table.column("sums").to_pylist()), np.float64).reshape(-1, 3)
        order = np.lexsort((tags, ids))
        ids, tags = ids[order], tags[order]
        starts = np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(tags, prepend=~tags[:1]) != 0))
        sums = np.add.reduceat(sums[order], starts, axis=0) if len(starts) else sums
        docs = [pa.array(x) for x in (ids[starts], tags[starts], *sums.T)] + [pa.nulls(len(starts), f.type) for f in list(schema)[5:]]
        rest = [pa.nulls(len(groups), f.type) for f in list(schema)[:5]] + [groups.column(c) for c in ("label", "times", "words")]
        return pa.concat_tables([pa.table(docs, schema=schema), pa.table(rest, schema=schema)]).combine_chunks()

    return found.groupBy("part").applyInArrow(
        merge, "_id long, _tag int, logs double, known double, rare double, label int, times long, words long")


def lattices(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of similar length side by side, time first, filled up with the symbol SYMBOLS; and their numbers."""
    order = np.argsort([len(t) for t in texts], kind="stable")[::-1]
    while len(order):
        length = len(texts[order[0]])
        now, order = np.split(order, [max(1, min(len(order), LATTICE // max(1, length)))])
        grid = np.full((length, len(now)), SYMBOLS, np.int64)
        for column, i in enumerate(now):
            grid[:len(texts[i]), column] = texts[i]
        yield grid, now


def forward(start: np.ndarray, move: np.ndarray, emit: np.ndarray, grid: np.ndarray,
            before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward recursion: state weights, scales, and the emissions used.  The filler has probability 1.

    ``before`` holds the weights after the step before the first, if the texts began earlier.
    """
    seen = np.vstack([emit, np.ones(len(start))])[grid]
    weights, scales = np.empty_like(seen), np.empty(grid.shape)
    state = np.broadcast_to(start, seen[0].shape) if before is None else before @ move
    for t in range(len(grid)):
        state = (state if t == 0 else state @ move) * seen[t]
        scales[t] = state.sum(axis=1)
        state = state / scales[t][:, None]
        weights[t] = state
    return weights, scales, seen


def log_probabilities(start: np.ndarray, move: np.ndarray, emit: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """log10 probability of each text.  Long texts are read in stretches, so memory does not grow with them."""
    total, before = np.zeros(grid.shape[1]), None
    for at in range(0, len(grid), LATTICE):
        weights, scales, _ = forward(start, move, emit, grid[at:at + LATTICE], before)
        total, before = total + np.log10(scales).sum(axis=0), weights[-1]
    return total


def expected_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray, grid: np.ndarray) -> tuple:
    """Expected starts, moves and emissions (symbol by state) of texts side by side.

    A first pass keeps the weights at the start of each stretch of LATTICE steps; the
    stretches are then worked through from the last to the first.
    """
    states, cuts, entering = len(start), range(0, len(grid), LATTICE), [None]
    for at in cuts[:-1]:
        entering.append(forward(start, move, emit, grid[at:at + LATTICE], entering[-1])[0][-1])
    moves, emitted, later = np.zeros((states, states)), np.zeros((SYMBOLS, states)), None
    for at, before in zip(reversed(cuts), reversed(entering)):
        part = grid[at:at + LATTICE]
        ahead, scales, seen = forward(start, move, emit, part, before)
        back, into = np.empty_like(ahead), np.empty_like(ahead)
        back[-1] = 1.0 if later is None else later @ move.T
        for t in range(len(part) - 1, -1, -1):
            into[t] = seen[t] * back[t] / scales[t][:, None]
            if t:
                back[t - 1] = into[t] @ move.T
        real = part < SYMBOLS
        moves += ahead[:-1][real[1:]].T @ into[1:][real[1:]]
        if before is not None:
            moves += before.T @ into[0]
        posterior, later = (ahead * back)[real], into[0]
        emitted += np.stack([np.bincount(part[real], posterior[:, k], SYMBOLS) for k in range(states)], axis=1)
    return (ahead[0] * back[0]).sum(axis=0), move * moves, emitted


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), np.uint16) for s in batch.column("symbols")]


def train(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and emission probabilities, and the count of each symbol, from the rows not held out."""
    training = encoded.where("not held_out").select("symbols")
    schema = pa.schema([("cell", pa.int32()), ("amount", pa.float64())])

    def summed(stats) -> np.ndarray:
        """Sum over all documents of an array of statistics of fixed size."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            total = 0
            for batch in batches:
                total = total + stats(_texts(batch))
            cells = np.flatnonzero(total)
            yield from zip(cells.tolist(), np.atleast_1d(total)[cells].tolist())
        added = (training.mapInArrow(lambda b: to_batches(rows(b), schema, 50_000), "cell int, amount double")
                 .groupBy("cell").agg(F.sum("amount").alias("amount")).toPandas())
        out = np.zeros(STATES * (1 + STATES + SYMBOLS))
        out[added["cell"].to_numpy(np.int64)] = added["amount"].to_numpy()
        return out

    counts = summed(lambda texts: np.bincount(np.concatenate(texts), minlength=SYMBOLS))[:SYMBOLS].round()
    normal = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    noise = np.random.default_rng(7).gamma(1.0, size=(SYMBOLS, STATES))
    emit = normal((counts[:, None] + 0.1) * noise, 0)
    move = normal(np.eye(STATES) * 20 * STATES + 1.0, 1)
    start = np.full(STATES, 1 / STATES)
    for _ in range(ROUNDS):
        def stats(texts: list[np.ndarray], model=(start, move, emit)) -> np.ndarray:
            found = [expected_counts(*model, grid) for grid, _ in lattices(texts)]
            return np.concatenate([np.sum(x, axis=0).ravel() for x in zip(*found)])
        starts, moves, emitted = np.split(summed(stats), [STATES, STATES * (1 + STATES)])
        start = normal(starts + 0.1, 0)
        move = normal(moves.reshape(STATES, STATES) + 0.1, 1)
        emit = normal(emitted.reshape(SYMBOLS, STATES) + 0.01, 0)
    return start, move, emit, counts


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of whole texts, learned from the rows where ``held_out`` is false.

    Tokens are the words, A-Z lower-cased, and one end.  ``base_score`` is that of single
    tokens with one added to each count; ``score`` is the model's.  ``n_known`` counts
    tokens seen in training, ``train_tokens`` all training tokens.  Null and empty texts
    have only the end.  Repeated rows are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_key(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
    coded = code_words(keyed).checkpoint()
    words = coded.agg(F.sum("n_words")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-words // BUCKET_WORDS))
    frequent = frequent_words(coded.where("not held_out"), buckets)
    encoded = encode(coded, frequent).checkpoint()
    found = rare_word_counts(coded, frequent, buckets).checkpoint()
    model = train(encoded)
    counts = model[3]
    rare = found.where("label is not null").groupBy("label").agg(F.sum("times"), F.sum("words")).collect()
    group_times, group_words = np.zeros(GROUPS), np.zeros(GROUPS)
    for group, times, words in rare:
        group_times[group], group_words[group] = times, words
    tokens = int(counts.sum())
    distinct = int((counts[:END + 1] > 0).sum() + group_words.sum())
    own = np.concatenate([np.log10(counts[:END + 1] + 1), np.zeros(GROUPS)])
    known = np.concatenate([counts[:END + 1] > 0, np.zeros(GROUPS, bool)])
    within = np.concatenate([np.zeros(END + 1), np.log10(group_times + group_words + 1)])
    shared = docs.sparkSession.sparkContext.broadcast((model[:3], own, known, within))
    parts = {"own": "double", "within": "double", "log": "double"}
    schema = pa.schema([*KEY_FIELDS, ("n_tokens", pa.int64()), ("frequent_known", pa.int64()), ("n_rare", pa.int64()),
                        *((c, pa.float64()) for c in parts)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        (start, move, emit), own, known, within = shared.value
        for batch in batches:
            texts = _texts(batch)
            logs = np.zeros(len(texts))
            for grid, which in lattices(texts):
                logs[which] = log_probabilities(start, move, emit, grid)
            for symbols, log, *key in zip(texts, logs.tolist(), *(batch.column(c).to_pylist() for c in KEYS)):
                yield (*key, len(symbols), int(known[symbols].sum()), int((symbols > END).sum()), float(own[symbols].sum()),
                       float(within[symbols].sum()), log)

    # Texts are scored where they are; only a few numbers of each are joined.
    scored = encoded.mapInArrow(lambda b: to_batches(rows(b), schema, 5000), ", ".join(
        [KEY_TYPES, "n_tokens long, frequent_known long, n_rare long", *(f"{c} {t}" for c, t in parts.items())]))
    copies = F.coalesce("rare", F.lit(1.0)) / F.greatest("n_rare", F.lit(1))
    rare_log = F.coalesce("logs", F.lit(0.0)) / copies
    return scored.join(found.where("label is null").drop("label", "times", "words"), ["_id", "_tag"], "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("frequent_known") + F.bround(F.coalesce("known", F.lit(0.0)) / copies).cast("long")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("own") + rare_log - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("log") + rare_log - F.col("within")).alias("score"))
