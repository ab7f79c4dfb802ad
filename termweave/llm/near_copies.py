"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

A size-aware heavy-light join.  Documents with equal sets form one class, so copies
are joined once.  Small sets meet in hashes of their subsets: two linked sets share
one of a size that their own sizes fix.  Large sets meet in inverted lists of the
rarest shingles of each set: linked sets share one of those.  The size that parts
small from large is where the measured cost of the two is least.  A set with more
than a fifth of its shingles to itself can have no link and is listed nowhere; most of these
are found by their rarest shingles alone.

Within a list not all pairs are compared.  Everyone is first compared with the member
that has the fewest shingles to itself, which is likely the original, and links found join
classes into groups.  Members still apart are then told apart by the shingles in which they
differ from the original: blocks of members are compared as matrices, so that a crowd of
texts just too different makes no row per pair.  No link between groups is lost.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from termweave.llm.columns import boxed, unboxed
from termweave.llm.key_filter import KEY, split_by_keys
from termweave.llm.packed import chunks, deal_to_buckets, hash_windows, to_batches, unpack_bucket, with_key
from termweave.operators.components import connected_components
from termweave.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Sets above this size are never joined by their subsets.
LARGEST_SMALL = 24
#: A list in which more sets than this are open to larger ones is not compared pair by pair.
CROWD = 16
#: Members of a crowd that one task compares with as many others.
BLOCK = 1024
#: Shingles that a task compares at once.
COLUMNS = 4096
#: Slots of the table of frequent shingles, whatever the size of the corpus.
SLOTS = 1 << 18
#: Bytes sent of a shingle's hash to learn whether others have it; equal ones only propose.
PROPOSAL_BYTES = 5


def overlap_needed(n: int) -> int:
    """Least overlap of a set of n with one at least as large (8/9 n), given a similarity of 4/5."""
    return (8 * n + 8) // 9


def subset_sizes(n: int) -> list[int]:
    """Sizes of the subsets by which a small set of n meets sets of its own size and above."""
    return sorted({(4 * m + 4) // 5 for m in range(n, n * 5 // 4 + 1)})


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes, sorted; a text with fewer words than a shingle is one shingle."""
    return np.unique(hash_windows(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else hashes


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[np.ndarray], list[int]]]:
    """Per chunk the documents' other columns, shingle sets, and class ids (0 for an empty set)."""
    for rows, sizes, hashes in chunks(batches, lower=True):
        sets = [shingle_set(h) for h in np.split(hashes, np.cumsum(sizes)[:-1])]
        yield rows, sets, [int(np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64)) if len(s) else 0 for s in sets]


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document (set size, class, length of the lists it would scan) and rows of frequent slots."""
    schema = pa.schema([("doc_id", pa.int64()), ("_id", pa.int64()), ("_tag", pa.int32()), ("n_shingles", pa.int64()),
                        ("class", pa.int64()), ("reach", pa.int64()), ("slot", pa.int32()), ("times", pa.int64())])

    def rows() -> Iterator[tuple]:
        for keys, sets, classes in _sets(batches):
            once = dict(zip(classes, sets))
            times = np.bincount(_slot(np.concatenate(list(once.values()))), minlength=SLOTS)
            for (doc_id, key, tag), s, c in zip(keys, sets, classes):
                yield doc_id, key, tag, len(s), c, int(times[_slot(s)].sum()) if len(s) <= LARGEST_SMALL else 0, None, None
            for slot in np.flatnonzero(times > 4 * times.mean() + 16):
                yield None, None, None, None, None, None, int(slot), int(times[slot])
    return to_batches(rows(), schema, 20_000)


def _boundary(survey: DataFrame) -> int:
    """The largest size joined by subsets, at the least total cost over all sets."""
    sizes = {r[0]: r[1:] for r in survey.where(f"n_shingles between {SHINGLE_WORDS} and {LARGEST_SMALL}")
             .groupBy("n_shingles").agg(F.count(F.lit(1)), F.sum("reach")).collect()}
    subsets = lambda n: sum(comb(n, k) for k in subset_sizes(n) if k <= n)
    cost = lambda b: sum(count * subsets(n) if n <= b else reach for n, (count, reach) in sizes.items())
    return min(range(SHINGLE_WORDS - 1, LARGEST_SMALL + 1), key=cost)


def _rarest(shingles: np.ndarray, weights: np.ndarray, shared: int = 1) -> np.ndarray:
    """The rarest shingles of a set, as many as it takes to have ``shared`` of them in common with each linked set's."""
    n = len(shingles)
    return shingles[np.lexsort((shingles, weights[_slot(shingles)]))[:n - (4 * n + 4) // 5 + shared]]


def _list_keys(shingles: np.ndarray, weights: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is listed, and which of them are open to larger sets."""
    n = len(shingles)
    keys, marks = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    if SHINGLE_WORDS - 1 <= n <= boundary:
        subsets = [xxh3_64_intdigest(shingles[list(c)].tobytes()) for k in subset_sizes(n) if k <= n
                   for c in combinations(range(n), k)]
        keys.append(np.array(subsets, np.uint64))
        marks.append(np.ones(len(subsets), bool))
    if 5 * n >= 4 * (boundary + 1):
        rarest = _rarest(shingles, weights)
        keys.append(rarest)
        marks.append(np.arange(len(rarest)) <= n - overlap_needed(n))
    return np.concatenate(keys), np.concatenate(marks)


def _known_elsewhere(text: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``class`` and ``common``: how many shingles of its set other classes have too (or more, for copied documents).

    With ``weights`` only the rarest three tenths of each set are sent.  Linked sets have more than a
    tenth of the smaller one in common there.
    Shingles that several classes of a chunk share are counted on the spot.  Their
    bucket gets one copy, of class 0, so a shingle that is everywhere costs it one entry
    per chunk.
    """
    buckets = int(text.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = None if weights is None else text.sparkSession.sparkContext.broadcast(weights)
    packed = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("hashes", "marks", "ids", "tags", "counts"))])
    answer = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("sums", pa.binary())])
    result = pa.schema([("class", pa.int64()), ("common", pa.int64())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, sets, classes in _sets(batches):
                once = {c: s for c, s in zip(classes, sets) if len(s) >= SHINGLE_WORDS - 1}
                if frequent:
                    once = {c: _rarest(s, frequent.value, 1 + len(s) // 10) for c, s in once.items()}
                if not once:
                    continue
                ids, sizes = np.array([0, *once], np.int64), [len(s) for s in once.values()]
                shingles, owner = np.concatenate(list(once.values())), np.repeat(np.arange(1, len(ids)), sizes)
                order = np.argsort(shingles, kind="stable")
                starts = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0)
                times = np.diff(starts, append=len(order))
                shared = np.bincount(owner[order[np.repeat(times > 1, times)]], minlength=len(ids)).astype(np.int32)
                yield int(ids[1] % buckets), b"", b"", ids.tobytes(), shared.tobytes(), b""
                owner[order[starts[times > 1]]] = 0
                sent = order[starts]
                sent = sent[np.argsort(owner[sent], kind="stable")]
                yield from deal_to_buckets(shingles[sent], np.zeros(len(sent), bool), owner[sent], ids,
                                           np.zeros(len(ids), np.int32), buckets, PROPOSAL_BYTES)
        return to_batches(rows(), packed)

    def count(table: pa.Table) -> pa.Table:
        ready = pc.equal(pc.binary_length(table.column("hashes")), 0)
        classes, sums = sum_packed([], [])
        sent = table.filter(pc.invert(ready))
        if sent.num_rows:
            shingles, _, classes, _ = unpack_bucket(sent, PROPOSAL_BYTES)
            order = np.lexsort((classes, shingles))
            shingles, classes = shingles[order], classes[order]
            new = (np.diff(shingles, prepend=~shingles[:1]) != 0) | (np.diff(classes, prepend=~classes[:1]) != 0)
            shingles, classes = shingles[new], classes[new]
            starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]) != 0)
            lengths = np.diff(starts, append=len(shingles))
            classes, sums = np.unique(classes[np.repeat(lengths > 1, lengths)], return_counts=True)
        done = table.filter(ready)
        classes, sums = sum_packed([classes.tobytes(), *done.column("ids").to_pylist()],
                                   [sums.astype(np.int32).tobytes(), *done.column("tags").to_pylist()])
        part = (classes.view(np.uint64) >> np.uint64(32)).astype(np.int64) % buckets
        return pa.Table.from_batches(to_batches(((int(p), classes[part == p].tobytes(), sums[part == p].tobytes())
                                                 for p in np.unique(part)), answer), answer)

    def total(table: pa.Table) -> pa.Table:
        classes, sums = sum_packed(table.column("ids").to_pylist(), table.column("sums").to_pylist())
        return pa.table([pa.array(classes), pa.array(sums.astype(np.int64))], schema=result)

    return (text.mapInArrow(send, "bucket int, hashes binary, marks binary, ids binary, tags binary, counts binary")
            .groupBy("bucket").applyInArrow(count, "part int, ids binary, sums binary")
            .groupBy("part").applyInArrow(total, "class long, common long"))


def sum_packed(ids: list[bytes], sums: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Total int32 amounts per id."""
    joined, place = np.unique(np.frombuffer(b"".join(ids), np.int64), return_inverse=True)
    return joined, np.bincount(place, np.frombuffer(b"".join(sums), np.int32), len(joined)).astype(np.int32)


def _emit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("class", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    return to_batches(((c, s.view(np.int64)) for _, sets, classes in _sets(batches) for c, s in zip(classes, sets)), schema)


def _shared_lists(sets: DataFrame, weights: np.ndarray, boundary: int) -> DataFrame:
    """Lists of two or more classes: ``key``, ``class``, ``n`` and ``open`` (to larger sets)."""
    shared = sets.sparkSession.sparkContext.broadcast(weights)
    schema = pa.schema([("key", pa.int64()), ("class", pa.int64()), ("n", pa.int32()), ("open", pa.bool_())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for c, shingles in zip(batch.column("class").to_pylist(), batch.column("shingles")):
                    own = shingles.values.to_numpy().view(np.uint64)
                    keys, marks = _list_keys(own, shared.value, boundary)
                    yield from ((k, c, len(own), m) for k, m in zip(keys.view(np.int64).tolist(), marks.tolist()))
        return to_batches(rows(), schema, 20_000)

    entries = sets.select("class", "shingles").mapInArrow(listed, "key long, class long, n int, open boolean")
    several = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.bool_or("open").alias("any"), F.bit_xor(F.xxhash64("class", "open")).alias("who"))
    # A shared passage gives many lists of the same members; one of them is enough.
    return entries.join(several.where("size > 1 and any").groupBy("size", "who").agg(F.min("key").alias("key")), "key").select(
        entries.columns)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose similarity is 0.8 or more."""
    left, right = (sets.select(F.col("class").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(common * 9 >= (F.size("set_a") + F.size("set_b")) * 4).select("a", "b"))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each array on the left has in common with each on the right."""
    codes = [(np.concatenate(side), np.repeat(np.arange(len(side)), [len(s) for s in side])) for side in (left, right)]
    both = np.intersect1d(codes[0][0], codes[1][0])
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(both), COLUMNS):
        part, tables = both[start:start + COLUMNS], []
        for (values, owner), side in zip(codes, (left, right)):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            tables.append(np.zeros((len(side), len(part)), np.float32))
            tables[-1][owner[hit], place[hit]] = 1
        common += tables[0] @ tables[1].T
    return common.astype(np.int64)


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links that join the members of two blocks (or one) as all links between them do, at most one per member."""
    blocks = table.column("block").to_numpy()
    classes, roots, sizes = (table.column(c).to_numpy() for c in ("class", "root", "n"))
    differs = [d.values.to_numpy() for d in table.column("differs")]
    left, right = (np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max()))
    common = _overlaps([differs[i] for i in left], [differs[i] for i in right])
    many = np.array([len(d) for d in differs])
    apart = many[left][:, None] + many[right] - 2 * common
    linked = (9 * apart <= sizes[left][:, None] + sizes[right]) & (roots[left][:, None] != roots[right])
    x, y = np.nonzero(linked)
    x, y = left[x], right[y]
    least = np.arange(len(classes))
    while (least[x] != least[y]).any():
        low = np.minimum(least[x], least[y])
        np.minimum.at(least, x, low)
        np.minimum.at(least, y, low)
    moved = least != np.arange(len(classes))
    return pa.table({"a": classes[moved], "b": classes[least[moved]]})


def _by_differences(still: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the members of each list as all links between its groups do.

    Two sets differ from each other in the shingles that only one of their differences from
    the centre of their list has, and linked sets differ in a ninth of their joint size at
    most.  Differences are short, and a task compares two blocks of them at once.  Lists with
    the same centre are one list here.
    """
    centres = still.groupBy("key").agg(F.min_by("class", F.struct("own", F.xxhash64("class"))).alias("centre"))
    members = still.join(centres, "key").select("centre", "class", "root").distinct()
    blocks = members.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    differences = (members.join(blocks, "centre").join(sets.select("class", "shingles"), "class")
                   .join(sets.select(F.col("class").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
                   .select("centre", "blocks", F.expr("pmod(xxhash64(class), blocks)").cast("int").alias("block"), "class", "root",
                           F.size("shingles").alias("n"),
                           F.concat(F.array_except("shingles", "of_centre"), F.array_except("of_centre", "shingles")).alias("differs")))
    pairs = differences.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (pairs.select("centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "class", "root", "n", "differs")
            .groupBy("centre", "low", "high").applyInArrow(_compare_blocks, "a long, b long"))


def _link_classes(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``root`` of all classes that are linked."""
    groups, turn, left = None, 0, None
    told = ("class", "n", "root", "own")
    # The overlap cannot be more than what each set has in common with any other.
    possible = "9 * least(n * (1 - own), _n * (1 - _own)) + 0.001 >= 4 * (n + _n)"
    while True:
        members = lists.withColumn("root", F.col("class"))
        if groups is not None:
            members = (lists.join(groups, F.col("class") == F.col("node"), "left")
                       .select(*lists.columns, F.coalesce("root", "class").alias("root")))
        undecided = members.groupBy("key").agg(
            F.min_by(F.struct(*(F.col(c).alias(f"_{c}") for c in told)),
                     F.when(F.col("open"), F.struct(F.lit(0.0) if turn else F.col("own"), F.xxhash64("class", F.lit(turn))))
                     ).alias("first"),
            F.count(F.lit(1)).alias("size")).where("size > 1")
        against = (members.join(undecided, "key").select("*", "first.*").where("root <> _root").where(possible)
                   .select(*_ordered("class", "_class")).distinct())
        several = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        still = members.join(several.select("key"), "key")
        if turn:
            count, size = still.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.count_if("open").alias("o")).agg(
                F.coalesce(F.sum(F.col("n") * F.col("o")), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
            if not count:
                return groups
            if count <= 20 * size or left is not None and count > 0.7 * left:
                crowded = still.groupBy("key").agg(F.count_if("open").alias("o")).where(f"o > {CROWD}").select("key")
                few = still.join(crowded, "key", "left_anti")
                small = few.where("open").select("key", *(F.col(c).alias(f"_{c}") for c in told))
                against = (few.join(small, "key").where("root <> _root and _n <= n").where(possible)
                           .select(*_ordered("class", "_class")).distinct())
                apart = _by_differences(still.join(crowded, "key", "left_semi"), sets)
                return connected_components(_similar(against, sets).union(apart).union(groups))
            left = count
        found = _similar(against, sets).checkpoint()
        # What is grouped already goes in as stars, so that only new links take rounds.
        links = found if groups is None else found.union(groups)
        groups = connected_components(links).checkpoint()
        turn += 1


def _linked(docs: DataFrame) -> DataFrame:
    """Each document with its key, set size, the root of its group (null without shingles) and the group's least doc_id."""
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_key(docs.select("doc_id", "text"))
    survey = keyed.mapInArrow(_survey, "doc_id long, _id long, _tag int, n_shingles long, class long, reach long, "
                                       "slot int, times long").checkpoint()
    weights = np.zeros(SLOTS, np.int64)
    for slot, times in survey.where("slot is not null").groupBy("slot").agg(F.sum("times")).collect():
        weights[slot] = times
    each = survey.where("slot is null").select("doc_id", "_id", "_tag", "n_shingles", "class")
    one_each = each.where("n_shingles > 0").groupBy("class").agg(
        F.min(F.struct("_id", "_tag")).alias("key"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))
    # A linked set has four fifths of this one's shingles at the least.
    met = (one_each.join(_known_elsewhere(keyed.select("text"), weights), "class")
           .where("common > (4 * n + 4) div 5 div 10").select("key.*").checkpoint())
    # Linked sets are all among these, so what they have in common is counted among these alone.
    texts = split_by_keys(keyed, met)[0].join(met, KEY, "left_semi").select("text").checkpoint()
    linkable = (one_each.join(_known_elsewhere(texts), "class").where("n - common <= n - ceil(n * 4 / 5)")
                .select("class", (1 - F.col("common") / F.col("n")).alias("own")).checkpoint())
    sets = (texts.mapInArrow(_emit_sets, "class long, shingles array<long>").join(linkable.select("class"), "class", "left_semi")
            .dropDuplicates(["class"]).checkpoint())
    lists = (_shared_lists(sets, weights, _boundary(survey.where("slot is null")))
             .join(linkable.select("class", "own"), "class").checkpoint())
    groups = _link_classes(lists, sets)
    rooted = one_each.join(groups, F.col("class") == F.col("node"), "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return each.join(rooted.join(least, "root").select("class", "root", "component_id"), "class", "left")


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Shingles are SHINGLE_WORDS words, A-Z lower-cased; a shorter text is one shingle.
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  Null and empty texts have no shingles and link with nothing.  Repeated
    rows are copies.  Other columns are not read.
    """
    return _linked(docs).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, and all without words; the columns of ``docs``."""
    linked = _linked(docs).select(*KEY, "root").checkpoint()
    kept = (linked.where("root is not null").groupBy("root").agg(F.min(F.struct(*KEY)).alias("key")).select("key.*")
            .union(linked.where("root is null").select(*KEY))).distinct()
    # All other documents stay, so their texts need not move.
    doubtful = (linked.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).join(kept.withColumn("kept", F.lit(True)), KEY, "left")
                .where("kept is null or rows > 1"))
    keyed = with_key(boxed(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    some, rest = split_by_keys(keyed, doubtful)
    return (some.join(kept, KEY, "left_semi").dropDuplicates(KEY).unionByName(rest)
            .select(*unboxed(docs, text=F.col("text"))))
