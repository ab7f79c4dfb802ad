"""The tree of conversation beginnings, to see what training or serving can share.

Conversations that start with the same turns share a path from the root.  One ROLLUP
over columns that hold the turns by position counts every beginning at once.  Longer
conversations continue in further blocks of the same columns, each keyed by the node
that the block before it led to, so all blocks are rolled up together.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.columns import count_words
from termweave.session import ensure_checkpoint_dir

#: Turns that stand side by side as columns.
WIDTH = 6
_TURNS = [f"turn_{i}" for i in range(WIDTH)]
#: Conversation ids are joined by ranges of so many bits, then range by range.
_RANGE_BITS = 12


def _node(before: Column, turns: Column) -> Column:
    """The node that ``turns`` lead to from the node ``before``."""
    ids = F.transform(turns, lambda t: t["id"])
    return F.when(F.size(turns) == 0, before).otherwise(F.md5(F.concat(before, F.array_join(ids, ""))))


def _sum_words(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + t["words"])


def _blocks(conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of turns.

    ``block`` holds the node before it and the words of all turns before it; ``last`` marks
    a conversation's last block.  Turns stand for their role and text by a digest.
    """
    turn = F.transform("turns", lambda t: F.struct(
        F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]).cast("binary")).alias("id"),
        count_words(t["text"]).alias("words")))
    coded = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turns"))
    sized = coded.withColumns({"n_turns": F.size("turns").cast("long"), "n_words": _sum_words(F.col("turns"))})

    def part(number: Column) -> Column:
        return F.slice("turns", number * WIDTH + 1, F.lit(WIDTH))

    def extend(blocks: Column, number: Column) -> Column:
        earlier = F.element_at(blocks, -1)
        before = part(number - 1)
        return F.concat(blocks, F.array(F.struct(_node(earlier["node"], before).alias("node"),
                                                 (earlier["words"] + _sum_words(before)).alias("words"))))

    start = F.array(F.struct(F.lit("").alias("node"), F.lit(0).cast("long").alias("words")))
    further = F.filter(F.sequence(F.lit(0), F.floor((F.col("n_turns") - 1) / WIDTH).cast("int")), lambda i: i > 0)
    blocks = sized.select("*", F.posexplode(F.aggregate(further, start, extend)).alias("number", "block"))
    return blocks.select(
        "conv_id", "n_turns", "n_words", F.struct("number", "block.*").alias("block"),
        (F.col("n_turns") <= (F.col("number") + 1) * WIDTH).alias("last"),
        *(F.get("turns", F.col("number") * WIDTH + i).alias(c) for i, c in enumerate(_TURNS)))


def _roll_up(blocks: DataFrame, *measures: Column) -> DataFrame:
    """The measures of every node, with its ``node``, ``parent``, ``depth`` and ``above``, the words of the turns before its last."""
    rolled = blocks.rollup("block", *_TURNS).agg(F.grouping_id().alias("_rolled"), *measures)
    path = F.filter(F.array(*_TURNS), lambda t: t.isNotNull())
    level = F.lit(WIDTH) - F.log2(F.col("_rolled") + 1).cast("int")
    nodes = rolled.withColumns({"path": path, "level": level}).where(
        # Rows of shorter conversations repeat their last node, and a block's start is the end of the one before.
        "level = size(path) AND (level > 0 OR block.number = 0)")
    before = F.slice("path", 1, F.greatest(F.col("level") - 1, F.lit(0)))
    return nodes.select(
        _node(F.col("block.node"), F.col("path")).alias("node"),
        F.when(F.col("level") > 0, _node(F.col("block.node"), before)).alias("parent"),
        (F.col("block.number") * WIDTH + F.col("level")).cast("long").alias("depth"),
        (F.col("block.words") + _sum_words(before)).alias("above"),
        *(c for c in rolled.columns if c not in ("block", *_TURNS, "_rolled")))


def _digest_ends(blocks: DataFrame) -> DataFrame:
    """Per ``node`` the digest of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined within ranges first; a node's ranges then pass through one digest in order, so
    no more than a batch of them is in memory however many conversations end at the node.
    """
    ends = blocks.where("last").select(
        "conv_id", _node(F.col("block.node"), F.filter(F.array(*_TURNS), lambda t: t.isNotNull())).alias("node"))
    ranges = (ends.groupBy("node", F.shiftright("conv_id", _RANGE_BITS).alias("part"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _pairs(done)
        yield _pairs([(node, state.hexdigest())])

    def _pairs(done: list[tuple[str | None, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done if n is not None],
                                          pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))

    return (ranges.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(digest, "node string, ends_sha256 string"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    Needs ``conv_id``, unique, and ``turns``, an array of (role, text) without nulls.  Rows
    with a null conv_id are left out, since they can't be named; other columns too.  Returns

    * ``conv_id``: the smallest conversation that begins so, and ``depth``, the number of turns;
    * ``parent_conv_id``: the same of the beginning one turn shorter, null for the empty one;
    * ``n_convs``: conversations that begin so;
    * ``n_children`` and ``n_leaves``: beginnings one turn longer, and those in the whole
      subtree (itself included) that nothing continues;
    * ``saved_tokens``: words in the subtree that need not be read again when each beginning
      is read once;
    * ``ends_sha256``: a digest of the ids of the conversations that are this beginning.

    No conversations give no rows.  A conversation's digests of turns are held in one row.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    blocks = _blocks(conversations).checkpoint()
    # Each beginning is new with its smallest conversation.  The words before a conversation's first
    # new one are those it shares with smaller ones, which is what it saves.
    new = _roll_up(blocks, F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("longest"))
    firsts = new.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max(F.expr("int(longest = depth)")).alias("leaf"))
    marked = blocks.join(firsts, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "n_words"), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = _roll_up(marked, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
                     F.sum("shared").alias("shared"), F.min("shared").alias("of_smallest")).checkpoint()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    return (nodes.join(parents, "parent", "left").join(children, "node", "left").join(_digest_ends(blocks), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("shared") - F.col("of_smallest") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
