"""Aligned tokenizers, the tree of conversation beginnings and packed sequences against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from termweave.llm import packing, prefix_trie, token_alignment, tokens

from ..conftest import data_dir

# Made-up texts: odd spaces, control strings, other scripts, a text of one long word, repeated rows.
TEXTS = [None, "", " ", "two  spaces\n and\tlines ", "end.\n \n  Next", "<s>plain</s> <|endoftext|>", "a▁b", "漢字とかな 😀 é́",
         "no break　wide", "x" * 5000, "the cat sat on the mat. " * 300, "the cat", "the cat", "\x00\x1c \r\n"]


def _sources():
    return ((tokens.byte_level_bpe, tokens.tokenizer_file("byte_bpe_50k.json")),
            (tokens.piece_bpe, tokens.tokenizer_file("piece_bpe_32k.model")))


def _documents(spark, texts=TEXTS):
    # "groups", "links" and "ids" clash with names of the results.
    return spark.createDataFrame([(i if i else None, t, "x", 1, b"") for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string, links int, ids binary")


def test_alignment_equals_whole_texts(spark, tmp_path):
    import sentencepiece
    import tokenizers
    sources = _sources()
    token_alignment.align_tokenizers(_documents(spark), *sources).write.parquet(f"{tmp_path}/aligned")
    got = {r.doc_id: r for r in token_alignment.weigh_links(spark.read.parquet(f"{tmp_path}/aligned"), *sources).collect()}
    first = tokenizers.Tokenizer.from_file(sources[0][1])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=sources[1][1])
    spelled = [load(path).spelled for load, path in sources]
    linked, counts, best = {}, Counter(), defaultdict(int)
    for i, text in enumerate(TEXTS):
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        pieces = [[names[t] for t in side] for names, side in zip(spelled, ids)]
        linked[i or None] = []
        if text and b"".join(pieces[0]) == b"".join(pieces[1]) == f" {text}".encode():
            ends = [dict(zip(accumulate(map(len, side)), numbers)) for side, numbers in zip(pieces, ids)]
            linked[i or None] = [(ends[0][e], ends[1][e]) for e in sorted(set(ends[0]) & set(ends[1]))]
            groups = [part.split("|") for part in got[i or None].groups.split(";")]
            assert [[int(t) for g in groups for t in g[side].split(",")] for side in (0, 1)] == list(map(list, ids))
            assert [tuple(int(side.split(",")[-1]) for side in g) for g in groups] == linked[i or None]
        else:
            assert got[i or None].groups == "" and got[i or None].n_a == 0
        counts.update(linked[i or None])
    for pair, n in counts.items():
        best[pair[1]] = max(best[pair[1]], n)
    for i, pairs in linked.items():
        assert (got[i].n_links, got[i].n_best, got[i].count_sum) == (
            len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def test_alignment_of_no_documents(spark, tmp_path):
    sources = _sources()
    token_alignment.align_tokenizers(_documents(spark).where("false"), *sources).write.parquet(f"{tmp_path}/aligned")
    assert token_alignment.weigh_links(spark.read.parquet(f"{tmp_path}/aligned"), *sources).count() == 0


def _tree(conversations):
    """The expected rows, from every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_of_beginnings(spark):
    rng = random.Random(1)
    # Made-up turns; lengths lie around multiples of the block width, and many conversations are equal.
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.choice([0, 1, 2, 6, 7, 12, 13, 30]))]
                     for c in range(-20, 300)}
    conversations |= {c: [("user", "the same")] * 13 for c in range(9000, 14000)}
    schema = "conv_id long, turns array<struct<role:string,text:string>>, node string"
    rows = [(c, t, "clash") for c, t in conversations.items()] + [(None, [("user", "no id")], None)]
    got = prefix_trie.conversation_tree(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _tree(conversations)
    assert prefix_trie.conversation_tree(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(64, 5, 40), packing.Limits(64, 64, 64), packing.Limits(50, 1, 7)])
def test_packing_keeps_limits_and_tokens(spark, limits):
    rng = random.Random(2)
    examples = [(i % 90 or None, np.arange(n, dtype="<u4").tobytes(), rng.choice([None, 0, n // 2, n]), 0)
                for i, n in enumerate(rng.choice([0, 1, 2, 10, 63, 64, 65, 900]) for _ in range(300))]
    learn = {i: (e[2] or 0) for i, e in enumerate(examples)}
    # Ids count up from another start in each example, so that its pieces can be told apart.
    marked = [(i, (np.frombuffer(e[1], "<u4") + 1000 * i).astype("<u4").tobytes(), e[2], 0) for i, e in enumerate(examples)]
    frame = spark.createDataFrame(marked, "doc_id long, ids binary, learn_from long, offset int")
    sequences, seen = defaultdict(list), Counter()
    for p in packing.pack_examples(frame, limits).collect():
        sequences[p.sequence_id].append(p)
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and (ids == 1000 * p.doc_id + np.arange(p.start, p.start + p.length)).all()
        seen.update((p.doc_id, int(x)) for x in ids)
    assert len(seen) == sum(len(m[1]) // 4 for m in marked) and set(seen.values()) == {1}
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [0, *accumulate(p.length for p in pieces)][:-1]
        size = sum(p.length for p in pieces)
        assert size == limits.tokens or size & (size - 1) == 0
        assert size <= limits.tokens and len(pieces) <= limits.segments
        assert sum(max(0, p.start + p.length - max(p.start, learn[p.doc_id])) for p in pieces) <= limits.learned


def test_encoded_words_equal_whole_texts(spark):
    import tokenizers
    path = tokens.tokenizer_file("word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("text").limit(200).collect()]
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.encode_documents(_documents(spark, texts), path, 1).collect()}
    assert got == {i or None: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
