"""Text operators against plain-Python versions on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termweave.llm import (benchmark_leaks, chat_format, hidden_markov, main_text, mixing, near_copies, personal_data,
                           quality, queries, repeats, sharding)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size_note int, place string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edited copies, a shared passage, nulls, repeated rows, a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, out = text(45), []
    for i in range(60):
        out.append(text(rng.randint(1, 120)) + (" " + passage + " " + text(5) if i % 7 == 0 else ""))
    for i in (3, 8, 8, 20):
        words = out[i].split()
        words[len(words) // 2] = "Changed"
        out += [out[i], " ".join(words), out[i].upper()]
    out += [None, "", " \n\t ", "one", "one", "a b c d", text(30) + "\n" + text(3000), "é ü 漢字 " * 20]
    made = [(i, t, [None, "s1", "s2", "é"][i % 4] if i % 3 else "s1", i, "x") for i, t in enumerate(out)]
    return [*made, made[5], made[5], (None, out[2], "s2", 0, None), (7, "other text for a used id", None, 0, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _tokens(text, lower=False):
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def test_near_copies_equal_all_pairs(docs, rows):
    sets = []
    for r in rows:
        w = _tokens(r[1], lower=True)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    ids = defaultdict(list)
    for r, k in zip(rows, root):
        ids[k] += [r[0]] if r[0] is not None else []
    want = Counter((r[0], len(s), min(ids[k], default=None) if s else r[0]) for r, s, k in zip(rows, sets, root))
    assert Counter(map(tuple, near_copies.link_near_copies(docs).collect())) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({k for k, s in zip(root, sets) if s}) + sum(not s for s in sets)


def test_variants_below_the_threshold_stay_apart(spark):
    # Made-up passage: four variants change different words; the last two only extend the first.
    words = [f"w{i}" for i in range(60)]
    variants = [words[:i] + [f"new{n}"] + words[i + 1:] for n, i in enumerate((10, 20, 30, 40))]
    variants += [variants[0] + ["end"], variants[0] + ["end", "again"]]
    docs = spark.createDataFrame([(n, " ".join(v)) for n, v in enumerate(variants, 1)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.link_near_copies(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1, 6: 1}


@pytest.mark.parametrize("boundary", [4, 5, 24])
def test_shortest_linked_texts_meet_at_every_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(near_copies, "_boundary", lambda survey: boundary)
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "a b c d e f g")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.link_near_copies(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_repeats_equal_counted_windows(docs, rows):
    words = [_tokens(r[1]) for r in rows]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for r, w in zip(rows, words):
        gone = {i + k for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for k in range(35)}
        want[r[0], len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs).collect())) == want


def test_quality_counts(docs, rows):
    want = Counter()
    for r in rows:
        t = r[1] or ""
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        seen = defaultdict(list)
        for i in range(len(w) - 7):
            seen[tuple(w[i:i + 8])].append(i)
        again = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
        want[r[0], len(w), sum(map(len, w)), len(re.findall(quality.SYMBOLS, t)), len(lines) - len(set(lines)), len(again)] += 1
    got = quality.judge_quality(docs)
    assert Counter(map(tuple, got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words").collect())) == want
    assert got.where("kept and base_failed").count() == 0


def test_personal_data_spans(spark):
    # All numbers and addresses are made up for this test.
    text = ("é write a.b@c.example. x@y 10.0.0.256 010.1.2.3.4.5.6.7 card 4111 1111-1111 1111 or 4111111111111112 "
            "call +1 (555) 010-9999 now, iban GB82 WEST 1234 5698 7654 32, ssn 123-45-6789 and 123-45-6789 " + "9" * 3000)
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string"))
    spans = {r.doc_id: [(s["kind"], text[s["start"]:s["end"]]) for s in r.spans] for r in found.collect()}
    assert spans[2] == spans[3] == []
    assert spans[1] == [("email", "a.b@c.example"), ("ip", "010.1.2.3"), ("ip", "4.5.6.7"), ("card", "4111 1111-1111 1111"),
                        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]


def test_accounts_end_at_the_length_of_their_country(spark):
    # Account numbers from public examples of the format, in sentences made up for this test.
    text = ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX or GB82 WEST 1234 5698 7654 32 EUR 100 or "
            "GB82WEST12345698765432 DE89370400440532013000 2 or NO93 8601 1117 947 NOK, not DE88 3704 0044 0532 0130 00 BIC")
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [text[s["start"]:s["end"]] for s in found.spans if s["kind"] == "iban"] == [
        "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89370400440532013000",
        "NO93 8601 1117 947"]


def test_shards_are_balanced_and_gapless(docs, rows):
    sized = docs.withColumn("size", sharding.byte_size())
    got = sharding.assign_shards(sized, 4).collect()
    assert len(got) == len(rows) and sharding.assign_shards(sized.limit(0), 4).count() == 0
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    totals = [sum(r.size for r in s) for s in shards.values()]
    assert max(totals) - min(totals) <= 2 * max(r.size for r in got)


def test_mix_meets_targets(docs, rows):
    got = mixing.words_taken(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.words_taken(docs.repartition(5)).collect()), key=str)
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    by_source = defaultdict(int)
    for r in got:
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= mixing.BLOCK_WORDS for (_, target), taken in by_source.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(by_source.values())


def test_shards_draw_the_words_of_the_mix(docs, rows):
    source_of, taken, drawn = {}, defaultdict(int), defaultdict(int)
    for r in mixing.measure(docs).groupBy("source").agg(F.sum("size").alias("size")).collect():
        source_of[r.size] = r.source
    for r in mixing.words_taken(docs).collect():
        taken[source_of[r.source_size]] += r.taken
    for shards in (1, 3):
        counts = mixing.sources_per_shard(docs, shards).collect()
        assert {r.shard for r in counts} == set(range(shards))
        drawn.clear()
        for r in counts:
            drawn[r.source] += r.words
        assert drawn == {source: n for source, n in taken.items() if n}


def test_model_beats_single_tokens_on_unseen_texts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    unseen = queries.language_model_scores(spark, tables).where("held_out")
    model, base = unseen.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base


def test_forward_sums_over_all_paths():
    import numpy as np
    start, move = np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]])
    emit = np.zeros((hidden_markov.SYMBOLS, 2))
    emit[:2] = [[0.9, 0.2], [0.1, 0.8]]
    total = sum(start[a] * emit[0, a] * move[a, b] * emit[1, b] * move[b, c] * emit[0, c]
                for a in (0, 1) for b in (0, 1) for c in (0, 1))
    grid = np.array([[0, 1], [1, hidden_markov.SYMBOLS], [0, hidden_markov.SYMBOLS]])
    scales = hidden_markov.forward(start, move, emit, grid)[1]
    assert scales.prod(axis=0) == pytest.approx([total, 0.6 * 0.1 + 0.4 * 0.8])


def test_leaks_are_found_with_other_numbers(spark):
    item = "a train leaves at 5 pm with 40 people and the other one at 7 pm with 40 people how many are there"
    filler = "nothing here is like any question that was asked before in this room " * 3
    texts = [filler + item + " " + filler, filler + item.replace("40", "55") + " " + filler, filler, None, "", item.replace("40", "55", 1),
             "5 40 7 " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = {r.doc_id: r.reworded for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert found.pop(5, True) and found == {0: False, 1: True}
    assert benchmark_leaks.drop_leaks(docs, bench.limit(0)).count() == len(texts)


def _leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.reworded for r in benchmark_leaks.find_leaks(docs, bench).collect()}


def test_one_changed_value_does_not_hide_a_leak(spark):
    # Made-up questions; the copies change one of two equal names, or give two values for one.
    items = ["on monday the teacher Anna went to the market to buy some bread and later that day her friend saw Anna near the old bridge",
             "a box has 5 red balls in it and another box next to the first has 5 blue balls so how many balls are in both"]
    texts = [items[0].replace("Anna near", "Berta near"), items[1].replace("5 red", "3 red").replace("5 blue", "7 blue")]
    assert _leaks(spark, texts, items) == {(0, 0): True, (1, 1): True}


def test_exact_copies_of_names_numbers_and_short_items_are_found(spark):
    items = ["Who Painted The Mona Lisa In Paris", "3 5 8 13 21 34", "Capital of Peru?", "Rome Is the old capital", None, ""]
    texts = [f'then they asked "{item}" and went home' for item in items[:4]] + ["capital of", "Capital of Peru", None, "", "1 2 3 5 8 14"]
    assert _leaks(spark, texts, items) == {(0, 0): False, (1, 1): False, (2, 2): False, (3, 3): False, (5, 2): False}


def test_a_long_run_of_a_longer_item_is_a_leak(spark):
    words = [f"word{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for i in range(59)]
    texts = ["before it " + " ".join(words[20:20 + n]) + " after it" for n in (25, benchmark_leaks.RUN_WORDS, benchmark_leaks.RUN_WORDS - 1)]
    assert _leaks(spark, texts, [" ".join(words)]) == {(0, 0): False, (1, 0): False}


def test_main_text_of_unseen_pages(spark):
    import numpy as np
    model, rng = main_text.train_model(), np.random.default_rng(1234)
    right = wrong = missed = 0
    for _ in range(60):
        page = main_text.made_up_page(rng)
        want = Counter(w for node in main_text.read_nodes(page) if node[3][:1] == "q" for w in node[3].split())
        got = Counter(main_text.main_texts([page], model)[0].split())
        right, wrong, missed = right + (got & want).total(), wrong + (got - want).total(), missed + (want - got).total()
    assert wrong <= 0.02 * right and missed <= 0.02 * right
    odd = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>a&amp;b <b>c\n d<p>e<div"), (None, "u", "<" * 5000)],
                                "page_id long, url string, html string")
    assert main_text.extract_main_text(odd, model).count() == 4


@pytest.mark.parametrize("tag", ["<svg-icon></svg-icon>", "<button-group></button-group>", "<svg/>", '<svg class="a>b" />',
                                 "<svg><title>no</title></svg>", "<SCRIPT\n>no</script>", "<script/>no</script>"])
def test_text_after_silent_and_custom_elements_is_read(tag):
    nodes = main_text.read_nodes(f"<p>One.</p>{tag}<p>Two.</p><p>Three.</p>")
    assert [node[3] for node in nodes if node[3]] == ["One.", "Two.", "Three."]


def test_chats_read_back(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [(1, 1, "assistant", "</s>[INST] ok \\ [/INST]"), (1, 0, "user", "<s>a\n"), (2, 0, "us\ner", None),
             (2, None, None, "first"), (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, 3, "user", "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\n<s>a\n\nassistant\n</s>[INST] ok \\ [/INST]\n")
    assert got[1].loss_sha256 == sha("</s>[INST] ok \\ [/INST]") and got[1].n_turns == 2
    assert got[2].turns_sha256 == sha("\nfirst\nassistant\nsame\nassistant\nsame\nus\ner\n\n") and got[2].loss_chars == 8
    assert not formatted.where("rewrites").count()


def test_templates_that_rewrite_history_are_reported():
    only_last = lambda turns: "".join(f"[{t if i == len(turns) - 1 else '...'}]" for i, (_, t) in enumerate(turns))
    assert chat_format.locate_turns([("user", "a"), ("assistant", "b")], only_last)[2]
