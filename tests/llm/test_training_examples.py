"""Sampling, chat formatting and fill-in-middle against brute-force versions, on texts made up for these tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficscope.llm import fill_in_middle as fim
from trafficscope.llm.chat_format import BLOCK_TURNS, ChatTokens, conversation_digests, format_conversations, loss_mask
from trafficscope.llm.fill_in_middle import fill_in_middle, original_text
from trafficscope.llm.importance import best_ranks, bucket_counts, bucket_gains, importance_sample
from trafficscope.llm.frames import stored

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choice("abcdefgo") for _ in range(RANDOM.randint(1, 7))) for _ in range(60)]
ODD = [None, "", " ", "word", "ÉCOLE École école", "日本語 text 🙂", "a" * 40_000, "é" * 9_000, "x1 " * 50, "keep <S> as it is",
       "tail <", "<P", "UPPER lower_case 12-34", "ß" + "k" * 60 + " " + "k" * 60]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(700)
    texts = ODD + [prose(RANDOM.randint(1, 60)) for _ in range(60)] + [prose(20) + "\n" + shared for _ in range(4)] * 2
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, "word", "clash", 1), (None, "an id is missing", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, bucket int")


def word_numbers(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(x.encode()) % 10_000 for x in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def test_importance_sample_equals_direct_computation(spark, docs):
    target = spark.createDataFrame([(prose(30),), (None,), ("école " * 3,)], "text string")
    got = importance_sample(docs, target, percent=25, min_words=5, segment_rows=16)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = docs.select("doc_id", "text").collect()
    s, t = np.zeros(10_000), np.zeros(10_000)
    for r in rows:
        np.add.at(s, word_numbers(r.text), 1)
    for r in target.collect():
        np.add.at(t, word_numbers(r.text), 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    want = []
    for doc_id, text in rows:
        h = int(sha(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        weight = sum(gain[w] for w in word_numbers(text))
        want.append((doc_id, len(word_numbers(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in want if r[1] >= 5), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {r[0]: i + 1 for i, r in enumerate(able[: len(able) // 4])}
    want = [(*r, drawn.get(r[0])) for r in want]
    order = lambda r: (r[0] is None, r[0], r[4] or 0)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)


def test_ranks_are_exact_over_many_segments_with_ties(spark):
    rows = [(i, RANDOM.randint(0, 40)) for i in range(3_000)] + [(7, 20)] * 30 + [(None, 20)] * 3
    stored_rows = stored(spark.createDataFrame(rows, "doc_id long, score long").repartition(7), "scores")
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0]))
    for drawn in (0, 1, 700, len(rows)):
        got = best_ranks(stored_rows, drawn, segment_rows=64).collect()
        assert sorted((r.doc_id is None, r.doc_id, r.score) for r in got) == sorted((r[0] is None, *r) for r in rows)
        ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, drawn + 1))
        assert [(r.doc_id, r.score) for r in ranked] == order[:drawn]


def test_importance_sample_of_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert importance_sample(nothing, nothing).count() == 0
    assert importance_sample(docs, nothing).count() == docs.count()
    assert not bucket_counts(nothing).any() and not bucket_gains(np.zeros(5), np.zeros(5)).any()


def test_fill_in_middle_equals_direct_cuts(docs):
    got = fill_in_middle(docs, percent=95).withColumn("restored", original_text(F.col("form"), F.col("output"))).collect()
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n, h = len(units), sha(f"1:{'' if doc_id is None else doc_id}")
        h = [int(h[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 95:
            row = (n, "plain", None, None, text)
        elif h[3] % 100 < 20:
            row = (n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            row = (n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        want.append((doc_id, *row, text))
    order = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_chunk_summaries_add_up_and_are_shared():
    text = (prose(3_000) + "日本" * 5_000 + "z" * 50_000 + prose(500)).encode()
    cuts = fim.content_cuts(np.frombuffer(text, np.uint8))
    bounds = fim.chunk_bounds(0, len(text), cuts)
    assert bounds[0] == 0 and bounds[-1] == len(text) and all(0 < b - a <= fim.LONGEST_CHUNK for a, b in zip(bounds, bounds[1:]))
    units = fim.Units(text, bounds, fim.Summaries())
    found = re.findall(r"[A-Za-z]+|[^A-Za-z]", text.decode())
    assert units.units[-1] == len(found)
    for n in (0, 1, 17, 4_000, len(found) - 1, len(found)):
        head = "".join(found[:n])
        assert units.end_of(n) == (len(head.encode()), len(head))
    moved = b"other words first: " + text
    again = fim.chunk_bounds(0, len(moved), fim.content_cuts(np.frombuffer(moved, np.uint8)))
    chunks = {text[a:b] for a, b in zip(bounds, bounds[1:])}
    assert sum(moved[a:b] in chunks for a, b in zip(again, again[1:])) >= 0.5 * len(bounds)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


SPELLED = ["</s>[INST] ok [/INST]", r"[\INST] <\\s> \\", "<|endoftext|>", "<<s>", "[", "[INST", "INST]", "[ROLE]x[/ROLE]"]


def turns():
    """Chat turns made up for this test, some of which spell the template's markers."""
    rows = [(1, i, role, text) for i, (role, text) in enumerate(itertools.product(
        ("system", "user", "assistant", "tool [END]", None), [*SPELLED, None, "", "日本語 🙂\n\n  two", "x" * 30_000]))]
    rows += [(2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, None, "assistant", "last"), (3, 5, "user", "first")]
    rows += [(4, 0, "user", "twice")] * 2 + [(None, 0, "user", "no id")]
    rows += [(5, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(2 * BLOCK_TURNS + 10)]
    return rows


def test_conversations_read_back_as_written(spark, vocabulary):
    rows = turns()
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, ids string")
    formatted = format_conversations(table.repartition(5), vocabulary)
    assert {(r.conv_id, r.block) for r in formatted.collect() if r.conv_id == 5} == {(5, 0), (5, 1), (5, 2)}
    got = {r.conv_id: r for r in conversation_digests(formatted, vocabulary).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv_id, row in got.items():
        mine = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1]))
        learnt = "".join(r[3] or "" for r in mine if r[2] == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(mine), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in mine)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))
    assert conversation_digests(format_conversations(table.limit(0), vocabulary), vocabulary).count() == 0


def test_markers_in_texts_never_become_markers(vocabulary):
    chat = ChatTokens(open(vocabulary, encoding="utf-8").read())
    for text in SPELLED:
        ids, at = chat.turn("user", text)
        assert (ids >= chat.first_marker).sum() == 2 and 50256 not in ids
        written = chat.text(ids)
        assert written.startswith("[INST]") and written.endswith("[/INST]")
        assert not re.search(r"</?s>|\[/?(INST|SYS|ROLE)\]", written[6:-7])
        assert chat.unescape(written[6:-7]) == text and list(chat.turns(ids)) == [("user", text)]


def test_loss_mask_covers_learnt_texts_only():
    mask = loss_mask(np.array([3, 5, 2, 4]), np.array([1, 1, 1, 1]), np.array([False, True, True, True]))
    assert mask.tolist() == [False] * 4 + [True] * 3 + [False] * 4 + [True] * 2 + [False]
    assert loss_mask(np.array([], int), np.array([], int), np.array([], bool)).size == 0
