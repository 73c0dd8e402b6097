"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import hashlib
import html
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficscope.llm import bpe, html_text, substring_dedup, toxicity as toxicity_module
from trafficscope.llm.components import connected_components
from trafficscope.llm.decontaminate import benchmark_leaks
from trafficscope.llm.exact_dedup import exact_duplicates
from trafficscope.llm.frames import sample
from trafficscope.llm.language import identify_languages
from trafficscope.llm.line_dedup import remove_repeated_lines
from trafficscope.llm.near_duplicates import band_count, keep_one_of_each, near_duplicates
from trafficscope.llm.quality import keep_good_documents, score_documents
from trafficscope.llm.substring_dedup import remove_repeated_strings
from trafficscope.llm.toxicity import ExampleIndex, toxicity

SCHEMA = "doc_id long, text string, runs string, statistics int"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abdeghilmnoprstu") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n, lines=False):
    words = [RANDOM.choice(VOCABULARY) for _ in range(n)]
    return "".join(w + ("\n" if lines and i % 9 == 8 else " ") for i, w in enumerate(words)).strip()


def corpus():
    """Texts with copies, near copies, shared passages, repeats, nulls and odd characters."""
    base = [prose(n, True) for n in (300, 120, 60, 40, 30)]
    shared = prose(60, True)
    texts = base + base[:3] + [t.replace(" ", "  ", 1) for t in base[:2]]
    texts += [re.sub(r"^\w+", "changed", t) for t in base] + [f"{prose(30)}\n{shared}\n{prose(20)}" for _ in range(6)]
    texts += [None, None, "", " ", "\n\n", "word", "word", "é🙂", "na " * 300, "ab" * 400, "x" * 5000, prose(9000, True)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Further columns bear names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", 1) for i, t in rows], SCHEMA).repartition(3)


def test_exact_duplicates(spark, rows, docs):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def ngrams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, rows, docs):
    sets = {i: ngrams(t) for i, t in rows}
    near = [(a, b) for a, b in itertools.combinations(sets, 2)
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    want = {(i, group[i], sum(i in pair for pair in near)) for i in sets}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    assert (1 - 0.8**4) ** band_count(0.8) < 1e-4


def test_near_duplicates_in_buckets_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("trafficscope.llm.near_duplicates.BLOCK_NGRAMS", 200)
    texts = [prose(200) for _ in range(8)]
    docs = spark.createDataFrame([(i, texts[i // 2] + " end" * (i % 2)) for i in range(16)], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, i - i % 2, 1) for i in range(16)}


def test_one_text_without_words_stays(spark):
    rows = [(1, "same few words"), (2, ""), (3, None), (4, "same few words"), (5, " \n"), (6, "others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == {1, 2, 6}


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (45, 50), (60, 60)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert found == {(i, 0) for i in range(21)} | {(40, 40), (45, 40), (50, 40)}


def test_repeated_lines(spark, rows, docs):
    lines, cut = {i: t.split("\n") for i, t in rows if t is not None}, {i: set() for i, _ in rows}
    for size in range(1, 1025):
        seen = set()
        for i, text in lines.items():
            for at in range(len(text) - size + 1):
                run = tuple(text[at : at + size])
                if run in seen and sum(map(len, run)) >= 150:
                    cut[i].update(range(at, at + size))
                seen.add(run)
    want = {(i, t if t is None else "\n".join(x for at, x in enumerate(lines[i]) if at not in cut[i]), len(cut[i])) for i, t in rows}
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert {(r["doc_id"], r["text"], r["removed_lines"]) for r in result.collect()} == want
    assert sum(map(len, cut.values())) > 20


@pytest.mark.parametrize("lines, width", [(3, 70), (7, 37), (5, 31), (1, 150), (4, 37)])
def test_repeated_runs_of_any_number_of_lines(spark, lines, width):
    shared = "\n".join(prose(width)[:width - 1] + "." for _ in range(lines))
    docs = spark.createDataFrame([(i, f"{prose(9)}\n{shared}\n{prose(9)}") for i in range(3)], "doc_id long, text string")
    removed = {r["doc_id"]: r["removed_lines"] for r in remove_repeated_lines(docs).collect()}
    assert removed == {0: 0} | dict.fromkeys((1, 2), lines if lines * width >= 150 else 0)


def test_repeated_strings(spark, rows, docs):
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(covered))]
        want[i] = len(data), spans, bytes(b for b, c in zip(data, covered) if not c)
    found = {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in remove_repeated_strings(docs).collect()}
    assert found == want


def test_benchmark_leaks(spark):
    item = "In the town of Bergen a ferry carries 240 cars and needs 35 minutes for the trip so how many cars cross the bay while Maria waits in Bergen for two hours"
    other = item.replace("Bergen", "Oslo").replace("240", "90").replace("35", "12").replace("Maria", "Tom")
    broken = item.replace("Bergen", "Oslo", 1)  # one place name became two
    docs = [(1, prose(50) + ". " + item + ". " + prose(30)), (2, prose(20) + ". " + other), (3, prose(200)), (4, broken), (5, None), (6, "")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 7), (2, 7)}


def leaks(spark, docs, items):
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert len({(r["doc_id"], r["item_id"]) for r in found}) == len(found)
    return {(r["doc_id"], r["item_id"]) for r in found}


def test_leaks_with_other_names_or_further_words(spark):
    names = "Tom has 12 apples. Tom buys 5 more apples. How many apples does Tom have now?"
    words = prose(40).split()
    longer = " ".join(words[:20] + ["indeed"] + words[20:])
    docs = [f"{prose(20)}. {names.replace('Tom', 'Anna')} {prose(9)}", f"{prose(30)} {longer} {prose(30)}", prose(90), names.lower()]
    assert leaks(spark, docs, [names, " ".join(words)]) == {(0, 0), (1, 1), (3, 0)}


def test_leaks_of_short_items_and_of_many_numbers(spark):
    recipe = "Mix 3 kg flour, 2 kg sugar, 1 kg butter, 4 kg nuts"
    items = [recipe, "What is the capital of France?", "Add 1 g, 2 g, 3 g, 4 g, 5 g"]
    docs = [f"{prose(20)}. {item} {prose(9)}" for item in items]
    docs += [re.sub(r"\d", lambda n: str(int(n[0]) + 4), recipe), "What is the capital of Spain?", "the capital of France", prose(90)]
    assert leaks(spark, docs, items) == {(0, 0), (1, 1), (2, 2), (3, 0)}


def test_marginals_are_exact():
    for _ in range(20):
        n = RANDOM.randint(1, 7)
        parents = [-1] + [RANDOM.randrange(i) for i in range(1, n)]
        unary, edge = [RANDOM.gauss(0, 2) for _ in range(n)], [RANDOM.gauss(0, 1) for _ in range(4)]
        total, one = 0.0, [0.0] * n
        for s in itertools.product((0, 1), repeat=n):
            p = math.exp(sum(u * x for u, x in zip(unary, s)) + sum(edge[2 * s[parents[i]] + s[i]] for i in range(1, n)))
            total += p
            one = [a + p * x for a, x in zip(one, s)]
        assert np.allclose([x / total for x in one], html_text.marginals(parents, unary, edge)[0])


def test_page_text_of_stored_pages(spark, small_dir):
    for page in spark.read.parquet(f"{small_dir}/pages.parquet").where("html IS NOT NULL").limit(50).collect():
        article = re.search(r"(?s)<article>(.*?)</article>", page["html"])[1]
        blocks = (re.sub(r"<br>|</?b>", " ", b) for b in re.split(r"</?(?:p|h1)>", article))
        want = "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))
        assert html_text.page_text(page["html"]) == want
    assert html_text.page_text(None) == html_text.page_text("") == html_text.page_text("<p></p>") == ""


@pytest.mark.parametrize("start", ["<body>", "", "<body><div>", "<main>"])
def test_page_text_without_end_of_head(start):
    story = "".join(f"<p>{prose(40)}.</p>" for _ in range(4))
    head = "<!doctype html><html><head><meta charset=utf-8><title>Name</title><script>let a = 1</script>"
    page = f"{start}<article><h1>Title</h1>{story}</article>"
    assert html_text.page_text(head + page) == html_text.page_text(f"{head}</head>{page}") != ""


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(name):
    path = bpe.tokenizer_file(name)
    with open(path, encoding="utf-8") as file:
        own, library = bpe.Transducer(file.read()), Tokenizer.from_file(path)
    letters = "etaoinshrdlu ETΣσİé́日本🙂½² .,!?'_1234\n\t\x1c\x85"
    texts = ["".join(RANDOM.choice(letters) for _ in range(n)) for n in [0, 1, 5, 40, 300] * 60]
    texts += ["".join(RANDOM.choice("ationsthe") for _ in range(4000)), "a" * 3000, "<|endoftext|>x <|endoftext|>", "it's we'LL"]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert "".join(own.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_languages(spark):
    words = {"aa": ["lumo", "tarila", "mesolu", "rimo"], "bb": ["kraxt", "strunk", "wegzt", "dorf"]}
    text = lambda lang, n: " ".join(RANDOM.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa"), (91, "12 !?", "bb"), (92, text("bb", 30), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, docs.where("doc_id < 10 OR doc_id > 80")).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows[:40]) and found[92][0] == "bb"
    assert found[90] == found[91] == ("und", 0.0)
    assert {r["lang_pred"] for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    even = F.col("doc_id") % 2 == 0
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"), allowMissingColumns=True)
    scored = score_documents(docs, labels.where(even)).persist()
    right = scored.join(labels.where(~even), "doc_id").agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert scored.count() == docs.count() and right > 0.97
    assert scored.where("doc_id < 0").select("score").distinct().count() == 1
    kept = keep_good_documents(docs, labels.where(even))
    assert kept.columns == docs.columns and 0.7 < kept.count() / docs.count() < 0.97


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity_module, "BLOCK", 128)  # several blocks, some of which can be left out
    idf = np.linspace(1, 3, 30)
    vector = lambda: (sorted(RANDOM.sample(range(30), RANDOM.randint(1, 6))), None)
    vectors = [(t, [RANDOM.randint(1, 4) for _ in t]) for t, _ in (vector() for _ in range(700))]
    index = ExampleIndex(list(range(700)), np.zeros(700), vectors, idf)
    dense = np.zeros((700, 30))
    for i, (t, n) in enumerate(vectors):
        dense[i, t] = index.weights(t, n)
    for t, n in vectors[::29]:
        q = np.zeros(30)
        q[t] = index.weights(t, n)
        cosine = (dense @ q).round(12)
        assert index.nearest(t, n, 15)[0].tolist() == np.lexsort((np.arange(700), -cosine))[:15].tolist()


def test_toxicity(spark):
    rows = [(i, prose(40) + (f" {RANDOM.choice(['grubble', 'snarfo'])} " if i % 4 == 0 else " ") + prose(10)) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity(docs, labels).collect()}
    assert all((score[i] >= 0.7) == (i % 4 == 0) for i in range(400)) and score[900] == score[901] < 0.3
    assert {r["score"] for r in toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_few_labelled_texts_still_tell_toxic_ones(spark):
    docs = spark.createDataFrame([(i, prose(30) + (" vile" if i % 2 else " kind")) for i in range(24)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(16)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity(docs, labels).collect()}
    assert min(score[i] for i in (17, 19, 21, 23)) > max(score[i] for i in (16, 18, 20, 22))


def test_marks_and_symbols_alone_are_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")]
    rows += [(3, "\u2764\ufe0f", None), (4, "1\ufe0f\u20e3 2\ufe0f\u20e3", None), (5, "the dog \u2764\ufe0f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, docs).collect()}
    assert got[3] == got[4] == ("und", 0.0) and got[5][0] == "en"


def test_strings_of_keys_larger_than_a_shard(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_FRAGMENTS", 3)
    shared = prose(60)
    texts = [f"{prose(5)} {shared} {prose(5)}" for _ in range(40)] + [shared] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw, gone = text.encode(), set()
        for a in range(len(raw) - 99):
            if raw[a : a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(raw[a : a + 100])
        want[i] = bytes(b for a, b in enumerate(raw) if a not in gone)
    assert {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_strings(docs).collect()} == want


def test_repeated_strings_with_repeated_rows_and_missing_ids(spark):
    text, other = prose(80), prose(40)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, other), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in remove_repeated_strings(docs).collect())
    assert got == [(0, text), (1, text), (1, text), (2, ""), (3, other), (4, "")]


def test_sample_takes_the_lowest_hashes(spark):
    rows = spark.range(9_000).select(F.col("id").alias("doc_id"))
    want = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(300).collect()
    assert sample(rows, 300).collect() == want and sample(rows, 20_000).count() == 9_000


def test_every_character_is_encoded_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.Transducer(open(path, encoding="utf-8").read())
    characters = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x110000))]
    for i in range(0, len(characters), 100_000):
        texts = [f"a{c}b1" for c in characters[i : i + 100_000]]
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert [t for t, e in zip(texts, expected) if np.frombuffer(own.encode(t), "<u4").tolist() != e.ids] == []


@pytest.mark.parametrize("names", ["comments", "comment-list", "comments-area", "user-comments", "replies", "discussion", "disqus_thread"])
def test_reader_comments_inside_an_article_are_left_out(names):
    page = f"""<html><body><nav><a href="/">Start</a></nav><article><h1>Bees in the city</h1>
    <p>More and more people keep bees on their roofs.</p><p>The honey tastes of lime trees.</p>
    <section class="{names}"><h3>Readers write</h3><div class="comment"><p>I have kept two hives since spring and can only recommend it.</p></div>
    </section></article><footer>Imprint</footer></body></html>"""
    assert html_text.page_text(page) == (
        "Bees in the city\nMore and more people keep bees on their roofs.\nThe honey tastes of lime trees.")


def test_unclosed_tags_take_linear_time():
    def seconds(n):
        started = time.process_time()
        html_text._Page.read("<p><button>" + "<div><i>" * n + "text")
        return time.process_time() - started

    seconds(1_000)
    assert seconds(40_000) < 25 * max(seconds(4_000), 0.01)
