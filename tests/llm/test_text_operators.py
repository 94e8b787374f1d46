"""Mixing, token counts, languages, page text, quality grades, revisits and the pipeline on small tables."""

from __future__ import annotations

import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pulsegrid.llm import html_text, language, mixing, quality, queries, token_counts, warc


def _targets(sizes: dict, weights: list[float], budget: float, most: float) -> dict:
    """Targets by the rule itself: share by weight, stop at the limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = dict.fromkeys(names, 0.0), budget * sum(sizes.values())
    while rest > 1e-6:
        free = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        share = rest / sum(weight[s] for s in free)
        rest = 0.0
        for s in free:
            wanted = target[s] + share * weight[s]
            target[s] = min(wanted, most * sizes[s])
            rest += wanted - target[s]
    return target


@pytest.mark.parametrize("block_rows", [50_000, 7])
def test_mix_meets_its_targets(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    rows = [(i, ["b", "a", None, "c", "Z", "hot", "hot", "hot"][i % 8], i * 37 % 101) for i in range(400)] + [(7, "a", 9), (7, "a", 9), (1000, "void", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("clash"))
    plan = mixing.plan_mix(docs, queries.CURRICULA).cache()
    assert plan.count() == len(rows)
    sizes: dict = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    by_source = {r["source"]: r for r in plan.groupBy("row.source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()}
    for source, target in _targets(sizes, [3, 1, 2], 1.5, 2).items():
        got = by_source[source]
        assert got["target"] == pytest.approx(target) and abs(got["taken"] - target) <= 1
        assert got["size"] == sizes[source] and got["over"] <= 0
    again = mixing.plan_mix(docs.repartition(5), queries.CURRICULA)
    assert again.exceptAll(plan).isEmpty()
    order = [r["mix_at"] for r in mixing.in_training_order(plan).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1


def test_mix_of_nothing_and_moments_of_a_schedule(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.plan_mix(empty, queries.CURRICULA).count() == 0
    knots = ((0.0, 0.0), (0.5, 2.0), (1.0, 0.0))  # half of the area lies before the middle
    share = spark.createDataFrame([(0.0, 0.0), (0.125, 0.25), (0.5, 0.5), (0.875, 0.75), (1.0, 1.0)], "share double, at double")
    for r in share.select("at", mixing.moment(knots, F.col("share")).alias("got")).collect():
        assert r["got"] == pytest.approx(r["at"])
    counted = spark.createDataFrame([("a b c\x0bd \n",), (None,), ("",)], "t string").select(mixing.word_count(F.col("t"))).collect()
    assert [r[0] for r in counted] == [3, 0, 0]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return token_counts.TokenCounter(tokenizer, token_counts.single_token_words(tokenizer))


ODD_TEXTS = ["", " \n", "It's they'LL <|endoftext|> x", "ΑΣ Σ ΟΔΟΣ.", "İstanbul ǅ ß ﬁ", "éá̧ x̀", "漢字かな 1234", "a" * 3000,
             "\u0085   tab\x1c\x1f", "👩‍👩‍👧 ok!!", "x_y___z $$$###", "₿ ½ ² Ⅷ ١٢", "<|startoftext|>", "\x00\x7f"]


def test_token_counts_equal_the_tokenizer_on_odd_texts(tokenizer, counter):
    assert counter.count(ODD_TEXTS) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in ODD_TEXTS]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_token_counts_equal_the_tokenizer(tokenizer, counter, texts):
    assert counter.count(texts) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_token_count_table(spark, tokenizer):
    docs = spark.createDataFrame([(1, "é a"), (2, None), (3, "a b " * 1025)], "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    got = token_counts.count_tokens(docs, tokenizer.to_str()).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, 4, 2, False), (2, 0, 0, False), (3, 4100, 2050, True)]


def test_languages_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = queries.identify_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", "en"), (4, "the thing", "en"), (5, "x" * 70_000, None)],
                                 "doc_id long, text string, lang string")
    learned = language.learn_profiles(docs)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, learned).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4] == ("en", 1.0) and got[5][0] == "en"
    assert {r["lang_pred"] for r in language.identify_languages(docs, learned.limit(0)).collect()} == {"und"}


LONG = "Plain words of an article that goes on for a while. " * 3 + "End."
PAGES = {
    None: "", "": "", "just text": "just text", "<div><p>Unclosed": "Unclosed", "<nav><a href=x>Menu</a></nav>": "",
    "<body><header><h1>Site</h1></header><div class=post><h1>A headline</h1><div><p>First   paragraph with <a href=x>a link</a> &amp; words.</p>"
    "<ul><li>one<li>two</ul><p>Second<br>line</div></div><div class='comments'><p>I liked it a lot!</p></div><footer>(c)</footer></body>":
        "A headline\nFirst paragraph with a link & words.\none\ntwo\nSecond line",
    "<script>if (a < b) '</p>'</script><article><header><h1>T</h1></header><p>x &lt;b&gt; &#233;</p><form>Name</form></article>": "T\nx <b> é",
    f"<article><h1>T</h1><p>{LONG}</p><section id='related-work'><h2 id=menu>Related work</h2><p>{LONG}</p></section></article>":
        f"T\n{LONG}\nRelated work\n{LONG}",
    f"<div class=top><h1>T</h1></div><div class=post><p>{LONG}</p><h2 id='social-impact'>Impact</h2><p>{LONG}</p></div>"
    "<div class='related-posts'><a href=x>One more</a></div>": f"T\n{LONG}\nImpact\n{LONG}",
    f"<p>{LONG}</p>" + "<a href=" * 10_000: LONG,
    "<article><p>" + "deep " * 5 + "<div>" * 3000 + "end": "deep deep deep deep deep\nend",
}


def test_main_text_of_pages(spark):
    rows = list(enumerate(PAGES))
    pages = spark.createDataFrame(rows, "page_id int, html string").withColumn("text", F.lit("clash"))
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages).collect()}
    assert got == {i: (PAGES[html], len(PAGES[html])) for i, html in rows}


def test_main_text_takes_time_in_line_with_the_page():
    start = time.process_time()
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"
    assert html_text.main_text("<table><tr><td>cell" * 5_000).count("cell") == 5_000
    assert time.process_time() - start < 10  # a search through all open tags takes a minute


def test_quality_grades_of_documents_without_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    graded = docs.join(labels, "doc_id").withColumn("grade", F.expr("case when toxic = 1 then 0 when quality = 0 then 1 else 2 end"))
    model = quality.fit(graded.where("doc_id % 4 != 2"), 3)
    assert model[1][0] < model[1][1]
    found = quality.grade_documents(graded.where("doc_id % 4 = 2").select("text", "grade"), model, wanted=2)
    kept = {r["grade"]: r["kept"] for r in found.groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.95 and kept[0] < 0.2 and kept[1] < 0.3


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None)], "doc_id long, text string, grade int")
    found = quality.grade_documents(docs.select("doc_id", "text"), quality.fit(docs, 3), wanted=2).collect()
    assert [r["expected_grade"] for r in found] == pytest.approx([1.0, 1.0])


def test_revisits_take_the_latest_earlier_response(spark):
    # Archive records made up for this test.
    day = lambda n: f"2026-01-{n:02d} 00:00:00"
    rows = [("a", "response", "http://www.X.org:80/p?b=2&a=1#f", day(1), "ETag: \"1\"\r\nContent-Type: text/html\r\nAge: 5", "one"),
            ("b", "response", "https://x.org/p?a=1&b=2", day(9), "ETag: \"2\"\r\nLast-Modified: d", "two"),
            ("c", "revisit", "x.org/p?a=1&b=2", day(5), "etag: W/\"1\"\r\nContent-Type: none\r\nAge: 7", None),
            ("d", "revisit", "x.org/p?a=1&b=2", day(9), "ETag: \"2\"", None), ("e", "revisit", "x.org/p?a=1&b=2", day(20), "Last-Modified: d", None),
            ("f", "revisit", "x.org/p?a=1&b=2", day(21), "Date: now", None), ("g", "revisit", "x.org/other", day(21), None, None),
            ("h", "revisit", None, day(21), None, None), ("i", "revisit", "x.org/p?a=1&b=2", None, "ETag: \"2\"", None)]
    records = spark.createDataFrame(rows, "record_id string, kind string, url string, captured_at string, http_headers string, body string")
    records = records.withColumn("captured_at", F.to_timestamp("captured_at")).withColumn("page", F.lit("clash"))
    got = {r["record_id"]: r for r in warc.resolve_revisits(records).collect()}
    assert {k: (r["response_id"], r["status"], r["body"]) for k, r in got.items()} == {
        "c": ("a", "resolved", "one"), "d": ("a", "changed", None), "e": ("b", "resolved", "two"), "f": ("b", "unproven", None),
        "g": (None, "missing", None), "h": (None, "missing", None), "i": (None, "missing", None)}
    assert got["c"]["headers"] == {"etag": "W/\"1\"", "content-type": "text/html", "age": "7"}
