"""Columns of the caller pass through unchanged, whatever their names; words are counted by any white space."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlens.llm.html_text import extract_main_text, page_text
from matchlens.llm.mixing import count_words, sample_to_targets
from matchlens.llm.staging import split_by_keys

NAMES = ["_word", "_bit", "_maybe", "_set", "_chance", "_source", "word", "bit", "mask", "row", "maybe", "of_source"]


def test_callers_columns_stay(spark):
    docs = spark.createDataFrame([(i, f"s{i % 2}", i) for i in range(20)], "doc_id long, source string, n long")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in NAMES})
    maybe, others = split_by_keys(docs, docs.where("doc_id < 3").select("doc_id"), ["doc_id"])
    sampled = sample_to_targets(docs, F.col("n"), {"source": 0.5}).drop("probability", "sampled")
    for result in (maybe.unionByName(others), sampled):
        assert result.columns == docs.columns
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, docs.collect()))
    assert {0, 1, 2} <= {r["doc_id"] for r in maybe.collect()}


def test_words_are_counted_by_any_white_space(spark):
    texts = ["a\tb\tc\td", "two    words", "  one\n", "\n \t", "", None, "a\r\nb\x0bc\x0cd e", "\x01 \x02\x01  \x02", "é x y"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", count_words(F.col("text")).alias("n")).collect()
    assert [r["n"] for r in rows] == [len((t or "").encode().split()) for t in texts]


PAGE = ("<body><div class=top>Our site</div><div class='{box}'><h1>Title {i}</h1><p>Text {i}</p>"
        "<div class=social-impact><p>Impact {i}</p></div></div><div class=cookie-notice>{notice}</div>"
        "<div class=comments><p>{comments}</p></div></body>")


def test_asides_are_told_by_whole_names_not_by_length(spark):
    """Made-up pages with a short article under a long notice and far longer comments."""
    long_notice, comments = "We use cookies. " * 50, "I disagree entirely. " * 200
    rows = [(i, f"http://h/{i}", PAGE.format(box="post", i=i, notice=long_notice, comments=comments + str(i))) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nText {i}\nImpact {i}" for i in range(6)}
    article = f"<main><article><h1>T</h1><p>Text</p><div class=comments>{comments}</div></article><div id=comments>{comments}</div></main>"
    assert page_text(article, None) == "T\nText"


def test_the_template_rests_on_occurrence_vectors(spark):
    """A container that occurs differently often on each page is no part of the template, so its text can't be the slot."""
    def texts(times):
        rows = [(i, f"http://h/{i}", f"<body><div class=top>Our site</div>{f'<div class=post><p>Text {i}</p></div>' * times(i)}</body>")
                for i in range(6)]
        frame = spark.createDataFrame(rows, "page_id long, url string, html string")
        return {r["page_id"]: r["text"].split("\n")[0] for r in extract_main_text(frame).collect()}

    assert texts(lambda i: 1) == {i: f"Text {i}" for i in range(6)}
    assert texts(lambda i: 1 + i) == {i: "Our site" for i in range(6)}
