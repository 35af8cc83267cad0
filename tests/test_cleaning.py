"""Test HTML stripping and text cleaning. The inputs are synthetic, and many are intentionally malformed."""

import random
import time
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagloom.functions import html, text, tokens
from tagloom.operators.cleaning import TextCleaner
from tests.helpers import physical_plan, rows_of


@pytest.fixture
def apply(spark):
    def run(column_fn, texts):
        df = spark.createDataFrame(list(enumerate(texts)), "position int, text string")
        return [
            value
            for _, value in rows_of(
                df.select("position", column_fn(F.col("text")).alias("value"))
            )
        ]

    return run


class VisibleTextParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.pieces = []
        self.feed(markup)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.pieces.append(data)


def test_strip_html_on_edge_cases(apply):
    cases = {
        None: "",
        "<p></p>": "",
        "mal<i>aria</i><br><br> care": "mal aria  care",
        "<a title=\"a > b\" href='>'>link</a>": "link",
        "<a title=don't>link</a>": "link",
        "<Script>if (a<b) x='</p>'</sCRIPT >after": "after",
        "<scripture>kept</scripture><style-guide>too</style-guide>": "kept too",
        "a<!-- <b>\n> -->b<!DOCTYPE html>c<?php ?>d": "a b c d",
        "1 < 2, <5 and <> stay <b": "1 < 2, <5 and <> stay <b",
        "&amp;lt; &lt;b&gt; &unknown; R&D & &#; &#x;": "&lt; <b> &unknown; R&D & &#; &#x;",
        'cut <a title="a > b" hre': 'cut <a title="a > b" hre',
        "&am<b>p;": "&am p;",
        "a<!-- x<p class='y'>b</p>c": "a<!-- x b c",
        "<i>a</i><STYLE>b<br>c <b": "a <STYLE>b c <b",
    }
    assert apply(html.strip_html, cases) == list(cases.values())


def test_large_unclosed_markup_is_preserved_within_time_limit(apply):
    texts = [
        unit * (2**20 // len(unit))
        for unit in ("x<y ", "<!--", "<!-- >", "<script>", "</script ", '<a b=">" ')
    ]
    texts.append("<script>" + texts[4])
    start = time.perf_counter()
    assert apply(html.strip_html, texts) == texts
    assert apply(text.report_text, texts)[0].count("y") == texts[0].count("y")
    assert time.perf_counter() - start < 60


def test_decode_entities_matches_standard_library(apply):
    code_points = [
        0,
        9,
        38,
        65,
        128,
        129,
        146,
        159,
        160,
        0xD800,
        0xFEFF,
        0x1F691,
        0x110000,
        10**12,
    ]
    entities = [f"&{name}" for name in html5 if name.endswith(";")]
    entities += [
        pattern.format(code_point)
        for code_point in code_points
        for pattern in ("&#{};", "&#x{:x};", "&#X000000{:X};")
    ]
    assert apply(html.decode_entities, entities) == [
        unescape(entity) for entity in entities
    ]


def test_strip_html_matches_html_parser_on_random_markup(apply):
    parts = [
        "well",
        " ",
        "\r\n",
        "é",
        "&amp;",
        "&rsquo;",
        "&#160;",
        "<p>",
        "</P>",
        "<br/>",
        "<a href='x>y' id=1>",
    ]
    parts += [
        "<!-- <i> -->",
        "<script>a<b && c</script>",
        "<STYLE media=all>p > a {}</STYLE>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)]
    assert apply(html.strip_html, texts) == [
        " ".join(VisibleTextParser(markup).pieces) for markup in texts
    ]


def test_long_tags_and_texts_are_processed_without_truncation(apply):
    markup = (
        "<img "
        + "a='>' " * 50_000
        + ">"
        + "word&nbsp;" * 50_000
        + "<!--"
        + "-" * 100_000
        + "-->end"
    )
    assert apply(html.strip_html, [markup]) == ["word\xa0" * 50_000 + " end"]


def test_minimal_text_trims_only_leading_and_trailing_unicode_whitespace(apply):
    assert apply(
        text.minimal_text, ["\x85\t<p>&nbsp;CAFÉ  3.1\xa0x</p>\r\n", None]
    ) == ["café  3.1\xa0x", ""]


def test_lower_case_ignores_jvm_locale(spark, apply):
    locale = spark._jvm.java.util.Locale
    original = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("lt"))
    try:
        assert apply(text.lower_case, ["ÌÍ İ ΟΔΟΣ"]) == ["ÌÍ İ ΟΔΟΣ".lower()]
    finally:
        locale.setDefault(original)


def test_report_terms_normalize_accents_and_compatibility_characters(apply):
    raw = "<b\n>Café</b> \N{LATIN SMALL LIGATURE FI}eld m² ne\N{COMBINING ACUTE ACCENT}e a &amp; søvane"
    actual = tokens.unaccented_terms(pa.array(apply(text.report_text, [None, raw])))
    assert actual.words.to_pylist() == [
        "cafe",
        "field",
        "m2",
        "nee",
        "amp",
        "søvane",
    ] and set(actual.documents) == {1}


def test_ngrams_join_adjacent_words_within_each_document():
    actual = tokens.terms(pa.array(["aa, a bb cc", "", "dd"]), ngrams=3)
    assert actual.words.to_pylist() == [
        "aa",
        "bb",
        "cc",
        "dd",
        "aa bb",
        "bb cc",
        "aa bb cc",
    ]
    assert actual.documents.tolist() == [0, 0, 0, 2, 0, 0, 0]
    assert len(tokens.terms(pa.array([""]), ngrams=3).words) == 0


def test_full_cleaning_with_english_stop_words(spark):
    cases = {
        "<p>Under-five <b>mortality</b> in 3.8.1</p>": "underfive mortality",
        "See https://a.org/x?y=1 and www.b.org now, awww!": "see",
        "Don't café HIV/AIDS": "dont caf hivaids",
        "mal<i>aria</i>&nbsp;care &amp; TB": "mal aria care",
        '<script>var t="</p>";</script><!-- ad -->water': "water",
        "123 !!": "",
    }
    rows = [(row_id, raw, "Open Call") for row_id, raw in enumerate(cases)]
    docs = spark.createDataFrame(rows, "row_id long, body string, kind string")
    cleaner = TextCleaner.english(spark)
    assert rows_of(
        cleaner.clean(docs, "body", None).select("row_id", "clean_text")
    ) == list(enumerate(cases.values()))
    assert rows_of(
        cleaner.clean(docs, "body", "kind").select("row_id", "clean_text", "n_words")
    ) == [
        (n, f"doctype_open_call {words}".strip(), len(words.split()))
        for n, words in enumerate(cases.values())
    ]


def test_lexicon_over_broadcast_limit_falls_back_to_equivalent_join(spark, awkward_dir):
    docs = spark.read.parquet(f"{awkward_dir}/labelled_docs.parquet")
    entries = [("the", None), ("wells", "well"), ("and", "plus"), ("and", None)]
    lexicon = spark.createDataFrame(entries, "word string, lemma string")
    broadcast, joined = (TextCleaner(lexicon, limit).clean(docs) for limit in (4, 3))
    assert "Join" not in physical_plan(broadcast) and "Join" in physical_plan(joined)
    assert rows_of(joined) == rows_of(broadcast)


def test_lexicon_join_handles_multiple_blocks_duplicate_rows_and_unmatched_blocks(
    spark,
):
    text = F.when(F.col("id") < 3_000, "The wells").when(
        F.col("id") < 5_000, "other words"
    )
    docs = spark.range(0, 7_000, 1, 1).select(
        (F.col("id") % 10).alias("row_id"), text.alias("text")
    )
    lexicon = spark.createDataFrame(
        [("the", None), ("wells", "well")], "word string, lemma string"
    )
    cleaner = TextCleaner(lexicon, max_broadcast_rows=1)
    counts = cleaner.clean(docs, type_col=None).groupBy("clean_text", "n_words").count()
    assert rows_of(counts) == [
        ("", 0, 2_000),
        ("other words", 2, 2_000),
        ("well", 1, 3_000),
    ]
    assert cleaner.clean(docs.limit(0), type_col=None).isEmpty()
