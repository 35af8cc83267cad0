"""Tests of licence scanning against a brute-force phrase search."""

import random

import pytest

from tagloom.llm import jobs
from tagloom.llm.licence_templates import Template
from tagloom.llm.licences import scan_licences
from tests.helpers import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    sort_rows,
    read_rows,
    write_tables,
)

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_NOTICE = (
    "Permission is hereby granted, free of charge, to any person or firm obtaining a copy\n * of this software and "
    "documentation files (the 'Software'), to deal in the Software without restriction"
)


def expected_row(doc_id, text, *_):
    words = alphanumeric_words(text)
    phrases = [(name.split(), label) for name, label in NAMES.items()]
    matches = [
        (i, label)
        for name, label in phrases
        for i in range(len(words))
        if words[i : i + len(name)] == name
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_finds_family_names_as_consecutive_words(spark, tmp_path, tiny_dir):
    rng = random.Random(2)
    parts = [
        "GNU General",
        "public",
        "LICENSE",
        "licenses",
        "apache",
        "cc",
        "By",
        "mit",
        "mİt",
        "é",
    ]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", "-", "_\n", ""]) for _ in range(40)
        )
        for _ in range(80)
    ]
    texts += ["cc by " * 20_000, "GNU general public license"]
    documents = [
        *enumerate(texts, 1_000),
        *EDGE_CASE_DOCUMENTS,
        *read_rows(tiny_dir, "documents"),
    ]
    rows = jobs.scan_licences(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        expected_row(*document) for document in documents
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_edited_notices_require_key_phrases_to_match(spark):
    texts = [
        MIT_NOTICE,
        MIT_NOTICE.replace("without", "with"),
        "Licensed under CC BY-NC 4.0.",
        "free of charge",
    ]
    scanned = scan_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    )
    rows = scanned.orderBy("doc_id").collect()
    assert [row.labels for row in rows] == [["mit"], [], ["cc-by", "cc-by-nc"], []]
    assert 0.8 < rows[0].score < 1 and rows[0].matches[0].position == 4


def test_key_phrases_alone_do_not_match_template(spark):
    template = Template("own", "one two three four five six seven", ("one two",))
    docs = spark.createDataFrame(
        [("one two",), ("one two three x four five six",)], "text string"
    )
    assert [
        row.labels for row in scan_licences(docs, [template]).orderBy("text").collect()
    ] == [[], ["own"]]
    with pytest.raises(ValueError, match="not part of its template"):
        scan_licences(docs, [Template("own", "one two", ("three",))])


def test_scan_uses_no_python_udf_or_shuffle(spark, tiny_dir):
    plan = physical_plan(
        scan_licences(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1


def test_match_position_uses_first_key_phrase_on_frequency_tie(spark):
    docs = spark.createDataFrame([("so one two three four",)], "text string")
    templates = [
        Template("own", "one two three four", phrases)
        for phrases in (("one", "four"), ("four", "one"))
    ]
    assert [match[:2] for match in scan_licences(docs, templates).first().matches] == [
        (1, 0),
        (4, 1),
    ]


def test_job_does_not_rescan_documents_after_computing_word_weights(spark, tiny_dir):
    scanned = jobs.scan_licences(spark, tiny_dir)
    assert not any("documents.parquet" in path for path in scanned.inputFiles())
    assert not any(
        node in physical_plan(scanned)
        for node in ("regexp_extract_all", "Python", "Exchange")
    )


def test_column_projection_does_not_change_results(spark, tmp_path):
    documents = [
        (1, MIT_NOTICE),
        (1, "by CC, not the MIT-License"),
        (None, "cc by"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = jobs.read_table(
        spark, write_tables(tmp_path, documents=documents), "documents"
    )
    projected = scan_licences(docs, keep=["doc_id"])
    assert projected.columns == ["doc_id", "n_words", "matches", "labels", "score"]
    assert sort_rows(projected.collect()) == sort_rows(
        scan_licences(docs).select(projected.columns).collect()
    )
    labelled = projected.filter("score > 0").select("doc_id", "labels")
    assert sort_rows(labelled.collect()) == [
        (1, ["mit"]),
        (1, ["mit"]),
        (None, ["cc-by"]),
    ]
    assert scan_licences(docs.limit(0), keep=["doc_id"]).isEmpty()


@pytest.mark.parametrize(("wording", "matching"), [("kit", [0, 5]), ("Été", [3])])
def test_matching_is_case_insensitive_for_ascii_only(spark, wording, matching):
    # The last two texts are deliberately invalid UTF-8.
    texts = [
        *map(str.encode, ["É KIT", "\N{KELVIN SIGN}it", "Kİt", "ÉTé", "été"]),
        b"\xe2 KIT \xf0",
        b"\xe2kit",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text binary")
    rows = sorted(
        scan_licences(docs, [Template("own", wording)], keep=["doc_id"]).collect()
    )
    assert [row.doc_id for row in rows if row.labels] == matching
    assert [row.n_words for row in rows] == [2, 1, 1, 1, 1, 3, 1]
