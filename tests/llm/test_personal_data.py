"""Test PII detection against reference regular expressions. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.identifiers import candidates, find_seed_spans
from tagloom.llm.jobs import locate_personal_data
from tagloom.llm.personal_data import (
    discovery_recall,
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_rows, read_rows, write_tables


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(value):
    return (
        sum(
            int(digit)
            for i, char in enumerate(extract_digits(value)[::-1])
            for digit in str(int(char) << i % 2)
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_spans(text):
    spans = []
    for kind, (pattern, is_valid) in RULES.items():
        spans += [
            (*match.span(), kind)
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[0])


@settings(deadline=None, database=None, max_examples=1_500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é0",
                "b.c",
                "1.2",
                "256",
                "0255",
                "4111111111111111",
                "+1 555 010 99",
            ]
        )
    )
)
def test_seed_spans_are_validated_leftmost_matches(parts):
    text = "".join(parts)
    assert [span[:3] for span in find_seed_spans(text)] == expected_spans(text)


def test_adversarial_inputs_run_in_linear_time():
    start = time.perf_counter()
    for unit in ("a", "1", "1 ", "a@", "1.", "+1", "=a", "a.@b"):
        find_seed_spans(unit * 100_000 + "x")
        list(candidates(unit * 100_000 + "x"))
    assert time.perf_counter() - start < 20


def test_counts_and_fingerprints_match_brute_force(spark, tmp_path, small_dir):
    texts = [
        "😀 ann@10.0.0.1 +4111 1111 1111 1111 +1 (555) 010-9999.",
        'Token = "0123456789abcdef0123"',
    ]
    documents = [
        *enumerate(texts, 5_000),
        *EDGE_CASE_DOCUMENTS,
        *read_rows(small_dir, "documents"),
    ]
    expected = []
    for doc_id, text, *_ in documents:
        spans = expected_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    rows = locate_personal_data(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    spans = {row.doc_id: row.spans for row in rows}
    assert spans[5_000] == "email:2:14,ip:6:14,card:16:35,phone:36:53"
    assert (spans[5_001], spans[9_001]) == ("secret:9:29", "")


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"555-01{n:02}" for n in range(8)]
    texts = [f"Ring me on +1 202 555 01{n:02}" for n in range(40)]
    texts += [f"Ring me on {number}" for number in local_numbers] + [
        f"Fax to {number}" for number in [*local_numbers, "555-0999"]
    ]
    texts += (
        ["Order no +1 202 555 0777"] * 30
        + [f"Order no 77712{n:02}" for n in range(30)]
        + [None, "a@1.2.3.4 é"]
    )
    docs = spark.createDataFrame(
        [(text, text) for text in texts], "original string, text string"
    )

    def collect_masked(patterns, **kwargs):
        return dict(mask_personal_data(docs, patterns, **kwargs).collect())

    first_pass = collect_masked(learn_patterns(docs, max_iterations=1))
    patterns = learn_patterns(docs)
    assert first_pass["Ring me on 555-0103"] == "Ring me on <PHONE>"
    assert first_pass["Fax to 555-0999"] == "Fax to 555-0999"
    final = collect_masked(patterns)
    assert final["Fax to 555-0999"] == "Fax to <PHONE>"
    assert (final["Order no 7771203"], final[None], final["a@1.2.3.4 é"]) == (
        "Order no 7771203",
        None,
        "<EMAIL> é",
    )
    assert collect_masked(patterns, block_bytes=400) == final


def test_context_does_not_override_digit_validation(spark):
    numbers = [f"400000000000{n:04}" for n in range(400)]
    valid_cards = [n for n in numbers if passes_luhn(n)]
    invalid_cards = [n for n in numbers if not passes_luhn(n)][:8]
    non_pii_texts = [
        f"{prefix} {number}"
        for prefix in ("Paid with", "Ring me on", "Batch of")
        for number in invalid_cards
    ]
    texts = [f"Paid with {card}" for card in valid_cards] + [
        f"Ring me on +1 202 555 01{n:02}" for n in range(40)
    ]
    texts += [*non_pii_texts, "Paid with 4111.1111 1111.1111"]
    docs = spark.createDataFrame(
        [(text, text) for text in texts], "original string, text string"
    )
    patterns = learn_patterns(docs)
    masked = dict(mask_personal_data(docs, patterns).collect())
    assert [masked[text] for text in non_pii_texts] == non_pii_texts
    assert masked["Paid with 4111.1111 1111.1111"] == "Paid with <CARD>"
    assert not any("batch" in row.pattern for row in patterns.collect())


def reference_patterns(texts):
    """Bootstrap patterns in pure Python and return {pattern: (confidence, kind)}."""
    edges, seeds = set(), {}
    for text in texts:
        for start, end, patterns, kinds in candidates(text):
            edges |= {(pattern, text[start:end], kinds) for pattern in patterns}
            overlapping = [
                seed
                for seed in find_seed_spans(text)
                if seed.start < end and start < seed.end
            ]
            seeds |= {text[start:end]: (1, seed.kind) for seed in overlapping}
    known = seeds
    while True:
        support = defaultdict(Counter)
        for pattern, instance, _ in edges:
            confidence, kind = known.get(instance, (0.25, ""))
            support[pattern][kind] += confidence
        pattern_scores = {
            p: [(n / (counts.total() + 1), kind) for kind, n in counts.items() if kind]
            for p, counts in support.items()
        }
        accepted = {
            pattern: max(scores)
            for pattern, scores in pattern_scores.items()
            if scores and max(scores)[0] >= 0.7
        }
        n_known, known = len(known), dict(seeds)
        for pattern, instance, kinds in edges:
            if pattern in accepted and accepted[pattern][1] in kinds:
                known[instance] = max(known.get(instance, ()), accepted[pattern])
        if len(known) <= n_known:
            return accepted


def test_confidences_match_reference_bootstrapping_on_long_chain(spark, caplog):
    prefixes = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot"]
    numbers = [[f"+1 202 555 0{n:03}" for n in range(150)]]
    numbers += [
        [f"55{step}-0{n:03}" for n in range(size)]
        for step, size in enumerate([90, 60, 40, 25, 15, 5])
    ]
    # Only the first prefix precedes seeds; each later prefix adds one more list of unknown numbers.
    numbers_per_prefix = [
        numbers[0] + numbers[1],
        *(sum(numbers[1 : step + 2], []) for step in range(1, len(prefixes))),
    ]
    texts = [
        f"{prefix} {number}"
        for prefix, group in zip(prefixes, numbers_per_prefix)
        for number in group
    ]
    texts += [f"host 10.0.0.{n}" for n in range(30)] + [
        f"host {number}" for number in numbers[0][:4]
    ]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = reference_patterns(texts)
    actual = {
        row.pattern: (pytest.approx(row.confidence), row.kind)
        for row in learn_patterns(docs).collect()
    }
    assert actual == expected and {"host <number>", "foxtrot <number>"} <= actual.keys()
    assert "converged" not in caplog.text
    assert (
        learn_patterns(docs, max_iterations=1).count() < len(actual)
        and "not converged" in caplog.text
    )


def test_selects_highest_confidence_pattern_regardless_of_block_order(spark):
    words = [letter * 3 for letter in "abcdefghijkl"]
    rows = [(f"{word} <number>", "phone", 0.8) for word in words]
    rows += [
        (f"{word} <number> now", "secret", (0.7, 0.8, 0.9)[n % 3])
        for n, word in enumerate(words)
    ]
    patterns = spark.createDataFrame(
        rows, "pattern string, kind string, confidence double"
    )
    docs = spark.createDataFrame(
        [(f"{word} 555-0100 now",) for word in words], "text string"
    )
    expected = [
        [(4, 12, "phone", True, 0.8)],
        [(4, 12, "secret", True, 0.8)],
        [(4, 12, "secret", True, 0.9)],
    ] * 4
    for block_bytes in (10_000, 2_000, 1_200):
        assert [
            row.spans
            for row in sorted(find_personal_data(docs, patterns, block_bytes).collect())
        ] == expected


def test_held_out_seeds_are_recovered_only_with_informative_context(spark):
    rng = random.Random(25)
    texts = [f"Ring me on +1 202 555 0{n:03}" for n in range(100)]
    texts += [
        "".join(rng.choices("abcdefgh", k=9)) + f" 192.168.0.{n}" for n in range(100)
    ]
    ip, phone = sorted(
        discovery_recall(
            spark.createDataFrame([(text,) for text in texts], "text string")
        ).collect()
    )
    assert (ip.recall, phone.recall) == (0, 1) and min(
        ip.n_withheld, phone.n_withheld
    ) >= 10


def test_pattern_includes_field_name_before_punctuation():
    assert next(candidates('{"Mobile": "555-0100"}')).patterns == (
        'mobile " : " <number>',
    )
