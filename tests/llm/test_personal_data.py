"""Test personal data (PII) detection. All identifiers here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.identifiers import KINDS, find_candidate_spans, find_validated_spans
from rollcall.llm.personal_data import find_personal_data
from tests.llm.support import documents, generate_text, read_parquet_rows
from tests.support.compare import sort_rows, collect_sorted_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(value - 9 if value > 9 else value for value in weighted_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.- +(é\n70",
    "x@y.z",
    "1.2.3.4",
    "0255.",
    "256",
    "+1 (555) 010",
    "4111 1111 1111 1111",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_validated_spans_match_reference_regexes(text):
    assert list(find_validated_spans(text)) == find_reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "a.", "+1", "a:", "1-a", "(1", "a-"]
)
def test_long_repetitive_text_avoids_catastrophic_backtracking(unit):
    text = unit * 100_000 + "_ @b.c"
    start_time = time.process_time()
    list(find_validated_spans(text))
    list(find_candidate_spans(text, []))
    assert time.process_time() - start_time < 5


def test_query_reports_all_validated_spans(spark, corpus):
    expected = []
    for row in read_parquet_rows(corpus):
        spans = find_reference_spans(row["text"] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, (start, end) in spans)
        counts = (sum(span_kind == kind for span_kind, _ in spans) for kind in KINDS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert collect_sorted_rows(queries.personal_data(spark, corpus)) == sort_rows(
        expected
    )


def run_pattern_discovery(spark, texts, seeds=None):
    result = find_personal_data(documents(spark, list(enumerate(texts))), seeds)
    spans = {
        (row.doc_id, span.kind, texts[row.doc_id][span.start : span.end])
        for row in result.spans.collect()
        for span in row.spans
        if not span.validated
    }
    return spans, dict(collect_sorted_rows(result.patterns, "pattern", "kind"))


def test_bootstraps_patterns_and_identifiers_iteratively(spark):
    local_numbers = [f"555-010-{n:04d}" for n in range(8)]
    texts = [
        "é\U0001f3b2 Hotline: 0171 5550199",
        "write to ann [at] example [dot] org",
        "order 123456789",
    ]
    texts += [f"Hotline: {number}" for number in local_numbers]
    texts += [f"ring me {number}" for number in local_numbers]
    texts += [f"ring me +1 555 020 {n:04d} {generate_text(n, 5)}" for n in range(30)]
    texts += [f"write to user{n}@example.org" for n in range(9)]

    spans, patterns = run_pattern_discovery(spark, texts)

    assert spans == {
        (0, "phone", "0171 5550199"),
        (1, "email", "ann [at] example [dot] org"),
        *((3 + n, "phone", number) for n, number in enumerate(local_numbers * 2)),
    }
    assert (
        patterns.items()
        >= {
            "ring me _": "phone",
            "hotline _": "phone",
            "write to _": "email",
        }.items()
    )


def test_common_words_and_duplicates_do_not_produce_patterns(spark):
    texts = [
        f"{generate_text(n, 1)} the +1 555 020 {n:04d} {'and the rest ' * 20}".replace(
            "and", generate_text(-n, 1)
        )
        for n in range(20)
    ]
    texts += ["fax +1 555 030 0000"] * 10
    spans, _ = run_pattern_discovery(
        spark, [*texts, "so the 12345678 go", "fax 87654321", None]
    )
    assert spans == set()


def test_seeds_can_define_custom_identifier_kind(spark):
    numbers = [f"KD-20{n}-77" for n in range(5)]
    seeds = spark.createDataFrame(
        [(number, "customer") for number in numbers[:4]], ["value", "kind"]
    )
    spans, _ = run_pattern_discovery(
        spark, [f"customer no. {number}" for number in numbers], seeds
    )
    assert spans == {(n, "customer", number) for n, number in enumerate(numbers)}


def test_duplicate_rows_and_null_ids_keep_their_own_spans(spark, write_corpus):
    text = f"+1 555 010 9999 or 10.0.0.1 {generate_text(1, 100_000)} a@b.co"
    folder = write_corpus([(1, text), (1, text), (1, "none"), (None, "é x@y.z")])
    end = len(text)
    spans = f"email:{end - 6}:{end},ip:19:27,phone:0:15"
    result = collect_sorted_rows(
        queries.personal_data(spark, folder), "doc_id", "spans"
    )
    assert result == [(None, "email:2:7"), (1, ""), (1, spans), (1, spans)]
