"""All addresses and numbers in this file are synthetic or published test values."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpus
from wardlens.llm import jobs, pii

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_digits = "".join(
        str(digit * (1 + index % 2)) for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(extract_digits(luhn_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if validator(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_matches(text: str) -> list[tuple]:
    return [
        (pii_type, text[start:end], score)
        for pii_type, start, end, score in pii.find_spans(text)
    ]


TEXT_FRAGMENTS = [
    *"a@.-+_ (1)0é",
    "b@c.d",
    "1.2.3",
    "255",
    "256",
    CARD_NUMBER,
    "+1 212 555",
    "0100",
    " order ",
]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_common_pii_types_match_reference_patterns(text):
    actual = [span[:3] for span in pii.find_spans(text) if span[0] in REFERENCE_RULES]
    assert actual == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (CARD_NUMBER, [("card", CARD_NUMBER, 0.7)]),
        (f"Visa: {CARD_NUMBER}", [("card", CARD_NUMBER, 1.0)]),
        (f"{CARD_NUMBER} is your tracking code", [("card", CARD_NUMBER, 0.4)]),
        (f"visa{' ' * 60}{CARD_NUMBER}", [("card", CARD_NUMBER, 0.7)]),
        ("card 4111 1111 1111 1112", []),
        (f"{CARD_NUMBER} 2030 12", []),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.3)]),
        ("999.1.2.3.4", []),
        (
            "DE89 3704 0044 0532 0130 00 EUR",
            [("iban", "DE89 3704 0044 0532 0130 00", 0.8)],
        ),
        ("IBAN NL91ABNA0417164300.", [("iban", "NL91ABNA0417164300", 1.0)]),
        ("IBAN NL91ABNA0417164301.", []),
        ("my SSN is 078-05-1120", [("ssn", "078-05-1120", 0.6)]),
        ("see 078-05-1120", []),
        ("SSN 000-05-1120", []),
        ("call (212) 555-0100", [("local_phone", "(212) 555-0100", 0.6)]),
        ("call +1 (212) 555-0100", [("phone", "+1 (212) 555-0100", 0.9)]),
        ("rooms 212 555 0100", []),
    ],
)
def test_matches_are_validated_and_scored_by_context(text, expected):
    assert find_pii_matches(text) == expected


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "+1", "a@", "a.", "(", "DE00"])
def test_long_repetitive_input_does_not_take_quadratic_time(unit):
    spans = find_pii_matches(unit * 100_000 + "; jo@example.org")
    assert spans[-1][:2] == ("email", "jo@example.org")


def test_detects_and_redacts_pii_across_full_text(spark):
    pii_text = (
        corpus.generate_random_text(1, 50_000) + " 😀 jo@10.0.0.1 or +44 20 7946 0000."
    )
    texts = [*corpus.EDGE_CASE_TEXTS, pii_text, pii_text]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, texts, [None] * len(texts))
    )
    redacted_df = pii.redact_personal_data(
        docs_df.withColumn("spans", F.lit("replaced"))
    )
    actual = redacted_df.collect()
    assert len(actual) == len(texts)
    for row in actual:
        if row.text == pii_text:
            values = [pii_text[span.start : span.end] for span in row.spans]
            assert values == ["jo@10.0.0.1", "10.0.0.1", "+44 20 7946 0000"]
            assert row.redacted.endswith(" 😀 [EMAIL] or [PHONE].")
        else:
            assert (row.spans, row.redacted) == ([], row.text or "")
    corpus.assert_conflicting_columns_preserved(redacted_df)


def test_empty_input_returns_no_rows(spark):
    assert pii.detect_pii(corpus.documents(spark, [])).collect() == []


def test_job_report_matches_reference_patterns(spark, medium):
    report = {
        row.doc_id: row
        for row in jobs.personal_data_report(spark, str(medium)).collect()
    }
    for doc in corpus.read_parquet_rows(medium, "documents"):
        spans, row = reference_spans(doc["text"]), report[doc["doc_id"]]
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert (row.base_sha256, row.spans) == (
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
        assert [row[f"n_{pii_type}"] for pii_type in REFERENCE_RULES] == list(
            map(serialized.count, REFERENCE_RULES)
        )
    assert sum(row.n_card for row in report.values()) > 0
