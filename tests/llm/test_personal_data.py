"""All addresses, numbers and passwords in these tests are synthetic or come from published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realmlake.llm import jobs
from realmlake.llm.personal_data import (
    PATTERN_ONLY_PII_TYPES,
    build_automaton,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from tests.llm.samples import make_documents_df, random_text, read_table_rows
from tests.support import assert_rows

AUTOMATON = build_automaton()
FRAGMENTS = [
    *"@.+- ()a_é1٣\n",
    "0",
    "25",
    "256",
    "1.2",
    "x.y",
    "+49",
    "4111",
    "1111",
    "4111111111111111",
    "555-0100",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
    ) % 10 == 0


def find_pii_with_regex(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_parsers_match_regex_reference(text):
    assert find_pii_spans(text, AUTOMATON) == find_pii_with_regex(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.example@c.example", [("email", "a@b.example")]),
        ("300.1.2.3.4 and 192.0.2.1.7", [("ip", "192.0.2.1")]),
        ("see ftp://ann:pw@host/x and https://example.com/a", [("login", "ann:pw")]),
        ("Tel.: (555) 010-0199, hotel 5550100199", [("local_phone", "(555) 010-0199")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        (
            "Account no. 12345678, account 2024, accounts 12345678",
            [("account", "12345678")],
        ),
        ("SSN: 078-05-1120, SSN 000-05-1120", [("national_id", "078-05-1120")]),
        (
            "at 12 Old Mill Road, Anytown, NY 12345;",
            [("address", "12 Old Mill Road, Anytown, NY 12345")],
        ),
        ("3 Big Roadsters", []),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (pii_type, text[start:end])
        for pii_type, start, end in find_pii_spans(text, AUTOMATON)
    ] == expected


def test_audit_matches_regex_reference(spark, sample_tables):
    expected = []
    for row in read_table_rows(sample_tables, "documents"):
        spans = find_pii_with_regex(row["text"])
        digest = hashlib.sha256(
            ",".join(
                f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
            ).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(
                    sum(span[0] == pii_type for span in spans)
                    for pii_type in PATTERN_ONLY_PII_TYPES
                ),
                digest,
            )
        )
    assert_rows(jobs.personal_data_audit(spark, sample_tables).drop("spans"), expected)


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{random_text(1, 50_000)} {'9' * 20_000}.1.1.1 {'a' * 50_000} {'@' * 5000} "
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "😀 ann@example.com", "😀 [EMAIL]"),
        (3, "😀 ann@example.com", "😀 [EMAIL]"),
        (None, "root@192.0.2.1, +1 (555) 010-0199.", "[EMAIL], [PHONE]."),
        (4, long_text + "4111 1111 1111 1111", long_text + "[CARD]"),
    ]
    documents_df = make_documents_df(spark, [case[:2] for case in cases])
    redacted_df = redact_personal_data(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert_rows(redacted_df, [case[::2] for case in cases], "doc_id", "text")
    span_starts_df = find_personal_data(documents_df).selectExpr(
        "doc_id", "spans.start"
    )
    assert_rows(
        span_starts_df,
        [
            (1, []),
            (2, []),
            (3, [2]),
            (3, [2]),
            (None, [0, 5, 16]),
            (4, [len(long_text)]),
        ],
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
