"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.personal_data import KINDS, redact_personal_data, find_spans
from airledger.llm.queries import scan_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    write_tables,
)
from tests.support import collect_sorted

OBFUSCATED_PII_CASES = [
    ("jane [at] example [dot] org", "email", "jane@example.org"),
    ("jane dot doe AT example DOT co DOT uk", "email", "jane.doe@example.co.uk"),
    ("jane(at)example.org", "email", "jane@example.org"),
    ("jаnе＠ехаmрlе．org", "email", "jane@example.org"),
    (
        "ja\N{ZERO WIDTH SPACE}ne@o\N{LATIN SMALL LIGATURE FFI}ce.example",
        "email",
        "jane@office.example",
    ),
    ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
    ("one nine two dot zero dot two dot Seven", "ip", "192.0.2.7"),
    ("４１１１ １１１１ 1111 one one one one", "card", "4111 1111 1111 1111"),
    ("plus one five five five zero one zero nine nine", "phone", "+155501099"),
    ("＋١ 555 dash 010 dash 9999", "phone", "+1 555-010-9999"),
]


def reference_spans(text):
    """Return validated PII spans from plain regex matching, without deobfuscation."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_checksum(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_.@-+ (1😀",
                "b.c",
                "@d.e",
                "255.",
                "0256",
                "4111 1111",
                "1111",
                " at ",
                "two",
            ]
        )
    )
)
def test_unobfuscated_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@pytest.mark.parametrize("written, kind, value", OBFUSCATED_PII_CASES)
def test_obfuscated_pii_maps_to_original_offsets(written, kind, value):
    prefix = "😀 ﬁve\N{SOFT HYPHEN} of two [dot] them: "
    assert find_spans(f"{prefix}{written}; bye")[0] == (
        kind,
        len(prefix),
        len(prefix + written),
        value,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org today.",
        "Meet at five, or one two three",
        "at the dot com era",
        "it is (at) 1.5",
    ],
)
def test_ordinary_text_is_not_flagged(text):
    assert find_spans(text) == []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", " at a", "1 "])
def test_scans_repetitive_input_in_linear_time(unit):
    assert all(not span.disguised for span in find_spans(unit * 100_000 + ".1.1.1"))


def test_scan_returns_counts_digest_and_spans_per_row(spark, sample, tmp_path):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)

    rows = [
        *read_rows(sample, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *((0, text) for text, *_ in OBFUSCATED_PII_CASES),
    ]
    expected = []
    for doc_id, text in rows:
        plain_spans = reference_spans(text or "")
        counts = [sum(span[0] == kind for span in plain_spans) for kind in KINDS]
        digest = hashlib.sha256(format_spans(plain_spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(find_spans(text or ""))))
    assert collect_sorted(
        scan_personal_data(spark, write_tables(tmp_path, documents=rows))
    ) == sort_rows(expected)


def test_redaction_replaces_overlapping_spans_once(spark):
    docs_df = documents(
        spark, [(1, "to jo (at) example.org or root@192.0.2.1!"), (2, None)]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted(redacted_df, "text") == [(None,), ("to <EMAIL> or <EMAIL>!",)]
