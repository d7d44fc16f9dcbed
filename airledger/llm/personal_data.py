"""Detect email addresses, IP addresses, card numbers and phone numbers in text, including obfuscated ones.

A chain of transducers normalises homoglyphs, spelled-out digits and "at" or "dot" used as punctuation. Each records
its edits, so an identifier found in the normalised text can be mapped back to its offsets in the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.documents import doc_id, sanitised_text
from airledger.llm.tasks import make_text_udf

KINDS = ("email", "ip", "card", "phone")

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic and Greek letters, dashes and dots that resemble ASCII characters, paired with their ASCII equivalents.
HOMOGLYPHS = (
    ("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅ", "aeopcyxijsdhABEKMHOPCTXIJS"),
    ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    ("‐‒–—−。·", "-----.."),
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A detected identifier, with its code point offsets (end exclusive) and normalised value."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, with ``Span`` fields, sorted in ``KINDS`` order and then by offset.

    Spans of different kinds may overlap, and an obfuscated span may extend a literal one. Null or empty text has no
    spans. Requires no shuffle and runs in time linear in the text length.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts), pa.list_(_SPAN_TYPE))

    return docs.select(
        doc_id(),
        make_text_udf(scan_batch, _SPANS_SCHEMA)(sanitised_text()).alias("spans"),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier, or group of overlapping ones, with a tag such as ``<EMAIL>``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _scan_texts(texts)), pa.string()
        )

    return docs.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(),
            make_text_udf(redact_batch, "string")(sanitised_text()),
        ),
    )


def find_spans(text: str) -> list[Span]:
    """Return the identifiers in a text: all literal matches, plus those found only after normalisation."""
    spans = {span[:3]: span for span in _detect_spans(text)}
    normalised, alignments = text, []
    for transducer in _TRANSDUCERS:
        normalised, edits = transducer.rewrite(normalised)
        alignments.append(edits)
    for kind, start, end, value, _ in (
        _detect_spans(normalised) if normalised != text else ()
    ):
        for edits in reversed(alignments):
            start = _source_range(start, edits)[0]
            end = _source_range(end - 1, edits)[1]
        if kind != "email" or _TOP_LEVEL_DOMAIN.fullmatch(value.rpartition(".")[2]):
            spans.setdefault(
                (kind, start, end), Span(kind, start, end, value, disguised=True)
            )
    return sorted(
        spans.values(), key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class _Transducer(NamedTuple):
    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the text with every match replaced, and the edits that map each replacement to its source."""
        edits = [_Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement = self.output(match)
            if replacement != match[0]:
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


def _source_range(offset: int, edits: list[_Edit]) -> tuple[int, int]:
    """Map a character offset in a transducer's output to the corresponding range in its input."""
    edit = edits[bisect_right(edits, offset, key=lambda edit: edit.start) - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1


def _fold_to_ascii(match: re.Match) -> str:
    """Fold a character to ASCII. Invisible format characters are dropped; those with no ASCII form are unchanged."""
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPH_TABLE)
    return normalised if normalised.isascii() else character


def _bracketed_pattern(alternatives: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{alternatives}) ?[\])}}>] {{0,3}}"


_HOMOGLYPH_TABLE = str.maketrans(*map("".join, zip(*HOMOGLYPHS, strict=True)))
_DIGIT_WORD = "|".join(DIGIT_WORDS)
_DOT = "(?:" + _bracketed_pattern(r"dot|period|\.") + "| dot |_dot_)"
# A bare "at" is a common word, so it only matches before a domain whose dot is also obfuscated.
_AT = rf"(?:{_bracketed_pattern('at|@')}| @ |[ _]at[ _](?=[a-z0-9.-]{{1,253}}{_DOT}))"
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_TRANSDUCERS = (
    _Transducer(re.compile(r"[^\x00-\x7f]"), _fold_to_ascii),
    _Transducer(
        re.compile(
            rf"(?<![.@])\b({_DIGIT_WORD})\b(?!@|\.\w)(?:(?:, |[ -])(?=(?:{_DIGIT_WORD})\b))?",
            _IGNORE_CASE_FLAGS,
        ),
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    _Transducer(re.compile(r"\bplus ?(?=[0-9])", _IGNORE_CASE_FLAGS), lambda _: "+"),
    _Transducer(
        re.compile(r"(?<=[0-9]) (?:dash|hyphen) (?=[0-9])", _IGNORE_CASE_FLAGS),
        lambda _: "-",
    ),
    _Transducer(re.compile(rf"(?<=\w){_AT}(?=\w)", _IGNORE_CASE_FLAGS), lambda _: "@"),
    _Transducer(re.compile(rf"(?<=\w){_DOT}(?=\w)", _IGNORE_CASE_FLAGS), lambda _: "."),
)

# Matches anything that is, or could normalise to, a digit or an at sign. Texts with no match are skipped.
_PREFILTER_PATTERN = rf"[0-9@]|[^\x00-\x7f\x{{c0}}-\x{{ff}}]|(?i:\b(?:{_DIGIT_WORD})\b|{_DOT}|{_bracketed_pattern('at')})"

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TOP_LEVEL_DOMAIN = re.compile(r"[A-Za-z]{2,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        spans_by_row[row] = find_spans(texts[row].as_py())
    return spans_by_row


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    # Match emails backwards from the domain; trying every start offset would be quadratic in the word length.
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield Span("email", start, domain.end(), text[start : domain.end()])
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span(), match[0])
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
