"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from airledger.llm.queries import scan_secrets
from airledger.llm.secret_scan import ALPHABETS, find_secrets, with_randomness
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, write_tables
from tests.support import make_df

NON_SECRETS = [
    "internationalisation",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBeanDefinition",
    "/usr/local/share/python3/site-packages",
    "MAX_RETRY_COUNT_PER_SESSION_2",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "Zq7Zq7Zq7Zq7Zq7Zq7Zq7Zq7",
    "----------------------------",
]


def reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_pattern_spans_match_reference_regex_search(spark, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        " = ",
        ":",
        '"',
        "AKIA",
        "X7" * 3,
        "QQ",
        "0a1b2c3d",
        "f",
        " ",
        "😀",
        "\n",
    ]
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((i, "".join(rng.choices(fragments, k=150))) for i in range(300)),
    ]
    rows += [
        (300, "token=token= abcdefghijklmnop"),
        (301, "0123456789abcdef " * 5000),
        *[(302, "a" * 16)] * 2,
    ]
    actual = scan_secrets(spark, write_tables(tmp_path, documents=rows)).collect()

    expected = []
    for doc_id, text in rows:
        spans = ",".join(reference_spans(text or ""))
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert np.sum([row[1:4] for row in expected], axis=0).min() > 5
    pattern_results = [
        (*row[:-1], ",".join(s for s in row["spans"].split(",") if "random" not in s))
        for row in actual
    ]
    assert sort_rows(pattern_results) == sort_rows(expected)


def test_random_strings_have_uniform_p_values(spark):
    rng = random.Random(2)
    cases = [(name, length) for name in ALPHABETS for length in (24, 64)]
    tokens = [
        (*case, "".join(rng.choices(ALPHABETS[case[0]], k=case[1])))
        for case in cases * 200
    ]
    scores = with_randomness(
        make_df(spark, "drawn string, n int, token string", tokens)
    ).toPandas()
    assert (scores["encoding"] == scores["drawn"])[scores["n"] == 64].mean() > 0.95
    assert (scores["p_value"] <= 0.05).mean() == pytest.approx(0.05, abs=0.02)
    assert scores.groupby(["drawn", "n"])["p_value"].mean().between(0.4, 0.62).all()


def test_detects_standalone_keys_and_ignores_non_secrets(spark, capsys):
    rng = random.Random(3)
    keys = ["".join(rng.choices(ALPHABETS["base64"], k=40)) for _ in range(200)]
    texts = [f"é😀 {token}!" for token in [*keys, *NON_SECRETS, f"secret: {keys[0]}"]]
    result_df = find_secrets(documents(spark, enumerate(texts)))
    spans = {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in doc_spans]
        for doc_id, doc_spans in result_df.collect()
    }
    assert sum(spans[i] == [("random", 3, 43)] for i in range(200)) >= 196
    assert [spans[i] for i in range(200, len(texts))] == [
        *[[]] * len(NON_SECRETS),
        [("assign", 3, 51)],
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_length_band_with_many_borderline_tokens_gets_stricter_threshold(spark):
    rng = random.Random(4)
    token_rows = [
        ["".join(rng.choices(ALPHABETS["base62"], k=length))]
        for length in (20, 40) * 1500
    ]
    scores = with_randomness(make_df(spark, "token string", token_rows)).collect()

    def select_tokens(length, min_p, max_p, count):
        return [
            token
            for token, _, p_value in scores
            if len(token) == length and min_p < (p_value or 0) < max_p
        ][:count]

    high_p_tokens = select_tokens(20, 0.05, 1, 20) + select_tokens(40, 0.05, 1, 100)
    common_borderline = select_tokens(20, 0.005, 0.05, 20)
    rare_borderline = select_tokens(40, 0.005, 0.05, 3)
    tokens = high_p_tokens + common_borderline + rare_borderline
    actual = find_secrets(documents(spark, enumerate(tokens))).collect()
    assert {tokens[doc_id] for doc_id, spans in actual if spans} == {
        *high_p_tokens,
        *rare_borderline,
    }
