import math
import random
from collections import Counter, defaultdict

from airledger.llm.line_templates import LineTemplates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted


def reference_templates(texts, min_documents):
    """Map lines to their templates using in-memory token counts over the whole corpus."""

    def normalize(line):
        masked = tuple(
            "<*>" if set(token) & set("0123456789") else token for token in line.split()
        )
        return tuple(line.split()) if set(masked) == {"<*>"} else masked

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    normalized_lines = (
        tokens
        for text in set(texts)
        for tokens in set(map(normalize, text.split("\n")))
    )
    support = Counter(
        key for tokens in normalized_lines for key in get_token_keys(tokens)
    )
    templates = {}
    for line in {line for text in texts for line in text.split("\n") if line.split()}:
        counts = [support[key] for key in get_token_keys(normalize(line))]
        line_support = sorted(counts, reverse=True)[
            : max(math.ceil(0.7 * len(counts)), 4)
        ][-1]
        if line_support >= min_documents:
            is_constant = [
                count >= min_documents and 2 * count > line_support for count in counts
            ]
            templates[line] = tuple(
                t if keep else "<*>"
                for t, keep in zip(normalize(line), is_constant, strict=True)
            )
    return templates


def test_line_removal_matches_reference_implementation(spark):
    rng = random.Random(1)

    def generate_line():
        tokens = generate_text(rng.randrange(30), rng.choice([0, 1, 3, 6, 9])).split()
        return " ".join(
            rng.choice([token] * 12 + ["x", "7", generate_text(rng.random(), 1)])
            for token in tokens
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(200)
    ]
    templates = reference_templates(texts, 4)
    texts_by_template = defaultdict(set)
    for text in texts:
        for template in filter(None, map(templates.get, text.split("\n"))):
            texts_by_template[template].add(text)
    expected = []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        retained_lines = [
            line for line in lines if len(texts_by_template[templates.get(line)]) < 4
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert 100 < sum(row[3] for row in expected) < 600
    assert (
        collect_sorted(
            LineTemplates(min_documents=4).clean(documents(spark, enumerate(texts)))
        )
        == expected
    )


def test_masks_variable_fields_and_counts_duplicate_texts_once(spark):
    page_template = (
        "Page {0} of 9\n{1}\n\n Posted by  {2} in the forum today\r\n{0} {0}"
    )
    pages = [
        (i, page_template.format(i, generate_text(i, 8), generate_text(i, 1)))
        for i in range(5)
    ]
    duplicates = [
        (10 + i, "Only one text has this line\nPage 1 of 2") for i in range(20)
    ]
    docs = documents(spark, [*pages, *duplicates, (30, "Page 3 of 4"), *EDGE_CASE_ROWS])
    cleaner = LineTemplates(min_documents=5)

    templates = cleaner.recurring_lines(docs).select("template").distinct()
    assert collect_sorted(templates) == [
        ("Page <*> of <*>",),
        ("Posted by <*> in the forum today",),
    ]
    expected = [(i, f"{generate_text(i, 8)}\n\n{i} {i}") for i in range(5)]
    expected += [(i, "Only one text has this line") for i, _ in duplicates]
    cleaned = cleaner.drop_recurring_lines(docs)
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted(cleaned, "doc_id", "text") == sort_rows(
        [*expected, *EDGE_CASE_ROWS]
    )


def test_keep_first_preserves_recurring_lines_in_first_text(spark):
    docs = documents(
        spark,
        [
            (1, "a\nshared"),
            (2, "b\nshared"),
            (3, "shared"),
            (4, "a\nshared"),
            (5, None),
        ],
    )
    cleaned = LineTemplates(min_documents=3, keep_first=True).clean(docs)
    expected = [
        (1, "a\nshared", 2, 0),
        (2, "b", 2, 1),
        (3, "", 1, 1),
        (4, "a\nshared", 2, 0),
        (5, None, 0, 0),
    ]
    assert collect_sorted(cleaned) == expected
