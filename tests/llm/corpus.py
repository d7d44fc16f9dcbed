"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm.tokens import vocabulary_file
from airledger.sources.inputs import input_path
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "fingerprint",
    "length",
    "lines",
    "dropped",
    "guess",
    "spans",
    "item",
    "toxic",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \n\t "),
    (-2, "one row, given twice"),
    (-2, "one row, given twice"),
    (-1, "two texts"),
    (-1, "under one id"),
    (None, "a row without an id"),
    (2**62, generate_text(99, 30_000)),
    (2**62 + 1, "x" * 5000),
    (
        2**62 + 2,
        "Ünï\N{COMBINING ACUTE ACCENT}code 😀 汉字\0 İ\N{NO-BREAK SPACE} end\r\n",
    ),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    return make_df(spark, SCHEMAS["documents"], rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def write_tables(data_dir, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for extra_column in sorted(set(CONFLICTING_COLUMNS) - set(table.column_names)):
            table = table.append_column(extra_column, table.column(0))
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(input_path(data_dir, name), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def reference_token_ids(
    tokenizer: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    encode = Tokenizer.from_file(vocabulary_file(tokenizer)).encode
    return [
        [*encode(text or "", add_special_tokens=False).ids, eos_id] for text in texts
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
