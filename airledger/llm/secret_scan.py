"""Detect keys, tokens and passwords with known patterns and randomness tests, using only Spark SQL functions.

Every long run of key characters is a candidate. Its encoding is inferred as the smallest standard alphabet containing
it, and statistical tests check whether it could be a random sample from that alphabet. Real keys have uniformly
distributed p-values, while names, paths and counters cluster near zero. The p-value cutoff is estimated per length
band from all distinct candidates in the corpus, because the tests have less power on short strings.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.llm.documents import doc_id, sanitised_text
from airledger.sources.workspace import stage_as_parquet

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARACTERS = 12

RANDOM = "random"
PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    RANDOM: r"[A-Za-z0-9+/_-]{16,}={0,2}",
}

# Alphabets of the standard encodings, smallest first.
ALPHABETS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}
MIN_KEY_BITS = 64

# P-values are binned into levels: level 0 is above _RANDOM_P_VALUE_THRESHOLD, and each further level halves the bound.
_RANDOM_P_VALUE_THRESHOLD = 0.05
_N_LEVELS = 12


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``(doc_id, spans)`` per row. Spans have ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Matches of the three known patterns are always reported. Keys that the randomness tests detect outside those
    matches are added as ``random`` spans, which also have an ``encoding`` and ``p_value``. Spans are sorted by start,
    then by kind in ``PATTERNS`` order. Null or empty text has no spans. The texts are read once and never shuffled.
    """
    matches = stage_as_parquet(_extract_matches(docs))
    cutoffs = _compute_fdr_cutoffs(
        matches.where(F.col("level").isNotNull()), false_discovery_rate
    )
    # Safe to broadcast: there are at most 62 length bands.
    with_cutoffs = matches.join(F.broadcast(cutoffs), "band", "left").repartition("row")

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "rank").orderBy("place")
    )
    with_offsets = with_cutoffs.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    max_pattern_end = F.max(F.when(F.col("certain"), F.col("end"))).over(
        Window.partitionBy("row").orderBy("start")
    )
    is_random_key = (F.col("level") <= F.col("cutoff")) & (
        F.coalesce(max_pattern_end, F.lit(0)) < F.col("end")
    )
    span = F.struct("start", "rank", "kind", "end", "encoding", "p_value")
    spans = with_offsets.select(
        "row", "doc_id", F.when(F.col("certain") | is_random_key, span).alias("span")
    )
    sorted_spans = F.transform(
        F.array_sort(F.collect_list("span")), lambda s: s.dropFields("rank")
    )
    return spans.groupBy("row", "doc_id").agg(sorted_spans.alias("spans")).drop("row")


def with_randomness(df: DataFrame, token_col: str = "token") -> DataFrame:
    """Add the token's inferred ``encoding`` and its ``p_value`` under the null hypothesis that it is random.

    Combines chi-squared tests on symbols and on character classes (digits, uppercase, lowercase, punctuation), a runs
    test on the two halves of the alphabet, and a serial correlation test. Both columns are null for tokens that
    cannot be keys: nulls, tokens with unsupported characters or fewer than ``MIN_KEY_BITS`` bits, and word-like tokens
    with no digit and no internal capital.
    """
    text = F.col(token_col)
    alphabet = F.col("alphabet")
    codes = F.col("codes")
    n = F.length(text).cast("double")
    k = F.length(alphabet).cast("double")
    alphabets = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    encoding = F.coalesce(
        *(F.when(text.rlike(rf"\A[{a}]+\z"), name) for name, a in ALPHABETS.items())
    )
    is_word_like = ~text.rlike("[0-9]") & ~(
        text.rlike("[a-z]") & text.rlike("[A-Za-z][A-Z]")
    )
    with_encoding = df.select(
        "*", evaluate_once(smallest=F.when(~is_word_like, encoding))
    )
    with_encoding = with_encoding.withColumn(
        "alphabet", F.try_element_at(alphabets, F.col("smallest"))
    )
    has_min_bits = n * F.log2(k) >= MIN_KEY_BITS
    symbol_codes = F.transform(
        F.split(text, ""), lambda symbol: F.instr(alphabet, symbol) - 1
    )
    with_codes = with_encoding.select(
        "*", evaluate_once(codes=F.when(has_min_bits, symbol_codes))
    )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def sum_adjacent_pairs(term_fn) -> Column:
        return sum_array(
            F.zip_with(
                F.slice(codes, 1, F.size(codes) - 1),
                F.slice(codes, 2, F.size(codes) - 1),
                term_fn,
            )
        )

    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.length(F.replace(text, symbol))) ** 2,
    )
    p_symbols = _chi_squared_tail(sum_array(squared_counts) * k / n - n, k - 1)

    class_terms = F.array_compact(
        F.array(
            *(
                F.try_divide(
                    F.regexp_count(text, F.lit(char_class)) ** 2,
                    F.regexp_count(alphabet, F.lit(char_class)),
                )
                for char_class in ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
            )
        )
    )
    p_classes = _chi_squared_tail(
        sum_array(class_terms) * k / n - n,
        F.greatest(F.size(class_terms) - 1, F.lit(1)),
    )

    n_transitions = sum_adjacent_pairs(
        lambda a, b: ((a < k / 2) != (b < k / 2)).cast("double")
    )
    p_runs = 2 * _normal_tail(
        F.greatest(F.abs(2 * n_transitions - (n - 1)) - 1, F.lit(0.0)) / F.sqrt(n - 1)
    )

    covariance = sum_adjacent_pairs(lambda a, b: (a - (k - 1) / 2) * (b - (k - 1) / 2))
    p_serial = 2 * _normal_tail(F.abs(covariance) / ((k * k - 1) / 12) / F.sqrt(n - 1))

    # Apply the Sidak correction to the smallest p-value. A single-class alphabet skips the character class test.
    p_min = F.least(p_symbols, p_runs, p_serial)
    p_value = F.when(alphabet == string.digits, 1 - (1 - p_min) ** 3).otherwise(
        1 - (1 - F.least(p_min, p_classes)) ** 4
    )
    results = {"encoding": F.col("smallest"), "p_value": p_value}
    return with_codes.select(
        *df.columns,
        *(F.when(codes.isNotNull(), c).alias(name) for name, c in results.items()),
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match with its length and preceding gap length, or a placeholder if a document has none."""
    text = F.col("text")
    with_row_ids = docs.select(
        F.monotonically_increasing_id().alias("row"), doc_id(), sanitised_text()
    )
    match_cols = {
        kind: F.regexp_extract_all(text, F.lit(pattern), 0)
        for kind, pattern in PATTERNS.items()
    }

    def build_match_structs(rank: int, kind: str) -> Column:
        gaps = F.when(
            F.size(kind) > 0, F.slice(F.split(text, PATTERNS[kind]), 1, F.size(kind))
        ).otherwise(F.col(kind))
        return F.transform(
            F.arrays_zip(F.col(kind).alias("match"), gaps.alias("gap")),
            lambda pair, index: F.struct(
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                index.alias("place"),
                F.length(pair["gap"]).alias("gap"),
                pair["match"].alias("match"),
            ),
        )

    all_matches = F.concat(
        *(build_match_structs(rank, kind) for rank, kind in enumerate(PATTERNS))
    )
    matches = with_row_ids.select("*", evaluate_once(**match_cols)).select(
        "row", "doc_id", F.inline_outer(all_matches)
    )
    kind = F.col("kind")
    scored = with_randomness(
        matches.withColumn(
            "token", F.when(kind == RANDOM, F.btrim("match", F.lit("=")))
        )
    )

    has_min_value_length = (
        F.length(F.regexp_extract("match", _ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARACTERS
    )
    raw_level = F.ceil(
        F.log2(F.try_divide(F.lit(_RANDOM_P_VALUE_THRESHOLD), "p_value"))
    )
    return scored.withColumns(
        {
            "length": F.length("match"),
            "certain": F.when(kind == "assign", has_min_value_length).otherwise(
                kind != RANDOM
            ),
            "band": F.floor(2 * F.log2(F.length("token"))),
            "level": F.when(raw_level < _N_LEVELS, F.greatest(raw_level, F.lit(0))),
            "token_hash": F.xxhash64("token"),
        }
    ).drop("match", "token")


def _compute_fdr_cutoffs(
    candidates: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the highest level per length band whose estimated false discovery rate is within the limit.

    Level 0 candidates are assumed to be random. Uniformly distributed p-values then give the expected number of random
    candidates up to each level (Storey 2002), and any excess is counted as false positives.
    """
    counts = candidates.groupBy("band", "level").agg(
        F.count_distinct("token_hash").alias("n")
    )
    cumulative_window = Window.partitionBy("band").orderBy("level")
    n_random = F.sum(F.when(F.col("level") == 0, F.col("n"))).over(
        cumulative_window
    ) / (1 - _RANDOM_P_VALUE_THRESHOLD)
    n_true = n_random * (1 - _RANDOM_P_VALUE_THRESHOLD / F.pow(2, "level"))
    rates = counts.withColumn(
        "false_share", 1 - n_true / F.sum("n").over(cumulative_window)
    )
    accepted_levels = rates.where(
        (F.col("level") == 0) | (F.col("false_share") <= false_discovery_rate)
    )
    return accepted_levels.groupBy("band").agg(F.max("level").alias("cutoff"))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal upper-tail probability to within 1e-5 (Abramowitz and Stegun, 26.2.16)."""

    def compute_tail(value: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(value))
        polynomial = reduce(
            lambda acc, coeff: (acc + coeff) * t,
            (0.9372980, -0.1201676, 0.4361836),
            F.lit(0.0),
        )
        tail_probability = 0.3989423 * F.exp(-value * value / 2) * polynomial
        return F.when(value >= 0, tail_probability).otherwise(1 - tail_probability)

    # Bind the statistic to a lambda argument so it is evaluated once, although the formula uses it several times.
    return F.transform(F.array(z), compute_tail)[0]
