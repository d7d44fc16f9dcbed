import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.functions.csv_fields import (
    parse_numeric_fields,
    has_only_numbers,
    split_fields,
    unquote,
)
from airledger.functions.labels import (
    format_label,
    group_label,
    normalise_code,
    relabel,
    strip_alias,
)
from airledger.functions.numbers import (
    is_nonzero_or_missing,
    is_positive,
    nan_to_null,
    median_of_sorted,
)
from airledger.functions.periods import (
    seconds_between,
    seconds_in_month,
    year_from_filename,
    year_from_header,
)
from airledger.functions.units import rewrite_unit, unit_factor
from tests.support import make_df

NAN = float("nan")


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    results = (
        make_df(spark, f"x {data_type}", [[case] for case in cases])
        .select(expression)
        .collect()
    )
    assert [result[0] for result in results] == list(cases.values())


def test_nan_is_missing_and_not_a_large_number(spark):
    assert_expression_results(
        spark,
        is_positive("x"),
        {NAN: False, 0.0: False, 1e-300: True, None: None},
        "double",
    )
    assert_expression_results(
        spark,
        is_nonzero_or_missing("x"),
        {None: True, -0.0: False, -1.0: True},
        "double",
    )


def test_median_of_odd_even_and_empty_arrays(spark):
    assert_expression_results(
        spark,
        median_of_sorted("x"),
        {(1, 2, 9): 2, (1, 2, 4, 9): 3, (5,): 5, (): None},
        "array<double>",
    )


def test_strips_alias_only_from_single_word_names(spark):
    unchanged = [
        "Two words (alias)",
        "C2H6 (ethane) ",
        "PM2.5 (dust)",
        "C2H6 (ethane)\n",
        None,
    ]
    cases = {"C2H6 (ethane)": "C2H6", "C4H8(butenes (all))": "C4H8"} | {
        name: name for name in unchanged
    }
    assert_expression_results(spark, strip_alias("x"), cases)


def test_unmapped_labels_pass_through(spark):
    assert_expression_results(
        spark,
        relabel("x", {"SO2": "Sulfur"}),
        {"SO2": "Sulfur", "so2": "so2", None: None},
    )
    assert_expression_results(spark, group_label("x", {}), {"isr": "isr"})


def test_rejects_overlapping_country_groups(spark):
    with pytest.raises(ValueError, match="both"):
        group_label("x", {"ab": ["a", "b"], "bc": ["b", "c"]})


def test_format_label_propagates_nulls(spark):
    assert_expression_results(
        spark, format_label("{x}/yr"), {"kt": "kt/yr", None: None}
    )


def test_normalise_code_lowercases_only_ascii_letters(spark):
    assert_expression_results(
        spark, normalise_code("x"), {" ABC ": "abc", "ÉA\t": "Éa\t"}
    )


def test_unit_conversion_uses_only_mass_prefix(spark):
    assert_expression_results(
        spark,
        unit_factor("x", "Mt"),
        {"kg C": 1e-9, "tCO": 1e-6, "Gg NO2": 1e-3, "Tg": 1, "KT": None, " kt": None},
    )
    assert_expression_results(
        spark,
        rewrite_unit("x", "kt", "/yr"),
        {"kgCO2": "kt CO2/yr", "Mt  C ": "kt C/yr", "bbl C": None},
    )


def test_extracts_year_from_headers_and_filenames(spark):
    assert_expression_results(
        spark,
        year_from_header("x"),
        {"X1990": 1990, "11990": 1990, "1990": None, "X2021_prelim": None},
    )
    cases = {
        "a_1/B2.1s_2017_beta.hdf5": 2017,
        "B_1997.hdf5": 1997,
        "a_1997/B.hdf5": None,
        "B_19977.hdf5": None,
    }
    assert_expression_results(spark, year_from_filename("x"), cases)


def test_date_arithmetic_handles_leap_days_and_ignores_time_zone(spark):
    assert_expression_results(
        spark,
        seconds_in_month("x") / 86_400,
        {date(2000, 2, 1): 29, date(2100, 2, 1): 28},
        "date",
    )
    dst_transition = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2024, 3, 10), datetime(2024, 3, 11))],
    )
    assert dst_transition.select(seconds_between("a", "b")).first()[0] == 86_400


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é#', max_size=6), min_size=2, max_size=6),
        min_size=1,
        max_size=30,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(records)
    assert_expression_results(
        spark,
        F.transform(split_fields("x"), unquote),
        dict(zip(text.getvalue().splitlines(), records, strict=True)),
    )


def test_numeric_fields_are_validated_strictly(spark):
    valid = {
        "1": 1.0,
        '"-1.5E+2"': -150.0,
        ".5": 0.5,
        "2.": 2.0,
        "": None,
        '""': None,
        "NA": None,
        "NaN": None,
    }
    invalid = [
        "1d",
        " 1",
        "1 ",
        "Infinity",
        "0x1",
        "1e",
        "-",
        "nan",
        "NAN",
        '"1,5"',
        "١",
    ]
    line = F.concat(F.lit('"a,1",b,7,'), "x")
    assert_expression_results(
        spark,
        has_only_numbers(line, 2),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_expression_results(
        spark, nan_to_null(parse_numeric_fields(F.array("x"))[0]), valid
    )


def test_very_long_lines_are_fully_parsed(spark):
    line = '"' + 'a""b,' * 50_000 + '"' + ",1" * 50_000
    assert_expression_results(spark, F.array_size(split_fields("x")), {line: 50_001})
    assert_expression_results(
        spark, has_only_numbers("x", 1), {line: True, line + "x": False}
    )
