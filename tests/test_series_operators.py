import itertools
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.operators.aggregate import append_world_totals, sum_by, sum_with_world
from airledger.operators.balancing import Balancing
from airledger.operators.batches import batch_number
from airledger.operators.bounded import (
    broadcast_if_few_rows,
    broadcast_if_small,
    collect_bounded,
    distinct_values,
)
from airledger.operators.labels import build_mapping, upsert_rows
from airledger.operators.ordering import running_sum
from airledger.operators.profile import summarise_labels
from airledger.operators.reshape import to_long, to_wide
from airledger.operators.skew import fan_out_join
from airledger.plans.inventory.rankings import (
    select_key_sectors,
    rank_top_emitters,
    draw_systematic_sample,
)
from airledger.plans.inventory.transforms import merge_countries
from tests.support import make_df, collect_sorted

NAN = float("nan")
SERIES_SCHEMA = "country string, yr int, amount double"


def test_sum_by_ignores_null_and_nan(spark):
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("a", 1, 1.0), ("a", 2, NAN), ("b", 1, None), ("b", 2, NAN)],
    )
    assert collect_sorted(sum_by(df, ["country"])) == [("a", 1.0), ("b", 0.0)]
    assert collect_sorted(sum_by(df, ["country"], empty_is_zero=False)) == [
        ("a", 1.0),
        ("b", None),
    ]


def test_pivot_round_trip_fills_missing_years_with_null(spark):
    df = make_df(
        spark, SERIES_SCHEMA, [("a", 1990, 1.0), ("a", 1990, 2.0), (None, 1992, 4.0)]
    )
    expected = [
        (None, 1990, None),
        (None, 1992, 4.0),
        ("a", 1990, 3.0),
        ("a", 1992, None),
    ]
    assert collect_sorted(to_long(to_wide(df, ["country"], [1990, 1992]))) == expected
    assert to_long(to_wide(df, ["country"], [])).count() == 0
    assert collect_sorted(to_wide(df, ["country"], [1992], unique=True)) == [
        (None, 4.0),
        ("a", None),
    ]
    with pytest.raises(PySparkException, match="1990 twice"):
        to_wide(df, ["country"], [1990, 1992], unique=True).collect()


@pytest.mark.parametrize(
    "years", [[], [1992], [1992, 1800, 1990], list(range(1750, 2023))], ids=len
)
def test_dense_pivot_matches_default_pivot(spark, years):
    # Synthetic rows with intentional duplicates and missing labels, years and amounts.
    edge_cases = [
        ("a", 1990, 1.5),
        ("a", 1990, 1.5),
        ("a", 1992, NAN),
        ("a", 1992, -2),
        ("a", None, 8),
    ]
    edge_cases += [
        (None, 1992, 4),
        ("", 1990, 0),
        ("b", 1990, None),
        ("c", 1600, 1),
        ("d", None, 1),
    ]
    df = make_df(
        spark,
        SERIES_SCHEMA,
        edge_cases + [("e", yr, yr / 7) for yr in range(1750, 2023)],
    )
    for input_df in (df, df.where("country = 'none'")):
        dense_df, default_df = (
            to_wide(input_df, ["country"], years, dense=dense)
            for dense in (True, False)
        )
        assert (dense_df.dtypes, collect_sorted(dense_df)) == (
            default_df.dtypes,
            collect_sorted(default_df),
        )


def test_dense_pivot_rejects_duplicate_years(spark):
    df = make_df(spark, SERIES_SCHEMA, [("a", 1990, 1), ("a", 1990, 2)])
    with pytest.raises(PySparkException, match="1990 twice"):
        to_wide(df, ["country"], [1990], unique=True, dense=True).collect()


def test_append_world_totals_is_idempotent(spark):
    df = append_world_totals(
        make_df(
            spark, SERIES_SCHEMA, [("a", 1, 1.0), (None, 1, 2.0), ("World", 1, 9.0)]
        ),
        ["yr"],
    )
    assert (
        collect_sorted(df)
        == collect_sorted(append_world_totals(df, ["yr"]))
        == [(None, 1, 2.0), ("World", 1, 3.0), ("a", 1, 1.0)]
    )


def test_sum_with_world_rejects_existing_world_rows(spark):
    with pytest.raises(PySparkException, match="already has World"):
        sum_with_world(
            make_df(spark, SERIES_SCHEMA, [("World", 1, 1.0)]), ["country", "yr"]
        ).collect()


def test_upsert_replaces_and_inserts(spark):
    target_df = make_df(spark, SERIES_SCHEMA, [("a", 1, 1.0), ("b", 1, 2.0)])
    updates_df = make_df(spark, SERIES_SCHEMA, [("b", 1, None), ("c", 1, 3.0)])
    assert collect_sorted(upsert_rows(target_df, updates_df, ["yr", "country"])) == [
        ("a", 1, 1.0),
        ("b", 1, None),
        ("c", 1, 3.0),
    ]


def test_build_mapping_validates_required_columns(spark):
    sheet_df = make_df(
        spark,
        "`59. sectors` string, target string",
        [("a", "A"), ("a", "A"), ("b", None)],
    )
    assert collect_sorted(build_mapping(sheet_df, "59. sectors", "target")) == [
        ("a", "A")
    ]
    with pytest.raises(InputError, match="lacks the columns sector, report_sector"):
        build_mapping(sheet_df)


def test_summarise_labels_includes_all_null_column(spark):
    df = make_df(spark, SERIES_SCHEMA, [(None, 1), (None, 2)])
    assert collect_sorted(summarise_labels(df, ["country"])) == [
        ("country", 2, 0, None, None, None, 0)
    ]
    assert collect_sorted(summarise_labels(df.limit(0), ["country"])) == [
        ("country", 0, 0, None, None, None, 0)
    ]


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(InputError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_only_small_lookups_get_broadcast_hint(spark, output, capsys, monkeypatch):
    def has_broadcast_hint(df):
        df.explain(extended=True)
        return "broadcast" in capsys.readouterr().out.replace(output, "")

    spark.range(4).write.parquet(f"{output}/a b")
    lookup_df = spark.read.parquet(f"{output}/a b")
    assert has_broadcast_hint(
        broadcast_if_few_rows(lookup_df, 4)
    ) and has_broadcast_hint(broadcast_if_small(lookup_df))
    monkeypatch.setattr("airledger.operators.bounded.MAX_BROADCAST_FILE_BYTES", 10)
    assert (
        not has_broadcast_hint(broadcast_if_few_rows(lookup_df, 3))
        and broadcast_if_small(lookup_df) is lookup_df
    )


def test_fan_out_join_distributes_hot_key_and_matches_regular_join(spark):
    left_df = make_df(
        spark,
        "key string, cell int",
        zip(["a", "b", None] + ["hot"] * 200, itertools.count()),
    )
    right_df = make_df(
        spark,
        "key string, yr int",
        itertools.product(["hot", "a", "c", None], range(3)),
    )
    joined_df = fan_out_join(left_df, right_df, "key", rows_per_task=20)
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 300
    )


@pytest.mark.parametrize(
    "arrivals, batches",
    [([None, 0, 5, 9], [1, 1, 2, 3]), ([4, 4], [1, 1]), ([None], [1]), ([], [])],
)
def test_assigns_each_row_to_one_batch(spark, arrivals, batches):
    df = make_df(spark, "arrival int", [[arrival] for arrival in arrivals])
    assert [
        row[0] for row in df.select(batch_number(df, F.col("arrival"), 3)).collect()
    ] == batches


def test_running_sum_accumulates_across_partitions_of_skewed_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    groups = {"a": [3], "hot": [i % 5 for i in range(300)], "z": [2, 0, 1]}
    rows, expected = [], []
    for key, weights in groups.items():
        notes = [weight or None for weight in weights]
        group_rows = list(
            zip([key] * len(weights), itertools.count(), weights, notes, strict=False)
        )
        window_results = zip(
            group_rows, itertools.accumulate(weights), [*notes[1:], None], strict=True
        )
        rows += group_rows
        expected += [
            (*row, running_total, sum(weights), next_note)
            for row, running_total, next_note in window_results
        ]
    random.Random(1).shuffle(rows)
    df = make_df(session, "key string, place int, size int, note int", rows)
    assert (
        collect_sorted(
            running_sum(df, ["key"], ["place"], F.col("size"), look_ahead="note")
        )
        == expected
    )


def test_tie_breaking_is_independent_of_summation_order(spark):
    amounts = {"a": [0.3, 0.2, 0.1], "b": [0.1, 0.2, 0.3], "c": [0.6 + 1e-15]}
    rows = [
        (0, year, "CO", code, "s", "kt", x)
        for year in (2000, 2001)
        for code in amounts
        for x in amounts[code]
    ]
    values_df = make_df(spark, "inventory_values", rows).coalesce(1)
    top_emitters_df = rank_top_emitters(values_df).where("yr = 2001")
    assert collect_sorted(top_emitters_df, "rank_no", "previous_rank", "country") == [
        (1, 1, "c"),
        (2, 2, "a"),
        (3, 3, "b"),
    ]
    sectors_df = select_key_sectors(
        values_df.withColumns({"sector": F.col("country"), "country": F.lit("x")})
    ).where("yr = 2001")
    assert collect_sorted(sectors_df, "rank_no", "sector") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_sampling_point_on_boundary_selects_next_series(spark):
    values_df = make_df(
        spark,
        "inventory_values",
        [(series_id, 2000, "CO", "a", "s", "kt", 0.1) for series_id in range(100)],
    )
    assert collect_sorted(
        draw_systematic_sample(values_df), "series_id", "n_marks"
    ) == [(series_id, 1) for series_id in range(1, 100, 2)]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_balancing_matches_iterative_proportional_fitting(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "airledger.operators.balancing.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for name, shape in {"large": (9, 4), "single": (1, 1), "small": (2, 3)}.items():
        initial, target = rng.uniform(0.01, 9, (2, *shape))
        initial[1:2, 1:2] = target[1:2, 1:2] = 0
        fitted = initial.copy()
        for axis in (1, 0) * 3:
            fitted *= target.sum(axis, keepdims=True) / fitted.sum(axis, keepdims=True)
        rows += [
            (name, row, column, initial[row, column], target[row, column])
            for row, column in np.argwhere(initial)
        ]
        expected += fitted[initial > 0].tolist()
    cells_df = make_df(
        spark, "name string, row int, column int, start double, goal double", rows
    )
    balanced_df = Balancing(["name"], "row", "column", passes=3).apply(cells_df)
    assert [row[-1] for row in collect_sorted(balanced_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_merge_countries_handles_any_group_size(spark):
    members = [f"c{i}" for i in range(130)]
    values_df = make_df(
        spark,
        "inventory_values",
        [(0, 2000, "CO", code, "s", "kt", 1.0) for code in [*members * 2, "x"]],
    )
    merged_df = merge_countries(values_df, {"all": members})
    assert collect_sorted(merged_df, "country", "amount", "n_members") == [
        ("all", 260, 130),
        ("x", 1, 1),
    ]
    assert merge_countries(values_df, {}).count() == 131


def test_collect_limit_is_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.airledger.maxFiles", 2)
    with pytest.raises(InputError, match="more than 2 values"):
        distinct_values(session.range(3), "id")
