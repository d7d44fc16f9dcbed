"""Test ties, nulls and boundary conditions against hand-calculated results for synthetic input."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.operators.series import interpolate_gaps
from airledger.plans.fire.attribution import unclaimed_mass
from airledger.plans.fire.countries import CountryFires
from airledger.plans.fire.country_statistics import monthly_anomalies, robust_trends
from airledger.plans.fire.gridding import write_monthly_grid
from airledger.plans.history.deliveries import (
    compute_fire_shares,
    scenario_table,
    compute_base_year_values,
    backfill_early_fire_years,
)
from airledger.plans.history.national import Sources
from airledger.plans.inventory.audits import (
    compute_mass_balance,
    find_duplicate_keys,
    find_spikes,
)
from airledger.plans.inventory.corrections import (
    compute_month_end_totals,
    value_history,
)
from airledger.plans.inventory.rankings import (
    select_key_sectors,
    rank_top_emitters,
    compute_national_trends,
)
from airledger.plans.inventory.releases import (
    join_release_series,
    find_revisions,
    splice_series,
)
from airledger.plans.inventory.totals import compute_co2_equivalents, roll_up_variables
from airledger.sources.rasters import RasterArchive
from airledger.sources.tables import read_table
from tests.support import make_df, collect_sorted

NAN = float("nan")
FIRE_FILE_PATH = "fire/data_raw/F_2000.hdf5"
MONTHLY_SCHEMA = "country string, fire_type string, yr int, month int, dm_kg double"
SECTOR_MAPPING_SCHEMA = "sector string, report_sector string"


def series(series_id, amounts, em="CO", country="a", sector="s"):
    return [
        (series_id, year, em, country, sector, "kt", amount)
        for year, amount in amounts.items()
    ]


def values(spark, *row_lists):
    return make_df(spark, "inventory_values", sum(row_lists, []))


def make_fixes_df(spark, *changes):
    rows = [
        (fix_id, series_id, 2000, op, "CO", "a", "s", "kt", *rest)
        for fix_id, series_id, op, *rest in changes
    ]
    return make_df(spark, "inventory_fixes", rows)


def test_fix_applies_from_month_after_receipt(spark):
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 1, 2)
    fixes_df = make_fixes_df(
        spark,
        (1, 1, "set", 5, later_ts, datetime(2024, 1, 31, 23, 59)),
        (2, 2, "delete", None, earlier_ts, datetime(2024, 2, 1)),
        (3, 1, "set", 7, earlier_ts, datetime(2024, 2, 9)),
        (4, 1, "SET", 9, later_ts, datetime(2024, 12, 9)),
    )
    values_df = values(spark, series(1, {2000: 1}) * 2, series(2, {2000: 10}))
    expected = [
        (date(2024, 2, 1), 2, 15),
        (date(2024, 3, 1), 1, 5),
        (date(2025, 1, 1), 1, 5),
    ]
    assert (
        collect_sorted(
            compute_month_end_totals(values_df, fixes_df),
            "as_of",
            "n_rows",
            "amount_kt",
        )
        == expected
    )


def test_fixes_with_same_timestamp_produce_empty_validity_interval(spark):
    day = date(2024, 1, 1)
    noon = datetime(2024, 1, 1, 12)
    fixes_df = make_fixes_df(
        spark,
        (8, 1, "delete", 3, noon),
        *[(7, 1, "set", NAN, noon)] * 2,
        (9, 2, "set", 4, noon),
    )
    history_df = value_history(
        values(spark, series(1, {2000: 1}), series(3, {2000: 1})), fixes_df
    ).drop("yr")
    assert collect_sorted(
        history_df.withColumns(
            {name: F.to_date(name) for name in ("valid_from", "valid_to")}
        )
    ) == [
        (1, 0, None, 1, False, None, day),
        (1, 1, 7, None, False, day, day),
        (1, 2, 8, None, True, day, None),
        (2, 1, 9, 4, False, day, None),
    ]


def test_revisions_and_splicing(spark):
    old_df = values(
        spark, series(1, {1: 999, 2: 3001, 4: 0}), series(2, {1: 0, 2: -1}, country="b")
    )
    schema = (
        "em string, country string, sector string, `1` double, `2` double, `3` double"
    )
    joined_df = join_release_series(
        old_df,
        make_df(
            spark,
            schema,
            [("CO", "a", "s", 1000, 1000, 5), ("CO", "b", "s", 0, None, 5)],
        ),
    )
    assert collect_sorted(find_revisions(joined_df).drop("em", "sector")) == [
        ("a", 2, "revised", 3001, 1000),
        ("a", 3, "added", None, 5),
        ("a", 4, "removed", 0, None),
        ("b", 2, "removed", -1, None),
        ("b", 3, "added", None, 5),
    ]
    spliced_df = splice_series(joined_df).where("origin = 'spliced'")
    assert collect_sorted(spliced_df, "country", "yr", "amount_kt", "ratio") == [
        ("a", 3, 10, 2),
        ("b", 3, 5, 1),
    ]


def test_interpolates_gaps_without_extrapolating(spark):
    values_df = values(
        spark,
        series(1, {0: NAN, 1: 0, 2: None, 4: -6, 5: None}) * 2,
        series(2, {1: None}),
    )
    assert collect_sorted(interpolate_gaps(values_df)) == [
        (1, 1, 0, 0),
        (1, 2, -2, 2),
        (1, 3, -4, 2),
        (1, 4, -6, 0),
    ]


def test_spike_requires_ratio_above_ten_and_at_least_three_neighbours(spark):
    cases = [
        {1: 1, 2: 1, 3: 1, 4: 10},
        {1: 1, 2: 1, 3: 1, 5: 99},
        {1: 1, 2: 2, 3: 31, 4: 4, 5: 5, 6: 0},
    ]
    values_df = values(
        spark, *(series(series_id, amounts) for series_id, amounts in enumerate(cases))
    )
    assert collect_sorted(find_spikes(values_df)) == [(2, 3, 31, 3, 4, "high")]


def test_mass_balance_reconciles_input_and_output_totals(spark):
    labels_by_amount = {
        1: ("a", "once"),
        2: ("a", "twice"),
        4: ("a", "other"),
        8: ("World", "once"),
        16: (None, "once"),
    }
    values_df = values(
        spark,
        *(
            series(0, {2000: amount}, "CO", *labels)
            for amount, labels in labels_by_amount.items()
        ),
    )
    mapping_df = make_df(
        spark, SECTOR_MAPPING_SCHEMA, [("once", "A"), ("twice", "A"), ("twice", "B")]
    )
    assert collect_sorted(compute_mass_balance(values_df, mapping_df)) == [
        ("CO", 2000, 31, 24, 4, 2, 5)
    ]


def test_duplicate_key_audit_distinguishes_duplicate_rows_from_distinct_series(spark):
    values_df = values(spark, series(1, {1: 2}) * 3, series(2, {1: 5, 2: 5}))
    assert collect_sorted(
        find_duplicate_keys(values_df),
        "yr",
        "n_rows",
        "n_series",
        "n_copies",
        "excess_amount",
    ) == [(1, 4, 2, 2, 4)]


def test_ranking_uses_full_precision_and_previous_calendar_year(spark):
    amounts_by_country = {
        "a": {1: 3, 2: 1e6, 7: 1},
        "b": {1: 1, 2: 1000000.0000001},
        "c": {1: 3, 7: 0},
    }
    values_df = values(
        spark,
        *(
            series(0, amounts, country=country)
            for country, amounts in amounts_by_country.items()
        ),
    )
    top_emitters_df = rank_top_emitters(values_df, count=1)
    assert collect_sorted(top_emitters_df, "yr", "country", "previous_rank") == [
        (1, "a", None),
        (2, "b", 3),
        (7, "a", None),
    ]


def test_key_sectors_end_with_sector_that_reaches_coverage_threshold(spark):
    values_df = values(
        spark,
        *(
            series(0, {1: kt}, sector=name)
            for name, kt in {"x": 2, "y": -4, "z": 2, "0": 0}.items()
        ),
    )
    key_sectors_df = select_key_sectors(values_df, coverage=0.75)
    assert collect_sorted(key_sectors_df, "rank_no", "sector", "running_share") == [
        (1, "y", 0.5),
        (2, "x", 0.75),
    ]


def test_growth_and_rolling_means_use_calendar_years(spark):
    trends_df = compute_national_trends(
        values(spark, series(0, {1: 4, 2: -2, 3: 1, 7: 3}))
    ).drop("em", "country", "amount_kt")
    assert collect_sorted(trends_df) == [
        (1, None, 4, 4, 4),
        (2, -0.5, 1, 2, 4),
        (3, None, 1, 3, 4),
        (7, None, 2, 6, 4),
    ]


def test_subtotals_count_sector_once_per_target_and_missing_gas_is_flagged(spark):
    values_df = values(
        spark,
        series(0, {1: 1000}, "N2O"),
        series(0, {1: 2000}, "CO2", sector="unmapped"),
    )
    tree_df = roll_up_variables(
        values_df, make_df(spark, SECTOR_MAPPING_SCHEMA, [("s", "A"), ("s", "B")])
    ).where("country = 'World'")
    actual = {
        variable.split("|", 2)[2]: amount
        for variable, amount in collect_sorted(tree_df, "variable", "amount_mt")
    }
    assert actual == {"N2O": 2, "N2O|A": 1, "N2O|A|s": 1, "N2O|B": 1, "N2O|B|s": 1}
    assert collect_sorted(compute_co2_equivalents(values_df)) == [
        ("a", 1, 2, None, 273, 275, False)
    ]


def test_trends_and_anomalies_count_years_without_fire_as_zero(spark):
    monthly_df = make_df(
        spark, MONTHLY_SCHEMA, [("a", "PEAT", 2004, 1, 8), ("a", "PEAT", 2004, 2, 4)]
    )
    assert collect_sorted(robust_trends(monthly_df, [2000, 2001, 2004])) == [
        ("a", "PEAT", 1, 3, 2, 0)
    ]
    assert collect_sorted(robust_trends(monthly_df, [2004])) == [
        ("a", "PEAT", 1, None, 0, 0)
    ]
    anomalies_df = monthly_anomalies(monthly_df, [2000, 2004]).where(
        "month_start IN ('2000-01-01', '2004-03-01')"
    )
    assert collect_sorted(
        anomalies_df, "dm_kg", "usual_kg", "spread_kg", "z_score"
    ) == [(0, 0, 0, None), (0, 4, 4, -1)]


def test_missing_value_multiplied_by_zero_is_null(spark, output):
    shares = {"partitioning/DM_PEAT": [0, 0, 0], "partitioning/DM_SAVA": [1, 0.5, None]}
    rasters = {"DM": [NAN, 2, 0], "C": [0, 3], **shares}
    strips = [
        (FIRE_FILE_PATH, f"emissions/01/{name}", 0, 0, vals)
        for name, vals in rasters.items()
    ]
    write_monthly_grid(RasterArchive(make_df(spark, "fire_rasters", strips)), output)
    assert collect_sorted(read_table(spark, output), "fire_type", "ix", "amount") == [
        ("ALL", 1, 3),
        ("PEAT", 0, None),
        ("SAVA", 0, None),
        ("SAVA", 1, 1),
        ("SAVA", 2, None),
    ]


def test_unclaimed_mass_is_assigned_to_nearest_country_with_ties_broken_by_smallest_code(
    spark,
):
    rasters = {
        "lon": [0, 1, 2],
        "emissions/01/DM": [4, 2, 8],
        "emissions/01/partitioning/DM_SAVA": [1, 1, 1],
    }
    strips = [
        (FIRE_FILE_PATH, name, 0, 0, vals)
        for name, vals in (rasters | {"lat": [0, 0, 0]}).items()
    ]
    template_df = make_df(spark, "grid_template", [(0, 0), (0, 1), (1, 2)])
    mask_df = make_df(spark, "country_mask", [("b", 0, 0, 0.75), ("a", 0, 2, 1)])
    fires = CountryFires.of(
        RasterArchive(make_df(spark, "fire_rasters", strips)), template_df, mask_df
    )
    # Area of the one-degree cell centred on latitude 0, longitude 0.
    cell_area_m2 = 12_364_154_779
    expected = [
        ("a", 2000, 0, pytest.approx(2 * cell_area_m2), 1),
        ("b", 2000, pytest.approx(cell_area_m2), 0, 0),
    ]
    assert collect_sorted(unclaimed_mass(fires)) == expected


def test_early_fire_years_are_backfilled_with_mean_of_first_available_years(spark):
    inventory_schema = "gas string, country string, sector string, unit string, `1` double, `2` double, `3` double"
    fire_schema = "country string, fire_type string, em string, unit string, `2` double, `3` double, `4` double"
    sources = Sources(
        make_df(spark, inventory_schema, [("SO2", "a", "Energy", None, 6, -1, 1)]),
        make_df(spark, fire_schema, [("a", "PEAT", "SO2", "kt SO2", 1000, 3000, 9000)]),
    )
    history_df = (
        backfill_early_fire_years(sources, span=2).history().where("country = 'a'")
    )
    assert collect_sorted(
        scenario_table(history_df, "x"), "variable", "1", "2", "3"
    ) == [
        ("CMIP7 History|Emissions|Sulfur", 8, 0, 4),
        ("CMIP7 History|Emissions|Sulfur|Energy", 6, -1, 1),
        ("CMIP7 History|Emissions|Sulfur|Peat Burning", 2, 1, 3),
    ]
    assert collect_sorted(compute_fire_shares(history_df), "yr", "fire_share") == [
        (1, 0.25),
        (2, None),
        (3, 0.75),
    ]
    base_year_df = compute_base_year_values(history_df, span=2).drop(
        "country", "em", "sector"
    )
    assert collect_sorted(base_year_df) == [
        ("fire", 3, 2, 1, 3),
        ("inventory", 3, 1, -1, 1),
    ]
