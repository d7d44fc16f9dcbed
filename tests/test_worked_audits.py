"""Test audits and summaries against hand-calculated results for synthetic input."""

from datetime import date

import pytest

from airledger.plans.fire.audits import (
    carbon_consistency,
    find_invalid_shares,
    raster_profiles,
)
from airledger.plans.fire.intake import describe_fire_files
from airledger.plans.fire.maps import overview_maps
from airledger.plans.history.deliveries import compute_world_totals
from airledger.plans.history.national import Sources
from airledger.plans.inventory.audits import (
    find_country_code_issues,
    find_mapping_issues,
    find_unit_mismatches,
)
from airledger.plans.inventory.intake import get_release_status
from airledger.plans.inventory.totals import roll_up_regions
from airledger.plans.inventory.transforms import convert_to_unit
from airledger.sources.rasters import CELL_AREA, RasterArchive
from airledger.sources.release import ReleaseFiles
from airledger.vocabulary import FIRE_TYPES
from tests.support import make_df, collect_sorted

NAN = float("nan")
FIRE_FILE_PATH = "fire/data_raw/F_2000.hdf5"


def values(spark, *rows):
    """One year of carbon monoxide, from rows of country, sector, units and amount."""
    return make_df(
        spark,
        "inventory_values",
        [(series_id, 2000, "CO", *row) for series_id, row in enumerate(rows)],
    )


def archive(spark, rasters):
    """Build a single-file archive with one strip per raster, at latitude 5."""
    width = len(rasters["emissions/01/DM"])
    rasters = {"lat": [5] * width, "lon": list(range(width)), **rasters}
    return RasterArchive(
        make_df(
            spark,
            "fire_rasters",
            [(FIRE_FILE_PATH, name, 0, 0, vals) for name, vals in rasters.items()],
        )
    )


def make_savanna_shares(savanna_shares):
    """Build January dry matter share rasters with the given savanna shares and 0 for all other fire types."""
    shares = dict.fromkeys(FIRE_TYPES, [0] * len(savanna_shares)) | {
        "SAVA": savanna_shares
    }
    return {
        f"emissions/01/partitioning/DM_{fire_type}": vals
        for fire_type, vals in shares.items()
    }


def test_raster_profiles_distinguish_missing_from_zero(spark):
    strips = [
        (FIRE_FILE_PATH, "a", 0, 0, [0, -3, NAN, None]),
        (FIRE_FILE_PATH, "a", 1, 0, [2]),
        (FIRE_FILE_PATH, "b", 0, 0, [NAN]),
    ]
    profiles_df = raster_profiles(make_df(spark, "fire_rasters", strips)).drop(
        "file_path"
    )
    assert collect_sorted(profiles_df) == [
        ("a", 5, 2, 1, -3, 2, 5),
        ("b", 1, 1, 0, None, None, None),
    ]


def test_share_audit_accepts_boundary_values_and_skips_unburnt_cells(spark):
    shares = make_savanna_shares([None, 0, 0.998, 0.999, 1.001, 1.002, 0, 0])
    invalid_df = find_invalid_shares(
        archive(spark, {"emissions/01/DM": [1, 2, 3, 4, 5, 6, 0, NAN], **shares})
    )
    assert collect_sorted(
        invalid_df, "ix", "problem", "amount", "share_sum", "n_missing"
    ) == [
        (0, "missing", 1, 0, 1),
        (1, "none", 2, 0, 0),
        (2, "under", 3, 0.998, 0),
        (5, "over", 6, 1.002, 0),
    ]


def test_carbon_consistency_tolerance_is_ten_percent_of_stored_value(spark):
    rasters = {
        CELL_AREA: [10, 20, 30, 40],
        "emissions/01/DM": [2, 2, 2, 0],
        "emissions/01/C": [1110, 905, NAN, 7],
    }
    factor_rows = [
        (species, name, factor)
        for species, factor in (("DM", 500), ("C", 250))
        for name in FIRE_TYPES
    ]
    factors_df = make_df(
        spark, "species string, fire_type string, factor double", factor_rows
    )
    monthly_df = carbon_consistency(
        archive(spark, rasters | make_savanna_shares([1] * 4)), factors_df
    )
    assert collect_sorted(monthly_df) == [
        (date(2000, 1, 1), 2, 1, pytest.approx(29.2), 30)
    ]


def test_overview_block_area_sums_all_cells_and_handles_partial_edge_blocks(spark):
    maps_df = overview_maps(
        archive(spark, {CELL_AREA: [1, 3, 6], "emissions/01/DM": [8, NAN, 3]}), [2, 4]
    )
    assert collect_sorted(maps_df.drop("yr", "block_y")) == [
        (2, 0, 8, 2),
        (2, 1, 18, 3),
        (4, 0, 26, 2.6),
    ]


def test_duplicate_year_check_spans_directories_and_ignores_null_years(spark):
    paths = [
        FIRE_FILE_PATH,
        "fire/data_raw/F_x.hdf5",
        "fire/incoming/F_2000_beta.hdf5",
        "fire/incoming/F_y.hdf5",
    ]
    listing_df = make_df(
        spark,
        "source_files",
        [[path] for path in [*paths, "fire/data_raw/A_1999.HDF5"]],
    )
    strips = [
        (FIRE_FILE_PATH, name, iy, 0, [1])
        for name in ("emissions/01/DM", "emissions/01/small_fires/DM")
        for iy in (0, 1)
    ]
    assert collect_sorted(
        describe_fire_files(listing_df, make_df(spark, "fire_rasters", strips))
    ) == [
        (paths[0], 2000, False, 4, 2, 1, True, True),
        (paths[1], None, False, 0, 0, 0, False, False),
        (paths[2], 2000, True, 0, 0, 0, True, False),
        (paths[3], None, False, 0, 0, 0, False, False),
    ]


def test_release_files_get_first_matching_status(spark):
    paths = ReleaseFiles().paths
    year_columns = {
        "BC": '"X2001",X2000',
        "CO": "X2000,X2002",
        "OC": "X2000,X2000,X2002",
    }
    listing_df = make_df(
        spark,
        "source_files",
        [
            (paths[em], f"units,em,country,sector,{cols}")
            for em, cols in year_columns.items()
        ],
    )
    lines_df = make_df(
        spark,
        "inventory_lines",
        [(1, paths["BC"], ""), (2, paths["BC"], ""), (3, paths["SO2"], "")],
    )
    assert collect_sorted(
        get_release_status(listing_df, lines_df, [*year_columns, "SO2"]).drop(
            "release_name"
        )
    ) == [
        ("BC", "ok", 2000, 2001, 2),
        ("CO", "year_gap", 2000, 2002, 0),
        ("OC", "bad_header", None, None, 0),
        ("SO2", "absent", None, None, 0),
    ]


def test_mapping_audit_reports_multiple_issues_per_sector(spark):
    values_df = values(
        spark,
        ("a", "twice", "kt"),
        (None, "twice", "kt"),
        ("a", "Twice", "kt"),
        ("a", None, "kt"),
    )
    mapping_df = make_df(
        spark,
        "sector string, report_sector string",
        [("twice", "A"), ("twice", "B"), ("idle", "A")],
    )
    assert collect_sorted(find_mapping_issues(values_df, mapping_df)) == [
        (None, None, "null_label", 1),
        ("Twice", None, "unmapped", 1),
        ("idle", "A", "unused", 0),
        ("twice", "A", "many_targets", 2),
        ("twice", "A", "null_label", 1),
        ("twice", "B", "many_targets", 2),
        ("twice", "B", "null_label", 1),
    ]


def test_unit_audit_flags_prefix_mismatches_and_ignores_spacing(spark):
    values_df = values(
        spark, *(("a", "s", units) for units in ("ktCO", "kt CO", "tCO", "tCO", None))
    )
    mismatches_df = find_unit_mismatches(
        values_df, {"CO": "Mt CO/yr", "BC": "Mt BC/yr"}
    )
    assert collect_sorted(mismatches_df) == [
        ("BC", "Mt BC/yr", "wanted_only", 0),
        ("CO", "Mt tCO/yr", "found_only", 2),
    ]


def test_only_known_prefixes_are_converted(spark):
    amounts = {"kt CO2": 2000, "TgC": NAN, "KT C": 5, " ktC": 6, None: 7}
    converted_df = convert_to_unit(
        values(spark, *(("a", "s", *row) for row in amounts.items()))
    )
    assert collect_sorted(converted_df, "series_id", "unit", "amount", "status") == [
        (0, "Mt CO2/yr", 2, "converted"),
        (1, "Mt C/yr", None, "converted"),
        (2, "KT C", 5, "unknown_unit"),
        (3, " ktC", 6, "unknown_unit"),
        (4, None, 7, "no_unit"),
    ]


def test_unmatched_country_code_suggests_smallest_similar_code(spark):
    mask_df = make_df(spark, "country_mask", [("aa", 0, 0), ("aa", 0, 1), ("Aa", 0, 0)])
    links_df = make_df(
        spark, "region_links", [("aa", "x", "R"), ("aa", "x", "S"), ("aa", "y", None)]
    )
    assert collect_sorted(
        find_country_code_issues(
            values(spark, [" AA"], [" AA"], ["aa"], [None]), mask_df, links_df
        )
    ) == [
        (" AA", "inventory_only", 2, 0, 0, "Aa"),
        ("Aa", "mask_only", 0, 1, 0, None),
        ("aa", "both", 1, 2, 1, None),
    ]


def test_region_rollup_counts_country_once_despite_multiple_paths_and_cycles(spark):
    edges = [
        ("a", "X"),
        ("a", "Y"),
        ("X", "Top"),
        ("Y", "Top"),
        ("Top", "X"),
        ("b", "Top"),
        ("c", None),
    ]
    links_df = make_df(
        spark,
        "region_links",
        [*((child, "one", parent) for child, parent in edges), ("X", "other", "Z")],
    )
    values_df = values(
        spark, ("a", "s", "kt", 1), ("b", "s", "kt", 2), ("c", "s", "kt", 4)
    )
    expected = [("one", "Top", 3, 2), ("one", "X", 3, 2), ("one", "Y", 1, 1)]
    assert (
        collect_sorted(roll_up_regions(values_df, links_df).drop("em", "yr"))
        == expected
    )


def test_world_total_covers_only_years_present_in_both_sources(spark):
    inventory_schema = "gas string, country string, sector string, unit string, `1` double, `2` double, `3` double"
    fire_schema = "country string, fire_type string, em string, unit string, `2` double, `3` double, `4` double"
    sources = Sources(
        make_df(spark, inventory_schema, [("SO2", "a", "Energy", None, 6, -3, 1)]),
        make_df(spark, fire_schema, [("a", "PEAT", "SO2", "kt SO2", 1000, 3000, 9000)]),
    )
    assert collect_sorted(compute_world_totals(sources).drop("em", "unit")) == [
        (1, 6, None, None, None),
        (2, -3, 1, -2, -2),
        (3, 1, 3, 4, 2),
        (4, None, 9, None, None),
    ]
