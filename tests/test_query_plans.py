"""Check the physical plans produced when tables are too large to broadcast."""

import re

import pytest

from airledger.cli import discover_entry_points
from airledger.plans.fire import gridding
from airledger.plans.fire.countries import CountryFires
from airledger.plans.inventory import transforms
from airledger.sources import wide_csv
from airledger.sources.inputs import load
from airledger.sources.rasters import RasterArchive


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name, max_shuffles",
    [
        ("convert_units", 0),
        ("target_cell_area", 0),
        ("add_world_total", 1),
        ("combine_countries", 1),
        # One shuffle for the long-format aggregation and one to build each series' year map.
        ("complete_series", 2),
        ("map_sectors", 3),
        ("fill_year_gaps", 1),
        ("audit_series_spikes", 1),
        ("regrid_bilinear", 1),
        ("audit_fire_shares", 1),
        ("assign_unmasked_cells", 2),
        # Two shuffles for the stored release (aggregation and year maps) and one for the new release's lines.
        ("splice_releases", 3),
        ("key_categories", 2),
        # One shuffle for the strips, one for each side of the mask join, and one for the aggregation.
        ("country_monthly_dry_matter", 4),
    ],
)
def test_jobs_run_in_jvm_within_shuffle_limit(
    cluster, sample, capsys, name, max_shuffles
):
    # Exclude subqueries, such as the lookup of a table's years, because they run as separate small jobs.
    plan = re.sub(
        r"(?m)^( +):  \+- Subquery.*\n(\1:.*\n)*",
        "",
        get_query_plan(discover_entry_points()[name](cluster, sample), capsys),
    )
    assert len(re.findall(r"\bExchange ", plan)) <= max_shuffles
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow|Pandas", plan
    )


def shuffles_cells(node, in_shuffle=False):
    """Return whether the plan shuffles exploded raster cells before aggregating them."""
    name = node.nodeName()
    if (
        in_shuffle
        and name == "Generate"
        and "element" in node.generatorOutput().toString()
    ):
        return True
    in_shuffle = name == "Exchange" or in_shuffle and "Aggregate" not in name
    return any(
        shuffles_cells(node.children().apply(i), in_shuffle)
        for i in range(node.children().size())
    )


@pytest.mark.parametrize(
    "name",
    [
        "assemble_monthly_grid",
        "native_grid_emissions",
        "audit_carbon_consistency",
        "audit_fire_mass_loss",
        "merge_raster_variables",
        "compare_beta_final",
        "coarsen_fire_grid",
    ],
)
def test_raster_jobs_do_not_shuffle_exploded_cells(cluster, sample, monkeypatch, name):
    written_dfs = []
    monkeypatch.setattr(
        gridding, "replace_partitions", lambda df, *_: written_dfs.append(df)
    )
    monkeypatch.setattr(gridding, "read_table", lambda *_: written_dfs[0])
    result_df = discover_entry_points()[name](cluster, sample)
    assert not shuffles_cells(
        result_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def test_detects_shuffle_of_exploded_cells(cluster, sample):
    cells_df = RasterArchive.load(cluster, sample).burning_cells().repartition("ix")
    assert shuffles_cells(cells_df._jdf.queryExecution().executedPlan().executedPlan())


def test_fire_job_broadcasts_only_axes_and_scans_only_dry_matter(
    cluster, sample, capsys
):
    plan = get_query_plan(CountryFires.load(cluster, sample).yearly(), capsys)
    assert set(re.findall(r"BroadcastExchange.*\n[ :+-]*(\w+)", plan)) == {
        "LocalTableScan"
    }
    (scan,) = re.findall(r"FileScan.*fire_rasters.*", plan)
    assert (
        "In(dataset, [emissions/01/DM," in scan
        and "StringStartsWith(file_path,fire/data_raw/)" in scan
    )


def test_inventory_scans_prune_columns_and_push_down_filters(cluster, sample, capsys):
    plan = get_query_plan(
        discover_entry_points()["co2_equivalent_totals"](cluster, sample), capsys
    )
    assert "StringStartsWith(units,kt)" in plan and "In(em, [CH4,CO2,N2O])" in plan
    assert "series_id" not in plan and "reported_at" not in plan


def test_export_shuffles_by_series_once_to_aggregate_and_once_to_sort(
    cluster, sample, capsys, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(wide_csv, "write_csv", lambda df, *_: written_dfs.append(df))
    transforms.export_series(load(cluster, sample, "inventory_values"), "unused")
    shuffles = re.findall(r"\bExchange .*", get_query_plan(written_dfs[0], capsys))
    assert len(shuffles) == 2 and not any("yr#" in shuffle for shuffle in shuffles)
