"""Test that task counts scale with input size, even when the session has few shuffle partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.operators.regrid import Bilinear
from airledger.plans.fire.audits import find_invalid_shares
from airledger.plans.fire.countries import CountryFires
from airledger.plans.fire.factors import EmissionFactors
from airledger.plans.fire.gridding import (
    load_source_and_target_grids,
    regridded_dry_matter,
    write_monthly_grid,
)
from airledger.plans.fire.maps import write_flux_maps
from airledger.plans.inventory.totals import variable_tree_totals
from airledger.sources.rasters import RasterArchive
from airledger.sources.sheets import load_sector_mapping
from airledger.streaming.feed import backfill
from airledger.streaming.inventory import start_sector_totals
from tests.support import make_arrow_table, make_df, collect_sorted

N_ROWS, N_STRIPS, N_COUNTRIES = 40, 10, 800


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.airledger.rowsPerTask", 100)
    return session


@pytest.fixture(scope="module")
def archive(small_tasks):
    """Return a synthetic one-year archive where every cell burns in January and its shares sum to 0.5."""
    strips = []
    for iy in range(N_ROWS):
        for ix0 in range(0, 16 * N_STRIPS, 16):
            rasters = {
                "lat": [-iy] * 16,
                "lon": list(range(ix0, ix0 + 16)),
                "emissions/01/DM": [2.0] * 16,
                "emissions/01/partitioning/DM_SAVA": [0.5] * 16,
            }
            strips += [
                ("fire/data_raw/BURN_2001.hdf5", name, iy, ix0, vals)
                for name, vals in rasters.items()
            ]
    return RasterArchive(make_df(small_tasks, "fire_rasters", strips))


@pytest.fixture(scope="module")
def bilinear(small_tasks, archive):
    """Return a bilinear regridder targeting the first two columns of the archive's grid."""
    template_df = make_df(
        small_tasks,
        "grid_template",
        [(-iy, lon, 1) for iy in range(N_ROWS) for lon in (0, 1)],
    )
    return Bilinear(*load_source_and_target_grids(archive, template_df))


@pytest.fixture
def inventory(tmp_path):
    """Return a data directory where each of N_COUNTRIES synthetic countries reports one megatonne."""
    inventory_rows = [
        (i, 2001, "CO", f"country{i}", "Roads", "kt", 1000.0)
        for i in range(N_COUNTRIES)
    ]
    for name, rows in {
        "inventory_values": inventory_rows,
        "sector_map": [("Roads", "Transport")],
    }.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def count_rows_per_file(path):
    return [
        pq.read_metadata(file).num_rows for file in Path(path).rglob("part-*.parquet")
    ]


def count_rows_per_task(df):
    return [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def assert_well_partitioned(partition_sizes, n_rows):
    """Assert the total row count, limited skew, and more partitions than the session's cores or shuffle partitions."""
    assert sum(partition_sizes) == n_rows
    assert len(partition_sizes) >= 7 and max(partition_sizes) < n_rows / 3


def test_monthly_grid_write_is_parallelized_with_few_grid_rows(archive, output):
    write_monthly_grid(archive, output)
    assert_well_partitioned(
        count_rows_per_file(f"{output}/yr=2001"), N_ROWS * N_STRIPS * 16
    )


def test_flux_map_write_is_parallelized_within_species_and_year(
    small_tasks, archive, bilinear, awkward, output
):
    write_flux_maps(
        archive, bilinear, EmissionFactors.load(small_tasks, awkward), output
    )
    assert_well_partitioned(count_rows_per_file(f"{output}/em=CO2/yr=2001"), N_ROWS * 2)


def test_share_audit_is_parallelized(archive):
    assert_well_partitioned(
        count_rows_per_task(find_invalid_shares(archive)), N_ROWS * N_STRIPS * 16
    )


def test_variable_tree_rollup_is_parallelized_with_one_world_row_per_variable(
    small_tasks, inventory
):
    tree_df = variable_tree_totals(small_tasks, inventory)
    assert_well_partitioned(count_rows_per_task(tree_df), 3 * (N_COUNTRIES + 1))
    assert (
        collect_sorted(tree_df.where("country = 'World'"), "amount_mt")
        == [(N_COUNTRIES,)] * 3
    )


def test_backfill_scales_state_partitions_with_row_count(small_tasks, inventory):
    mapping_df = load_sector_mapping(small_tasks, inventory)
    feed = backfill(
        small_tasks,
        inventory,
        "inventory_values",
        lambda feed: start_sector_totals(feed, mapping_df),
    )
    assert feed.state_partitions == 8
    assert_well_partitioned(count_rows_per_file(feed.path("totals")), N_COUNTRIES)


def test_dry_matter_regridding_is_parallelized(archive, bilinear):
    assert_well_partitioned(
        count_rows_per_task(regridded_dry_matter(archive, bilinear)), N_ROWS * 2
    )


def test_regridding_sizes_partitions_from_file_listing_without_extra_jobs(
    small_tasks, archive
):
    template_df = make_df(
        small_tasks,
        "grid_template",
        [(-iy, lon, 1) for iy in range(N_ROWS) for lon in (0, 1)],
    )
    fires = CountryFires.of(
        archive, template_df, make_df(small_tasks, "country_mask", [])
    )
    scheduler = small_tasks.sparkContext._jsc.sc().dagScheduler()
    n_jobs_before = scheduler.numTotalJobs()
    regridded_df = regridded_dry_matter(fires.archive, fires.bilinear)
    assert scheduler.numTotalJobs() == n_jobs_before
    assert_well_partitioned(count_rows_per_task(regridded_df), N_ROWS * 2)


@pytest.mark.parametrize(
    "kept", ["true", "dataset IN ('lat', 'lon')", "dataset = 'none'"]
)
def test_counts_from_file_listing_match_separate_scans(spark, kept):
    # The synthetic strips deliberately include duplicates, off-grid rows, a file without a grid, and nulls.
    path_2001, path_2002, no_grid_path = (
        f"fire/data_raw/BURN_{year}.hdf5" for year in (2001, 2002, 2003)
    )
    dry_matter = "emissions/01/DM"
    share = "emissions/12/partitioning/DM_SAVA"
    strips = [(path_2002, "lat", iy, 0, [iy]) for iy in range(4)] + [
        (path_2002, "lon", 0, 0, [0, 1])
    ]
    strips += [
        (path_2002, name, iy, 0, [1.0])
        for name in (dry_matter, share, None, "")
        for iy in (0, 1, 1, 3, 9, None)
    ]
    strips += [
        (path, dry_matter, 2, 0, None)
        for path in (no_grid_path, "elsewhere/BURN_2004.hdf5", None)
    ]
    df = make_df(
        spark,
        "fire_rasters",
        [*strips, (path_2001, "lat", None, 0, [7]), (None, "lat", 0, 0, [7])],
    ).where(kept)
    template_df = make_df(
        spark, "grid_template", [(lat, 0, 1) for lat in (0, 0.25, 0.5, 1.5, 8)]
    )

    uncounted = RasterArchive(df)
    counted = RasterArchive(df, counted=True)
    assert (counted.files, list(counted.grid.lat.coord)) == (
        uncounted.files,
        list(uncounted.grid.lat.coord),
    )
    bilinear = Bilinear(*load_source_and_target_grids(counted, template_df))
    assigned_df = bilinear.assign_rows(uncounted.dry_matter_strips())
    assert bilinear.count_assigned(counted.dry_matter_counts()) == assigned_df.count()


@pytest.mark.parametrize(
    "max_files, fault", [(1, "more than 1 yearly files"), (2, "a year of their own")]
)
def test_archive_rejects_invalid_listings_with_and_without_counting(
    spark, max_files, fault
):
    session = spark.newSession()
    session.conf.set("spark.airledger.maxFiles", max_files)
    strips = [
        (f"fire/data_raw/BURN_2001{suffix}.hdf5", "lat", 0, 0, [0])
        for suffix in ("", "_beta")
    ]
    for counted in (False, True):
        with pytest.raises(InputError, match=fault):
            RasterArchive(
                make_df(session, "fire_rasters", strips), counted=counted
            ).cell_area()
