import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.operators.grid import SPHERE, WGS84, Axis, Grid
from airledger.operators.regrid import Bilinear, linear_weights, with_overlaps
from airledger.operators.strips import (
    attach_layer,
    partition_by_tile,
    pair_with_shares,
    split_by_fire_type,
    to_cells,
)
from airledger.plans.fire.attribution import (
    audit_stored_cell_area,
    compare_regrid_methods,
)
from airledger.plans.fire.mask import fill_mask_from_nearest
from airledger.sources.rasters import RasterArchive
from airledger.vocabulary import FIRE_TYPES
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted

CELLS_SCHEMA = "iy int, ix int, amount double"
COORDINATES = st.lists(
    st.integers(-900, 900).map(lambda tenths: tenths / 10),
    min_size=1,
    max_size=12,
    unique=True,
)


@settings(deadline=None, database=None)
@given(COORDINATES, COORDINATES)
def test_linear_weights_match_numpy(source, target):
    source, target = Axis.of(source), Axis.of(target)
    source_indices, target_indices, weights = linear_weights(source, target)
    interpolated = np.bincount(
        target_indices,
        weights * np.cos(source.coord)[source_indices],
        len(target.coord),
    )
    assert interpolated == pytest.approx(
        np.interp(target.coord, source.coord, np.cos(source.coord), left=0, right=0)
    )
    assert (weights > 0).all()


@pytest.mark.parametrize("lats", [[0.0, 1.0, 2.0], [2.0, 1.0, 0.0]])
def test_bilinear_reproduces_linear_field_in_either_axis_direction(spark, lats):
    source = Grid(spark, Axis.of(lats, range(3)), Axis.of([10.0, 12.0]), "iy", "ix")
    target = Grid(spark, Axis.of([-0.1, 0.3, 2.0]), Axis.of([10.0, 11.5, 12.5]))
    cells = make_df(
        spark,
        CELLS_SCHEMA,
        [(iy, ix, 1 + 2 * lats[iy] + 3 * (10 + 2 * ix)) for iy, ix in np.ndindex(3, 2)],
    )
    actual = collect_sorted(
        target.with_coordinates(Bilinear(source, target).apply(cells, [])),
        "lat",
        "lon",
        "amount",
    )
    assert actual == [
        (lat, lon, pytest.approx(1 + 2 * lat + 3 * lon))
        for lat in (0.3, 2.0)
        for lon in (10.0, 11.5)
    ]


def test_null_corner_propagates_unless_its_weight_is_zero(spark):
    source = Grid(spark, Axis.of([0.0]), Axis.of([0.0, 1.0, 2.0, 3.0]), "iy", "ix")
    target = Grid(spark, Axis.of([0.0]), Axis.of([0.5, 1.0, 1.5, 2.5]))
    cells = make_df(spark, CELLS_SCHEMA, [(0, 0, None), (0, 1, 4.0)])
    assert collect_sorted(
        Bilinear(source, target).apply(cells, []), "tx", "amount"
    ) == [(0, None), (1, 4.0), (2, 2.0)]


def test_full_map_distinguishes_zero_from_null_cells(spark):
    source = Grid(spark, Axis.of([0.0]), Axis.of([0.0, 1.0, 2.0, 3.0]), "iy", "ix")
    target = Grid(spark, Axis.of([0.0, 1.0]), Axis.of([0.5, 1.5, 2.5, 3.5]))
    full_map = Bilinear(source, target).full_map(
        make_df(spark, CELLS_SCHEMA, [(0, 0, None), (0, 1, 4.0)])
    )
    assert [amount for _, _, amount in collect_sorted(full_map)] == [
        None,
        2.0,
        0.0,
        None,
    ] + [None] * 4


@pytest.mark.parametrize(
    "earth, surface",
    [(SPHERE, 4 * math.pi * 6_371_000**2), (WGS84, 510_065_621_724_088)],
)
def test_cell_areas_and_overlaps_sum_to_earth_surface_area(spark, earth, surface):
    source = Grid(
        spark,
        Axis.of(np.arange(-88, 90, 4)),
        Axis.of(np.arange(-175, 180, 10)),
        "iy",
        "ix",
    )
    target = Grid(
        spark,
        Axis.of(np.arange(-90, 91, 15)),
        Axis.of(np.arange(-168, 180, 24)),
        earth=earth,
    )
    assert target.with_area(target.cells()).agg(F.sum("area_m2")).first()[
        0
    ] == pytest.approx(surface, rel=1e-12)
    overlaps = with_overlaps(source.cells(), source, target)
    assert overlaps.agg(F.sum("shared_m2")).first()[0] == pytest.approx(
        surface, rel=1e-12
    )


def test_edges_rejects_single_point_axis():
    with pytest.raises(InputError, match="single point"):
        Axis.of([1.0]).edges()


def test_dropping_empty_share_strips_preserves_results(spark, awkward):
    strips = RasterArchive.load(spark, awkward).dry_matter_strips()
    products = pair_with_shares(strips).withColumn(
        "amount", F.col("value") * F.col("share")
    )
    expected = products.where("amount IS DISTINCT FROM 0").drop("ix0", "value", "share")
    assert_same_rows(
        split_by_fire_type(strips, FIRE_TYPES).select(expected.columns).toArrow(),
        expected.toArrow(),
    )


def test_attach_layer_handles_misaligned_strips(spark):
    schema = "iy int, ix0 int, vals array<double>"
    cells = to_cells(
        partition_by_tile(make_df(spark, schema, [(0, -2, range(-2, 35))]))
    )
    layer = make_df(
        spark, schema, [(0, -1, range(-1, 7)), (0, 7, range(7, 33)), (1, 0, [9])]
    )
    expected = [(ix, ix, ix if -1 <= ix < 33 else None) for ix in range(-2, 35)]
    assert (
        collect_sorted(attach_layer(cells, layer, "other"), "ix", "amount", "other")
        == expected
    )


def test_mask_without_valid_weights_leaves_cells_unassigned(spark):
    grid = Grid(spark, Axis.of([0.0, 1.0]), Axis.of([0.0, 1.0]))
    mask = make_df(spark, "country_mask", [("a", 0.0, 0.0, 0.0), ("b", 0.5, 0.0, 1.0)])
    assert (
        collect_sorted(fill_mask_from_nearest(mask, grid), "iso", "n_steps")
        == [(None, None)] * 4
    )


def test_stored_areas_are_compared_with_both_earth_models(spark, sample):
    cells = audit_stored_cell_area(spark, sample).toPandas()
    lat = np.radians(cells["lat"])
    half_step = np.radians(np.diff(np.unique(cells["lat"])).min() / 2)
    sphere_areas = 6_371_000**2 * 4 * half_step * np.cos(lat) * np.sin(half_step)
    assert len(cells) == run_sql(sample, "SELECT * FROM source_cells").num_rows
    assert list(cells["sphere_ratio"] * cells["stored_m2"]) == pytest.approx(
        list(sphere_areas)
    )
    assert (
        (cells["ellipsoid_ratio"] / cells["sphere_ratio"]).between(0.9955, 1.009).all()
    )


def test_country_totals_by_both_regridding_methods(spark, awkward):
    cells = run_sql(
        awkward, "SELECT * FROM unsplit_dry_matter WHERE folder = 'data_raw'"
    ).to_pandas()
    mask = run_sql(
        awkward,
        "SELECT m.*, lat, lon FROM load_country_mask m JOIN target_cells USING (ty, tx)",
    )
    bilinear = {}
    for mask_row in mask.to_pylist():
        weight = (1 - abs(cells["lat"] - mask_row["lat"])).clip(0) * (
            1 - abs(cells["lon"] - mask_row["lon"])
        ).clip(0)
        in_range = 84.5 <= mask_row["lat"] <= 89.5
        corners = cells.assign(kg=cells["dm"] * weight * mask_row["area_m2"])[
            (weight > 0) & in_range
        ]
        for (year, _), month_cells in corners.groupby(["yr", "month_start"]):
            key = (mask_row["iso"], year)
            bilinear[key] = bilinear.get(key, 0) + np.nan_to_num(
                month_cells["kg"].sum(skipna=False)
            )
    sql = """SELECT iso, yr, sum(dm_kg * weight) AS kg FROM regrid_conservative
             JOIN target_cells USING (lat, lon) JOIN load_country_mask USING (ty, tx) GROUP BY ALL"""
    conservative = {
        (row["iso"], row["yr"]): row["kg"] for row in run_sql(awkward, sql).to_pylist()
    }

    actual = {
        (row["country"], row["yr"]): row
        for row in compare_regrid_methods(spark, awkward).collect()
    }
    assert {key: row["bilinear_kg"] for key, row in actual.items()} == pytest.approx(
        bilinear
    )
    # The reference SQL excludes the few cells whose sum is slightly negative.
    assert {
        key: row["conservative_kg"] for key, row in actual.items()
    } == pytest.approx(conservative, rel=1e-5)
