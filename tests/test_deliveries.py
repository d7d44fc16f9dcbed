"""Tests for ingesting NPZ files stored as table rows. Files built here are synthetic; some are deliberately corrupt."""

import io
import re
import zipfile
import zlib
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from airledger.cli import main
from airledger.plans.fire.report import FIRE_INPUTS
from airledger.plans.fire.updates import (
    add_fire_years,
    ingest_raster_files,
    scan_zone_mask,
)
from airledger.sources.inputs import input_path
from airledger.sources.rasters import RasterArchive
from tests.support import make_arrow_table, assert_same_rows, run_sql, collect_sorted


def load_readable_files(data_dir, table):
    """Yield each distinct, readable NPZ file record with its arrays."""
    for file in run_sql(
        data_dir, f"SELECT DISTINCT * FROM {table} WHERE file_path LIKE '%.npz'"
    ).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(file["payload"] or b"")) as archive:
                yield file, {
                    name[:-4]: np.load(io.BytesIO(archive.read(name)))
                    for name in archive.namelist()
                }
        except (zipfile.BadZipFile, zlib.error):
            continue


def load_valid_yearly_files(data_dir):
    """Yield each valid file record with its raster width and strips, extracting one strip at a time."""
    for file, arrays in load_readable_files(data_dir, "raster_files"):
        if "lat" not in arrays or len({array.shape for array in arrays.values()}) > 1:
            continue
        (n_rows, n_cols), strips = arrays["lat"].shape, []
        for name, raster in arrays.items():
            month = re.search(r"/\d\d/", name)
            has_content = np.any(
                [arrays[other] != 0 for other in arrays if month and month[0] in other],
                axis=0,
            )
            for iy, ix in (
                (iy, ix) for iy in range(n_rows) for ix in range(0, n_cols, 16)
            ):
                if not month or has_content[iy, ix : ix + 16].any():
                    values = [
                        None if np.isnan(value) else value
                        for value in raster[iy, ix : ix + 16].tolist()
                    ]
                    strips.append((name, iy, file["ix0"] + ix, values))
        yield file, n_cols, strips


def test_yearly_files_are_decoded_exactly(spark, sample):
    files = load_valid_yearly_files(sample)
    expected = [
        (file["file_id"], file["file_path"], *strip)
        for file, _, strips in files
        for strip in strips
    ]
    assert expected and collect_sorted(ingest_raster_files(spark, sample)) == sorted(
        expected
    )


def test_masks_are_decoded_and_validated_against_template(spark, sample):
    files = list(load_readable_files(sample, "grid_files"))
    templates = [
        arrays for file, arrays in files if file["file_path"].endswith("/template.npz")
    ]
    lats, lons = (
        {value for arrays in templates for value in arrays[axis].tolist()}
        for axis in ("lat", "lon")
    )
    expected = []
    for file, arrays in files:
        axes = [
            arrays.get(axis, np.zeros(0)).tolist() for axis in ("iso", "lat", "lon")
        ]
        if "/mask_" in file["file_path"] and arrays["weight"].shape == tuple(
            map(len, axes)
        ):
            for index in map(tuple, np.argwhere(arrays["weight"])):
                (iso, lat, lon), weight = (
                    map(list.__getitem__, axes, index),
                    arrays["weight"][index].item(),
                )
                weight = None if np.isnan(weight) else weight
                expected.append(
                    (
                        file["file_id"],
                        iso,
                        lat,
                        lon,
                        weight,
                        lat in lats and lon in lons,
                    )
                )
    assert {row[-1] for row in expected} == {True, False}
    assert collect_sorted(scan_zone_mask(spark, sample)) == sorted(expected)


def test_updated_report_matches_manual_raster_replacement(spark, sample, tmp_path):
    def parse_year(path):
        return re.search(r"_(\d{4})(_beta)?\.\w+$", path)[1]

    existing_rows = run_sql(
        sample, "SELECT * FROM fire_rasters WHERE file_path LIKE 'fire/data_raw/%'"
    ).to_pylist()
    strips = [
        (parse_year(row.pop("file_path")), *row.values()) for row in existing_rows
    ]
    files = sorted(
        load_valid_yearly_files(sample),
        key=lambda entry: (entry[0]["modified_at"], entry[0]["file_id"]),
    )
    for file, n_cols, new_strips in files:
        year = parse_year(file["file_path"])
        strips = [
            strip
            for strip in strips
            if strip[0] != year or not 0 <= strip[3] - file["ix0"] < n_cols
        ]
        strips += [(year, *strip) for strip in new_strips]
    tables = {name: pq.read_table(input_path(sample, name)) for name in FIRE_INPUTS}
    tables["fire_rasters"] = make_arrow_table(
        "fire_rasters", [(f"fire/data_raw/F_{yr}.hdf5", *s) for yr, *s in strips]
    )
    for name, table in tables.items():
        pq.write_table(table, input_path(str(tmp_path), name))
    expected = run_sql(str(tmp_path), "SELECT * FROM prepare_fire_report")
    assert_same_rows(add_fire_years(spark, sample).toArrow(), expected)


def test_latest_file_replaces_tile_regardless_of_arrival_order(spark, tmp_path, capsys):
    def make_file(file_id, year, ix0, day, burned, **overrides):
        ones = np.ones((1, 16))
        arrays = {
            "lat": ones,
            "lon": ones * np.arange(ix0, ix0 + 16),
            "ancill/grid_cell_area": ones,
        }
        np.savez(
            payload := io.BytesIO(),
            **arrays
            | {"emissions/01/DM": np.eye(1, 16, dtype=">f4") * burned}
            | overrides,
        )
        return (
            file_id,
            f"tile_{ix0}/F_{year}.npz",
            ix0,
            datetime(2024, 1, day),
            payload.getvalue(),
        )

    def ingest_files(*files):
        pq.write_table(
            make_arrow_table("raster_files", files), tmp_path / "delivery.parquet"
        )
        assert (
            main(
                [
                    "add-fire",
                    "--files",
                    f"{tmp_path}/delivery.parquet",
                    "--output",
                    str(tmp_path),
                ]
            )
            == 0
        )
        return collect_sorted(
            RasterArchive.load(spark, str(tmp_path)).burning_cells(), "yr", "ix", "dm"
        )

    grid = [
        (name, 0, ix0, np.arange(16.0) + ix0)
        for name in ("lat", "lon")
        for ix0 in (0, 16)
    ]
    strips = [
        ("fire/data_raw/F_2000.hdf5", *strip)
        for strip in [*grid, ("emissions/02/DM", 0, 15, [5, 5])]
    ]
    pq.write_table(
        make_arrow_table("fire_rasters", strips),
        input_path(str(tmp_path), "fire_rasters"),
    )

    assert ingest_files(make_file(1, 2000, 16, day=9, burned=0)) == [(2000, 15, 5)]
    initial_part_files = set(tmp_path.glob("fire_deliveries.parquet/**/part-*"))
    late_file = make_file(2, 2000, 16, day=1, burned=2)
    tied_files = [make_file(i, 1999, 16, day=1, burned=i) for i in (3, 4)]
    malformed_file = make_file(5, 2000, 0, day=9, burned=7, lon=np.ones(16))
    assert ingest_files(
        make_file(1, 2000, 16, day=9, burned=0), late_file, *tied_files, malformed_file
    ) == [(1999, 16, 4), (2000, 15, 5)]
    assert initial_part_files < set(
        Path(tmp_path).glob("fire_deliveries.parquet/**/part-*")
    )
    assert capsys.readouterr().out == "set aside tile_0/F_2000.npz: wrong_shape\n"
    assert len(RasterArchive.load(spark, str(tmp_path)).grid.lon.coord) == 32
