import shutil
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.cli import main
from airledger.errors import InputError
from airledger.operators.grid import WGS84
from airledger.plans.fire.countries import load_fires_and_factors
from airledger.plans.fire.factors import EmissionFactors, run_factor_job
from airledger.plans.fire.gridding import merge_raster_variables, write_monthly_grid
from airledger.plans.fire.intake import (
    compare_beta_final,
    ingest_chunks,
    ingest_raster_chunks,
    load_yearly_mass,
    read_ingested_rows,
    read_quarantined_chunks,
    require_one_file_per_year,
)
from airledger.plans.fire.maps import write_flux_maps
from airledger.plans.fire.mask import load_mask_and_grid, publish_aligned_mask
from airledger.plans.fire.report import FIRE_INPUTS, FireJob, resume_fire_report
from airledger.sources.inputs import input_path, load
from airledger.sources.raster_files import list_files, read_fire_files, read_mask_file
from airledger.sources.rasters import INCOMING_FOLDER, RasterArchive
from airledger.sources.tables import read_table
from airledger.sources.wide_csv import read_wide_csv
from airledger.vocabulary import FIRE_TYPES
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted

# Synthetic emission factors and compounds.
FACTOR_LINES = [
    *["#"] * 15,
    "# SPECIE SAVA BORF TEMF DEFO PEAT AGRI",
    "DM 1000 1000 1000 1000 1000 1000",
    "CO2 1600 1 1 1200 1 1",
    "C2H6 0.6 1 1 1 1 1",
    "CH3OH 1.6 1 1 1 1 1",
    *(
        f"{em} 1 1 1 1 1 1"
        for em in ("BC", "CH4", "CO", "N2O", "NH3", "NOx", "OC", "SO2")
    ),
]
COMPOUNDS = [
    ("C2H6 (ethane)", "y", 24, 30),
    ("CH3OH", "y", 12, 32),
    ("CH4", "n", 12, 16),
    ("Two words", "y", 12, 24),
]

# Area of the half-degree cell whose south-west corner is at latitude 0, longitude 0.
CELL_M2 = 3_091_038_694.85


def save_arrays(path, arrays):
    path.parent.mkdir(exist_ok=True)
    with path.open("wb") as file:
        np.savez_compressed(file, **arrays)


def make_yearly_file(january):
    """Build two months of dry matter on a 2x2 grid, split 75% savanna and 25% deforestation.

    The months are identical except that ``january`` sets the first cell's January value.
    """
    lon, lat = np.meshgrid([0.125, 0.375], [0.375, 0.125])
    arrays = {
        "lat": lat,
        "lon": lon,
        "ancill/grid_cell_area": np.full((2, 2), CELL_M2 / 4),
    }
    for month, first_cell in (("01", january), ("02", 1)):
        arrays[f"emissions/{month}/DM"] = np.float32([[first_cell, 2], [3, 4]])
        for name, share in (
            dict.fromkeys(FIRE_TYPES, 0) | {"SAVA": 0.75, "DEFO": 0.25}
        ).items():
            arrays[f"emissions/{month}/partitioning/DM_{name}"] = np.full((2, 2), share)
    return arrays


def test_fire_pipeline_end_to_end(spark, tmp_path, output):
    save_arrays(tmp_path / "raw files/F1.0_2000.hdf5", make_yearly_file(january=1))
    save_arrays(
        tmp_path / "raw files/F1.0_2001_beta.hdf5", make_yearly_file(january=np.nan)
    )
    axes = {"lat": [0.25, 0.75], "lon": [0.25, 0.75]}
    weights = [[[0.75, 0], [0, 0]], [[0.25, 0], [0, 1]]]
    save_arrays(
        tmp_path / "mask.npz", {"iso": ["aaa", "bbb"], "weights": weights, **axes}
    )
    (tmp_path / "factors.txt").write_text("\n".join(FACTOR_LINES))
    (tmp_path / "species.csv").write_text(
        "\n".join(",".join(map(str, row)) for row in ["abcd", *COMPOUNDS])
    )
    inputs = {
        "rasters": "raw files",
        "factors": "factors.txt",
        "species-sheet": "species.csv",
        "output": "tables",
    }
    inputs |= {"mask": "mask.npz", "template": "mask.npz"}
    path_args = [f"--{name}={tmp_path}/{file}" for name, file in inputs.items()]

    assert main(["import-fire", *path_args, "--species-columns", *"abcd"]) == 0
    assert (
        main(
            [
                "fire",
                "--input",
                f"{tmp_path}/tables",
                "--output",
                output,
                "--fire-release",
                "F1.0",
            ]
        )
        == 0
    )

    report = read_wide_csv(spark, f"{output}/fire_report")
    assert report.count() == 3 * 10 * 4
    expected = []
    for country, weight in (("World", 1), ("aaa", 0.75), ("bbb", 0.25)):
        for sector, kg_per_kg in (
            ("Forest Burning", 0.25 * 1.2),
            ("Grassland Burning", 0.75 * 1.6),
        ):
            labels = (
                "History",
                "F1.0",
                country,
                f"CMIP7 History|Emissions|CO2|{sector}",
                "Mt CO2",
            )
            monthly_mt = 2.5 * CELL_M2 * weight * kg_per_kg / 1e9
            expected.append(
                (*labels, pytest.approx(2 * monthly_mt), pytest.approx(monthly_mt))
            )
    assert collect_sorted(report.where("unit = 'Mt CO2' AND `2000` > 0")) == expected
    labels = read_table(spark, f"{output}/reports/fire_report_labels")
    assert dict(collect_sorted(labels, "label_name", "n_distinct"))["variable"] == 40

    # Years already imported are not decoded again, so deliberately corrupting this file has no effect.
    (tmp_path / "raw files/F1.0_2000.hdf5").write_text("ruined")
    save_arrays(tmp_path / "raw files/F1.0_2002.hdf5", make_yearly_file(january=1))
    save_arrays(tmp_path / "late/F1.0_2001.hdf5", make_yearly_file(january=8))
    data_dir = f"{tmp_path}/tables"
    assert (
        main(
            ["import-fire", "--output", data_dir, "--rasters", f"{tmp_path}/raw files"]
        )
        == 0
    )
    assert (
        main(["import-fire", "--output", data_dir, "--rasters", f"{tmp_path}/late"])
        == 1
    )
    assert (
        main(
            [
                "import-fire",
                "--output",
                data_dir,
                "--rasters",
                f"{tmp_path}/late",
                "--incoming",
            ]
        )
        == 0
    )
    assert RasterArchive.load(spark, data_dir).years == [2000, 2001, 2002]
    assert load(spark, data_dir, "source_files").count() == 4
    assert collect_sorted(
        compare_beta_final(spark, data_dir).where("new_kg > 0"), "n_gained", "n_same"
    ) == [(0, 4), (1, 3)]


def test_banded_raster_read_keeps_same_strips_for_all_datasets_in_month(
    spark, tmp_path
):
    burned, share = np.zeros((2, 5, 40))
    burned[0, 3], burned[4, 39], share[2, 16] = 1, 2, np.nan
    rasters = {
        "lat": np.zeros((5, 40)),
        "emissions/01/DM": burned,
        "emissions/01/partitioning/DM_PEAT": share,
    }
    unused = {
        "emissions/01/daily_fraction/day_1": burned + 1,
        "emissions/02/DM": np.zeros((5, 40)),
    }
    save_arrays(tmp_path / "F_2000.hdf5", rasters | unused)

    strips = read_fire_files(
        list_files(spark, str(tmp_path)), "in", cells_per_band=160
    ).collect()
    offsets = {
        name: sorted((s["iy"], s["ix0"]) for s in strips if s["dataset"] == name)
        for name in rasters | unused
    }
    all_offsets = [(iy, ix0) for iy in range(5) for ix0 in (0, 16, 32)]
    assert list(offsets.values()) == [
        all_offsets,
        *[[(0, 0), (2, 16), (4, 32)]] * 2,
        [],
        [],
    ]
    for file_path, dataset, iy, ix0, values in strips:
        assert file_path == "in/F_2000.hdf5"
        np.testing.assert_array_equal(
            np.array(values, float), rasters[dataset][iy, ix0 : ix0 + 16]
        )


def test_hdf5_files_and_numpy_archives_yield_same_rows(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    save_arrays(tmp_path / "numpy/F_2000.hdf5", make_yearly_file(january=1))
    with h5py.File(tmp_path / "F_2000.hdf5", "w") as file:
        file.update(make_yearly_file(january=1))
    paths = f"{tmp_path}/F_2000.hdf5", f"{tmp_path}/numpy"
    from_hdf5, from_numpy = (
        collect_sorted(read_fire_files(list_files(spark, path), "in")) for path in paths
    )
    assert from_hdf5 == from_numpy


def test_banded_mask_read_drops_only_zero_weights(spark, tmp_path):
    weights = np.random.default_rng(5).integers(0, 3, (2, 5, 3)) / 2
    codes = [b"aaa", b"bb"]
    lats = [4.0, 3.0, 2.0, 1.0, 0.0]
    lons = [7.0, 8.0, 9.0]
    save_arrays(
        tmp_path / "mask.nc", {"iso": codes, "lat": lats, "lon": lons, "share": weights}
    )
    expected = [
        (codes[c].decode(), lats[y], lons[x], weights[c, y, x])
        for c, y, x in np.argwhere(weights)
    ]
    assert collect_sorted(
        read_mask_file(spark, f"{tmp_path}/mask.nc", cells_per_band=6)
    ) == sorted(expected)


def test_compounds_are_lumped_by_mass_or_by_carbon(spark, tmp_path, output):
    (tmp_path / "factors.txt").write_bytes("\r\n".join(FACTOR_LINES).encode())
    factors = run_factor_job(
        f"{tmp_path}/factors.txt", make_df(spark, "species_sheet", COMPOUNDS), output
    )
    lumped = factors.where("em = 'NMVOC' AND fire_type = 'SAVA'")
    assert dict(collect_sorted(lumped, "voc_unit", "factor")) == pytest.approx(
        {"kg VOC": 0.0022, "kg C": 0.00108}
    )
    assert collect_sorted(
        read_table(spark, f"{output}/reports/unmatched_species"), "species"
    ) == [("Two words",)]


@pytest.mark.parametrize(
    "line_no, text, message",
    [(16, "# SPECIES SAVA", "SPECIE"), (17, "", "DM"), (18, "#", "CO2")],
)
def test_rejects_malformed_factor_file(spark, line_no, text, message):
    lines = make_df(
        spark,
        "factor_lines",
        (dict(enumerate(FACTOR_LINES, 1)) | {line_no: text}).items(),
    )
    with pytest.raises(InputError, match=message):
        EmissionFactors.from_lines(lines, make_df(spark, "species_sheet", []))


@pytest.mark.parametrize(
    "names, message",
    [
        (["F_2000.hdf5.tmp", "old/F_2000.hdf5"], "no yearly"),
        (["F_2000.hdf5", "F_2000_beta.hdf5"], "more than one"),
    ],
)
def test_raw_folder_requires_exactly_one_file_per_year(spark, names, message):
    with pytest.raises(InputError, match=message):
        require_one_file_per_year(
            make_df(
                spark, "source_files", [[f"fire/data_raw/{name}"] for name in names]
            )
        )


def test_rejects_archive_with_duplicate_year(spark):
    strips = [
        (f"fire/data_raw/{name}", "lat", 0, 0, [0.0])
        for name in ("F_2000.hdf5", "F_2000_beta.hdf5")
    ]
    with pytest.raises(InputError, match="year of their own"):
        RasterArchive(make_df(spark, "fire_rasters", strips)).cell_area()


def test_rejects_unknown_voc_unit(spark, sample, output):
    with pytest.raises(InputError, match="VOC unit"):
        FireJob(spark, sample, output, voc_unit="kg")


def test_restart_reruns_first_stage_only_if_checkpoint_is_stale_or_invalid(
    spark, awkward, output, monkeypatch
):
    def fail_on_recompute(job):
        raise RuntimeError("reading rasters")

    FireJob(spark, awkward, output).save_countries()
    monkeypatch.setattr(FireJob, "save_countries", fail_on_recompute)
    report = collect_sorted(FireJob(spark, awkward, output).run())
    assert (
        report
        and collect_sorted(FireJob(spark, f"{output}/no inputs", output).run())
        == report
    )
    for overrides in ({"voc_unit": "kg C"}, {"earth": WGS84}):
        with pytest.raises(RuntimeError, match="reading rasters"):
            FireJob(spark, awkward, output, **overrides).run()
    next(Path(output).glob("fire_countries/part-*")).write_text("country\n")
    with pytest.raises(RuntimeError, match="reading rasters"):
        FireJob(spark, awkward, output).run()


def test_job_resumes_without_source_file_listing(spark, awkward, tmp_path):
    for name in FIRE_INPUTS:
        shutil.copy(input_path(awkward, name), tmp_path)
    actual = resume_fire_report(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_sql(awkward, "SELECT * FROM resume_fire_report"))


def test_invalid_mask_rows_are_quarantined(spark, awkward, output):
    publish_aligned_mask(*load_mask_and_grid(spark, awkward), output)
    n_missing = run_sql(
        awkward, "SELECT * FROM country_mask WHERE coalesce(isnan(weight), true)"
    ).num_rows
    counts = read_table(spark, f"{output}/quarantine").groupBy("reason").count()
    assert collect_sorted(counts) == [("missing_weight", n_missing), ("off_grid", 1)]


@pytest.mark.parametrize("store", [write_monthly_grid, load_yearly_mass])
def test_incoming_files_overwrite_only_their_year_partitions(
    spark, awkward, output, store
):
    incoming = RasterArchive.load(spark, awkward, INCOMING_FOLDER)
    store(RasterArchive.load(spark, awkward), output)
    existing_parts = set(Path(output).rglob("part-*"))
    store(incoming, output)
    is_new = {
        part.parent.name.removeprefix("yr="): part not in existing_parts
        for part in Path(output).rglob("part-*")
    }
    assert is_new == {
        "1999": False,
        "2000": False,
        "2002": False,
        "2003": True,
        "2005": True,
    }
    rows_before_rerun = collect_sorted(read_table(spark, output))
    store(incoming, output)
    assert collect_sorted(read_table(spark, output)) == rows_before_rerun


def test_flux_maps_are_partitioned_by_species_and_year(spark, awkward, output):
    fires, factors = load_fires_and_factors(spark, awkward)
    write_flux_maps(fires.archive, fires.bilinear, factors, output)
    sql = "SELECT * EXCLUDE (em) FROM gridded_species_flux WHERE em = 'NOx' AND year(month_start) = 2000"
    assert_same_rows(
        spark.read.parquet(f"{output}/em=NOx/yr=2000").toArrow(), run_sql(awkward, sql)
    )


def reference_decoded_rows(data_dir):
    """Yield the expected rows of the valid chunks, decoded value by value with ``struct``."""
    for chunk in run_sql(
        data_dir, "SELECT DISTINCT * FROM raster_chunks ORDER BY chunk_id"
    ).to_pylist():
        try:
            values = struct.unpack(
                f"<{chunk['n_rows'] * chunk['n_cols']}f",
                zlib.decompress(chunk["payload"] or b""),
            )
        except (zlib.error, struct.error):
            continue
        for row in range(chunk["n_rows"]):
            strip = [
                None if np.isnan(value) else value
                for value in values[row * chunk["n_cols"] :][: chunk["n_cols"]]
            ]
            yield chunk["chunk_id"], chunk["file_path"], chunk["dataset"], chunk[
                "iy0"
            ] + row, chunk["ix0"], strip


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_chunks_are_decoded_and_merged_with_stored_variables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = list(reference_decoded_rows(data_dir))
    assert collect_sorted(ingest_raster_chunks(spark, data_dir)) == rows

    npp_lookup = {
        (int(path[-9:-5]), int(dataset.split("/")[1]), iy, ix0 + position): value
        for _, path, dataset, iy, ix0, values in rows
        for position, value in enumerate(values)
        if "data_raw" in path
    }
    stored = run_sql(data_dir, "SELECT * FROM stored_variables")
    npp = [
        npp_lookup.get(
            (c["month_start"].year, c["month_start"].month, c["iy"], c["ix"])
        )
        for c in stored.to_pylist()
    ]
    assert any(npp)
    assert_same_rows(
        merge_raster_variables(spark, data_dir).toArrow(),
        stored.append_column("npp", pa.array(npp)),
    )


def test_restarted_ingest_skips_completed_files(spark, awkward, output):
    chunks = load(spark, awkward, "raster_chunks")
    ingest_chunks(chunks.where(F.col("file_path").contains("data_raw")), output)
    existing_parts = set(Path(output).rglob("part-*"))
    for _ in range(2):
        ingest_chunks(chunks, output)
    assert existing_parts < set(Path(output).rglob("part-*"))
    assert collect_sorted(read_ingested_rows(spark, output)) == list(
        reference_decoded_rows(awkward)
    )
    reasons = [
        "no_payload",
        "cut_off",
        "cut_off",
        "corrupt",
        "wrong_length",
        "wrong_length",
    ]
    assert collect_sorted(
        read_quarantined_chunks(spark, output), "chunk_id", "reason"
    ) == list(enumerate(reasons, 2))
