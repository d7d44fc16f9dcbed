import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airledger.cli import main
from airledger.errors import InputError
from airledger.operators.aggregate import sum_by
from airledger.plans.fire.mask import load_mask_and_grid
from airledger.plans.inventory.corrections import CorrectedInventory
from airledger.plans.inventory.importing import ReleaseStore
from airledger.plans.inventory.intake import (
    export_stored_release,
    quarantine_inventory_lines,
    publish_release,
)
from airledger.plans.inventory.totals import allocate_to_grid
from airledger.plans.inventory.transforms import map_sectors
from airledger.sources.inputs import load
from airledger.sources.outputs import published
from airledger.sources.release import Release, ReleaseFiles, export_release
from airledger.sources.tables import read_table
from airledger.sources.wide_csv import read_wide_csv
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted

# Synthetic release; the last lines of the first file are intentionally invalid.
FILES = {
    "CO2-r1.csv": """em,country,sector,units,X2000,X2001
CO2,isr,S1,ktCO2,1000,2000
CO2,pse,S2,ktCO2,500,
CO2,usa,S1,ktCO2,4000,8000
CO2,usa,S7,ktCO2,9,9
CO2,usa,S1,tCO2,9,9
CO2,World,S1,ktCO2,9,9
CO2,usa,S1,ktCO2,9

em,country,sector,units,X2000,X2001
""",
    "N2O-r1.csv": "\N{BYTE ORDER MARK}country,em,units,sector,X2001\r\nusa,N2O,ktN2O,S1,250\r\n",
    "mapping.csv": "Detailed,Reported\nS1,Energy\nS1,Energy\nS2,Energy\nS3,Industry\nS6,\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def run_job(input_dir, output, *extra_args, command="inventory"):
    path_args = [
        "--input",
        str(input_dir),
        "--mapping",
        f"{input_dir}/mapping.csv",
        "--output",
        output,
    ]
    name_args = [
        "--release",
        "r1",
        "--file-name",
        "{em}-{release}.csv",
        "--mapping-columns",
        "Detailed",
        "Reported",
    ]
    return main(
        [command, *path_args, *name_args, "--species", "CO2", "N2O", *extra_args]
    )


def test_job_writes_inventory_and_reports(spark, folder, output):
    assert run_job(folder, output) == 0
    assert collect_sorted(read_wide_csv(spark, f"{output}/inventory")) == [
        ("CO2", "World", "Energy", "Mt CO2/yr", 5.5, 10.0),
        ("CO2", "isr_pse", "Energy", "Mt CO2/yr", 1.5, 2.0),
        ("CO2", "usa", "Energy", "Mt CO2/yr", 4.0, 8.0),
        ("N2O", "World", "Energy", None, 0.0, 0.25),
        ("N2O", "usa", "Energy", None, 0.0, 0.25),
    ]
    reasons = [
        "bad_number",
        "bad_unit",
        "blank",
        "field_count",
        "reserved_country",
        "unmapped_sector",
    ]
    quarantine_df = read_table(spark, f"{output}/reports/quarantined_lines")
    assert collect_sorted(quarantine_df, "reason", "n_lines") == [
        (reason, 1) for reason in reasons
    ]
    mapping_df = read_table(spark, f"{output}/reports/sector_mapping")
    assert collect_sorted(mapping_df) == [
        ("S3", "Industry", "unused", 0),
        ("S7", None, "unmapped", 1),
    ]
    units_df = read_table(spark, f"{output}/reports/units").where("side = 'found_only'")
    assert collect_sorted(units_df, "unit") == [("Mt N2O/yr",), ("Mt tCO2/yr",)]

    assert run_job(folder, output, "--species", "N2O", "--all-units") == 0
    assert (
        collect_sorted(read_wide_csv(spark, f"{output}/inventory"), "gas", "unit")
        == [("N2O", "Mt N2O/yr")] * 2
    )


@pytest.mark.parametrize(
    "options, message",
    [
        (["--strict"], "unmapped"),
        (["--species", "CO2", "CO"], "lacks"),
        (["--mapping-columns", "Detailed", "Other"], "lacks the columns Other"),
        (["--species", "CO2", "--file-name", "mapping.csv"], "header"),
    ],
)
def test_invalid_input_fails_job_before_publishing(
    spark, folder, output, capsys, options, message
):
    assert run_job(folder, output, *options) == 1
    assert message in capsys.readouterr().err
    assert published(spark, f"{output}/inventory") is None


def test_imported_release_matches_source_files(spark, folder, output):
    for _ in range(2):
        assert run_job(folder, output, command="import-inventory") == 0
    tables = load(spark, output, "source_files"), load(spark, output, "inventory_lines")
    imported = Release.from_tables(*tables, ReleaseFiles("r1", species=["CO2", "N2O"]))
    source = Release.from_files(
        spark, ReleaseFiles("r1", str(folder), ["CO2", "N2O"], "{em}-{release}.csv")
    )
    for view in (Release.long, Release.rejected):
        assert collect_sorted(view(imported).drop("file_path")) == collect_sorted(
            view(source).drop("file_path")
        )
    assert (
        quarantine_inventory_lines(spark, output).select("line_id").distinct().count()
        == 6
    )


def test_latest_release_is_current_regardless_of_import_order(spark, folder, output):
    for em in ("CO2", "N2O"):
        (folder / f"{em}-r2.csv").write_text(
            f"em,country,sector,units,X2002\n{em},usa,S1,kt,7\n"
        )
    assert run_job(folder, output, "--release", "r2", command="import-inventory") == 0
    existing_files = set(Path(output).glob("releases/values/*/part-*"))
    assert run_job(folder, output, command="import-inventory") == 0

    assert existing_files < set(Path(output).glob("releases/values/*/part-*"))
    assert collect_sorted(map_sectors(spark, output)) == [
        (em, "usa", "Energy", 2002, 7, 1) for em in ("CO2", "N2O")
    ]
    values_df = ReleaseStore(spark, output, ["CO2", "N2O"]).values()
    assert collect_sorted(values_df.groupBy("release_name", "is_current").count()) == [
        ("r1", False, 13),
        ("r2", True, 2),
    ]
    assert values_df.select("series_id").distinct().count() == 9


def test_site_level_release_is_aggregated_into_custom_country_groups(
    spark, folder, output
):
    (folder / "CO2-r3.csv").write_text(
        "em,site,country,sector,units,X2000\nCO2,1,usa,S1,kt,500\nCO2,2,can,S1,kt,250\n"
    )
    (folder / "scope.json").write_text('{"country_groups": {"north": ["can", "usa"]}}')
    options = [
        "--release",
        "r3",
        "--species",
        "CO2",
        "--more-labels",
        "site",
        "--scope",
        f"{folder}/scope.json",
    ]
    assert run_job(folder, output, *options) == 0
    assert collect_sorted(
        read_wide_csv(spark, f"{output}/inventory"), "country", "2000"
    ) == [("World", 0.75), ("north", 0.75)]


def test_reads_gzip_files_with_special_characters_in_name(spark, tmp_path):
    (tmp_path / "N2O + é 100%.csv.gz").write_bytes(
        gzip.compress(FILES["N2O-r1.csv"].encode())
    )
    release = Release.from_files(
        spark, ReleaseFiles("r1", str(tmp_path), ["N2O"], "{em} + é 100%.csv.gz")
    )
    assert collect_sorted(release.long(), "country", "yr", "amount") == [
        ("usa", 2001, 250.0)
    ]


def test_rejects_incomplete_draft_release(spark, sample):
    with pytest.raises(InputError, match="lacks .*N2O"):
        Release.load(spark, sample, "2024_02_19")
    with pytest.raises(InputError, match="lacks .*N2O"):
        Release.from_files(spark, export_stored_release(spark, sample, "2024_02_19"))


def test_multipart_export_matches_stored_release(spark, awkward, output):
    source_files_df = load(spark, awkward, "source_files")
    lines_df = load(spark, awkward, "inventory_lines")
    stored_files = ReleaseFiles(species=["CO", "NH3"])
    exported_files = export_release(
        source_files_df, lines_df.repartition(3), stored_files, f"{output}/csv"
    )
    assert len(list(Path(exported_files.paths["CO"]).glob("part-*"))) == 3

    original = Release.from_tables(source_files_df, lines_df, stored_files)
    values_df = publish_release(Release.from_files(spark, exported_files), output)
    assert collect_sorted(values_df.drop("file_path")) == collect_sorted(
        original.long().drop("file_path")
    )
    assert all("/species=CO/" in path for path in values_df.inputFiles())
    quarantine_df = read_table(spark, f"{output}/quarantine")
    assert collect_sorted(quarantine_df.drop("file_path")) == collect_sorted(
        original.rejected().drop("file_path")
    )


def test_grid_allocation_reports_unallocated_emissions(spark, awkward, output):
    allocated_df = allocate_to_grid(
        load(spark, awkward, "inventory_values"),
        *load_mask_and_grid(spark, awkward),
        output,
    )
    unallocated_df = read_table(spark, output)
    assert not {"isr", "pse", "aaa"} & {
        country for (country,) in collect_sorted(unallocated_df, "country")
    }
    totals_df = sum_by(
        allocated_df.unionByName(unallocated_df, allowMissingColumns=True),
        ["em"],
        ["amount_kt"],
    )
    expected = run_sql(
        awkward,
        "SELECT em, sum(amount_kt) AS amount_kt FROM national_totals GROUP BY em",
    )
    assert_same_rows(totals_df.toArrow(), expected)


def test_late_arriving_fix_does_not_override_newer_set_or_delete(spark, output):
    def make_fixes(*changes):
        rows = [
            (*change, "CO", "a", "s", "kt", float(day), datetime(2024, 1, day))
            for *change, day in changes
        ]
        return make_df(spark, "inventory_fixes", rows)

    inventory = CorrectedInventory(spark, output)
    initial_rows = [
        (series_id, 2000, "CO", "a", "s", "kt", 0.5) for series_id in (1, 2, 3)
    ]
    inventory.create(make_df(spark, "inventory_values", initial_rows))
    inventory.merge(
        make_fixes(
            (10, 1, 2000, "delete", 9), (11, 2, 2000, "set", 9), (12, 3, 2000, "SET", 9)
        )
    )
    inventory.merge(
        make_fixes(
            (13, 1, 2000, "set", 2), (14, 2, 2000, "delete", 2), (12, 3, 2000, "SET", 9)
        )
    )
    assert collect_sorted(inventory.read(), "series_id", "amount", "fix_id") == [
        (2, 9.0, 11),
        (3, 0.5, None),
    ]
    assert collect_sorted(inventory.quarantined(), "fix_id") == [(12,)]


def test_merging_fixes_is_idempotent_and_independent_of_batching(
    spark, awkward, output
):
    inventory = CorrectedInventory(spark, output)
    fixes_df = load(spark, awkward, "inventory_fixes")
    inventory.create(load(spark, awkward, "inventory_values"))
    is_high_id = F.col("fix_id") > 400
    for batch_df in (fixes_df.where(is_high_id), fixes_df.where(~is_high_id), fixes_df):
        inventory.merge(batch_df)
    assert_same_rows(
        inventory.read().toArrow(),
        run_sql(awkward, "SELECT * FROM apply_inventory_fixes"),
    )
