import json
from dataclasses import asdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from airledger.cli import main
from airledger.errors import CheckFailed, InputError
from airledger.operators.reshape import label_columns, to_long
from airledger.plans.fire.report import FireJob
from airledger.plans.history.deliveries import publish_regional_history
from airledger.plans.history.national import (
    Sources,
    check_unique_keys,
    check_world_totals,
    publish_history,
)
from airledger.plans.history.refresh import LAND_USE_SCOPE, OUTPUTS, RefreshJob
from airledger.plans.history.uncertainty import (
    ErrorModel,
    propagate_emission_uncertainty,
    compute_uncertainty_ranges,
)
from airledger.scope import Scope
from airledger.sources.outputs import new_staging_folder, superseded
from airledger.sources.tables import read_table
from airledger.sources.wide_csv import read_wide_csv
from tests.awkward import write_edge_case_tables
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted

SERIES_SCHEMA = "origin string, country string, em string, sector string"


@pytest.fixture
def sources(spark):
    inventory = [
        ("NOx", "isr_pse", "Energy", None, 9, 1),
        ("NOx", "usa", "Energy", None, 9, 2),
    ]
    fires = [
        ("isr", "BORF", "NOx", "kt NOx", 1000, 9),
        ("pse", "TEMF", "NOx", "kt NOx", 2000, 9),
    ]
    return Sources(
        make_df(
            spark,
            "gas string, country string, sector string, unit string, `1999` double, `2000` double",
            inventory,
        ),
        make_df(
            spark,
            "country string, fire_type string, em string, unit string, `2000` double, `2001` double",
            fires,
        ),
    )


def test_fire_emissions_are_aggregated_and_converted_to_match_inventory(
    spark, sources, output
):
    publish_history(sources, output)
    assert collect_sorted(
        read_wide_csv(spark, f"{output}/national_history").drop("em", "unit")
    ) == [
        ("fire", "World", "Forest Burning", pytest.approx(4.6)),
        ("fire", "isr_pse", "Forest Burning", pytest.approx(4.6)),
        ("inventory", "World", "Energy", 3),
        ("inventory", "isr_pse", "Energy", 1),
        ("inventory", "usa", "Energy", 2),
    ]
    assert collect_sorted(
        read_table(spark, f"{output}/reports/single_origin_countries")
    ) == [("usa", "inventory")]


def test_partitions_by_scheme_and_reports_unmapped_or_ambiguous_countries(
    spark, sources, output
):
    links = make_df(
        spark,
        "region_links",
        [("usa", "a", "West"), ("usa", "a", "North"), ("isr_pse", "b", "East")],
    )
    for _ in range(2):
        regional = publish_regional_history(sources, links, output)
    assert (
        spark.read.csv(f"{output}/regional_history", header=True).count()
        == regional.count()
    )
    scheme_df = read_wide_csv(spark, f"{output}/regional_history/folder=a").where(
        "sector = 'Energy'"
    )
    assert collect_sorted(scheme_df, "region", "2000") == [
        ("North", 2),
        ("Unassigned", 1),
    ]
    assert collect_sorted(
        read_wide_csv(spark, f"{output}/regional_history").select("scheme").distinct()
    ) == [("a",), ("b",)]
    mapping_issues = read_table(spark, f"{output}/reports/unclear_regions")
    assert collect_sorted(mapping_issues, "scheme", "country", "n_regions") == [
        ("a", "isr_pse", 0),
        ("a", "usa", 2),
        ("b", "usa", 0),
    ]


@pytest.mark.parametrize(
    "check, amounts",
    [
        (check_unique_keys, [("a", 1), ("a", 1), ("World", 2)]),
        (check_world_totals, [("a", 1), ("b", 1), ("World", 2.001)]),
        (check_world_totals, [("a", 1)]),
    ],
)
def test_invalid_history_fails_quality_checks(spark, check, amounts):
    with pytest.raises(CheckFailed):
        check(
            make_df(
                spark,
                f"{SERIES_SCHEMA}, `2000` double",
                [("fire", code, "CO", "s", amount) for code, amount in amounts],
            )
        )


def test_refresh_runs_only_pending_or_stale_steps(spark, awkward, output, capsys):
    interrupted_run = RefreshJob(spark, awkward, output).steps()
    assert [next(interrupted_run), next(interrupted_run)] == list(OUTPUTS[:2])
    # Simulate a staging directory left behind by an interrupted write.
    staging_dir = Path(new_staging_folder(spark, f"{output}/fire_report"))
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.csv").write_text("model,scen")
    assert list(RefreshJob(spark, awkward, output).run_log()) == list(OUTPUTS[:2])

    assert RefreshJob(spark, awkward, output).run() == list(OUTPUTS[2:])
    assert RefreshJob(spark, awkward, output).run() == []
    assert (
        main(
            [
                "refresh",
                "--input",
                awkward,
                "--output",
                output,
                "--fire-release",
                "renamed",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.split() == [f"{output}/fire_report"]
    assert main(["superseded", f"{output}/fire_report"]) == 0
    assert [line.split("-")[-2] for line in capsys.readouterr().out.split()] == [
        "draft",
        "replaced",
    ]


def test_refresh_validates_and_fingerprints_fire_inputs_once(spark, awkward, output):
    def spy_on(method_name):
        return patch.object(
            FireJob,
            method_name,
            autospec=True,
            side_effect=getattr(FireJob, method_name),
        )

    with spy_on("check_files") as check_spy, spy_on(
        "country_parameters"
    ) as fingerprint_spy:
        steps = RefreshJob(spark, awkward, output).steps()
        assert [next(steps), next(steps)] == list(OUTPUTS[:2])
    assert (check_spy.call_count, fingerprint_spy.call_count) == (1, 1)


def test_scope_change_leaves_no_stale_files_for_plain_csv_readers(
    spark, awkward, tmp_path, output
):
    RefreshJob(spark, awkward, output).run()
    (tmp_path / "scope.json").write_text(json.dumps(asdict(LAND_USE_SCOPE)))
    assert (
        main(
            [
                "refresh",
                "--input",
                awkward,
                "--output",
                output,
                "--scope",
                f"{tmp_path}/scope.json",
            ]
        )
        == 0
    )
    for name in OUTPUTS:
        raw_df = spark.read.csv(f"{output}/{name}", header=True)
        wide_df = read_wide_csv(spark, f"{output}/{name}")
        assert (raw_df.columns, raw_df.count()) == (
            wide_df.columns,
            wide_df.select(label_columns(wide_df)).distinct().count(),
        )
        assert len(superseded(spark, f"{output}/{name}")) == 1
    assert_same_rows(
        to_long(wide_df).toArrow(),
        run_sql(awkward, "SELECT * FROM build_configured_history"),
    )
    with pytest.raises(InputError, match="factors lack SF6"):
        RefreshJob(spark, awkward, output, scope=Scope(fire_species=["SF6"])).run()


@pytest.mark.parametrize(
    "choice",
    [{"fire_species": []}, {"country_groups": {"a": ["x"], "b": ["x"]}}, {"gases": []}],
)
def test_rejects_invalid_scope(tmp_path, choice):
    (tmp_path / "scope.json").write_text(json.dumps(choice))
    with pytest.raises(InputError):
        Scope.from_file(f"{tmp_path}/scope.json")


def test_history_uses_voc_mass_regardless_of_report_voc_unit(spark, awkward, output):
    RefreshJob(spark, awkward, output, voc_unit="kg C").run()
    for name, query_name in (
        ("fire_report", "resume_fire_report"),
        ("national_history", "build_national_history"),
    ):
        actual = to_long(read_wide_csv(spark, f"{output}/{name}"))
        assert_same_rows(
            actual.toArrow(), run_sql(awkward, f"SELECT * FROM {query_name}")
        )


def test_refresh_writes_nothing_unless_all_inputs_are_valid(spark, tmp_path, output):
    with pytest.raises(InputError, match="lacks the tables"):
        RefreshJob(spark, str(tmp_path), output).run()
    write_edge_case_tables(str(tmp_path), factor_lines=[(16, "# SPECIE SAVA")])
    with pytest.raises(InputError, match="factors lack"):
        RefreshJob(spark, str(tmp_path), output).run()
    assert not Path(output).exists()


def test_uncertainty_ranges_match_monte_carlo_simulation(spark):
    amounts = {
        ("inventory", "a", "s"): 5,
        ("inventory", "b", "s"): 3,
        ("fire", "a", "f"): 4,
        ("fire", "b", "f"): 2,
    }
    amounts |= {("inventory", "c", "sink"): -1, ("inventory", "d", "s"): 0}
    rows = [
        (origin, country, "CO", sector, 2000, amount)
        for (origin, country, sector), amount in amounts.items()
    ]
    series = make_df(spark, f"{SERIES_SCHEMA}, yr int, amount double", rows)
    error_model = ErrorModel(inventory_value=0.1, dry_matter=0.3, factors={"CO": 0.2})
    actual = {
        row["country"]: row
        for row in compute_uncertainty_ranges(series, error_model).collect()
    }

    rng = np.random.default_rng(6)

    def sample_noise(relative_error):
        variance = np.log1p(relative_error**2)
        return rng.lognormal(-variance / 2, variance**0.5, 400_000)

    sector_noise = {sector: sample_noise(0.2) for sector in ("s", "f", "sink")}
    totals = dict.fromkeys(actual, 0)
    for (origin, country, sector), amount in amounts.items():
        samples = (
            amount
            * sector_noise[sector]
            * sample_noise(0.3 if origin == "fire" else 0.1)
        )
        totals[country], totals["World"] = (
            totals[country] + samples,
            totals["World"] + samples,
        )
    for country, samples in totals.items():
        assert actual[country]["error_mt"] == pytest.approx(samples.std(), rel=0.01)
        covered = (actual[country]["low_mt"] <= samples) & (
            samples <= actual[country]["high_mt"]
        )
        assert covered.mean() == pytest.approx(0.95 if samples.any() else 1, abs=0.01)


def test_uncertainty_ranges_contain_history_totals(spark, awkward):
    ranges = propagate_emission_uncertainty(spark, awkward).toArrow()
    sql = "SELECT country, em, yr, sum(amount) AS total_mt FROM build_national_history GROUP BY ALL"
    totals = run_sql(awkward, sql)
    assert_same_rows(ranges.select(totals.column_names), totals)
    assert all(
        row["low_mt"] <= row["total_mt"] <= row["high_mt"] for row in ranges.to_pylist()
    )


def test_query_command_runs_named_entry_point(spark, awkward, output):
    assert (
        main(["query", "describe_labels", "--input", awkward, "--output", output]) == 0
    )
    assert read_table(spark, output).count() == 4
