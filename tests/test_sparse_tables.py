"""Test every entry point against empty, single-year, five-yearly and all-zero tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.cli import discover_entry_points
from airledger.crosscheck import statements
from airledger.errors import InputError
from airledger.sources.release import ReleaseFiles
from tests.awkward import FIRE_FILES, BASE_TIMESTAMP, write_edge_case_tables
from tests.support import assert_same_rows, run_sql

# Variant name -> (years to keep, scale factor applied to all amounts).
VARIANTS = {
    "empty": ((), 1),
    "one_year": ((2000,), 1),
    "five_yearly": ((1999, 2004), 1),
    "zeros": ((2002, 2003), 0),
}

# These jobs fail by design when there is no fire data for any year.
JOBS_REQUIRING_FIRE_FILE = {
    "add_fire_years",
    "base_year_values",
    "build_configured_history",
    "export_scenario_history",
    "prepare_fire_report",
    "refresh_all_outputs",
    "resume_fire_report",
}


def write_variant(awkward, output_dir, years, scale_factor):
    """Write the synthetic edge-case tables, filtered to `years` and with amounts multiplied by `scale_factor`."""

    def select_rows(table, year_expr, replace_clause=""):
        sql = f"SELECT * {replace_clause} FROM {table} WHERE list_contains({list(years)}::INT[], {year_expr})"
        return [row.values() for row in run_sql(awkward, sql).to_pylist()]

    file_year_expr = r"regexp_extract(file_path, '_(\d{4})', 1)::INT"
    scale_clause = f"REPLACE (amount * {scale_factor} AS amount)"
    header = ",".join(
        ["em,country,sector,units", *(f"X{year}" for year in years or [2000])]
    )
    lines = [
        (path, f"{em},aaa,Cars,kt" + f",{scale_factor}" * len(years))
        for em, path in ReleaseFiles().paths.items()
    ]
    fire_files = [
        (path, None, BASE_TIMESTAMP)
        for path in FIRE_FILES
        if any(str(year) in path for year in years)
    ]
    lookup_tables = (
        "country_mask",
        "grid_template",
        "region_links",
        "sector_map",
        "species_sheet",
    )
    write_edge_case_tables(
        output_dir,
        source_files=[
            *((path, header, BASE_TIMESTAMP) for path, _ in lines),
            *fire_files,
        ],
        inventory_lines=[
            (line_id, *line) for line_id, line in enumerate(lines) if years
        ],
        inventory_values=select_rows("inventory_values", "yr", scale_clause),
        inventory_fixes=select_rows("inventory_fixes", "yr", scale_clause),
        fire_rasters=select_rows(
            "fire_rasters",
            file_year_expr,
            f"REPLACE ([v * if(dataset LIKE '%/__/%', {scale_factor}, 1) FOR v IN vals] AS vals)",
        ),
        raster_chunks=select_rows("raster_chunks", file_year_expr),
        **dict.fromkeys(() if years else lookup_tables, ()),
    )
    return output_dir


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, tmp_path_factory):
    """Yield a future per selected case, holding the job's output and its reference SQL result, if any.

    Whole-stage codegen is disabled because the jobs are too small to benefit from it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.wholeStage", False)
    data_dirs = {
        name: write_variant(awkward, str(tmp_path_factory.mktemp(name)), *args)
        for name, args in VARIANTS.items()
    }

    def run_case(name, variant):
        expected = (
            run_sql(data_dirs[variant], statements()[name])
            if name in statements()
            else None
        )
        return jobs[name](session, data_dirs[variant]).toArrow(), expected

    jobs = discover_entry_points()
    pool = ThreadPoolExecutor(4)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["variant"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("variant", VARIANTS)
@pytest.mark.parametrize("name", discover_entry_points())
def test_job_returns_expected_rows_or_reports_missing_input(outcomes, name, variant):
    if variant == "empty" and name in JOBS_REQUIRING_FIRE_FILE:
        with pytest.raises(InputError, match="no year"):
            outcomes[name, variant].result()
        return
    actual, expected = outcomes[name, variant].result()
    if expected is not None:
        assert_same_rows(actual, expected)
    elif variant == "empty":
        assert actual.num_rows == 0
