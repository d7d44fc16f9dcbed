"""Check that streaming results are unaffected by micro-batch boundaries or by batch replay after a failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.plans.fire.countries import load_fires_and_factors
from airledger.plans.inventory.corrections import MERGE_KEY
from airledger.sources.inputs import load
from airledger.sources.rasters import RasterArchive
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.tables import read_table, read_upserted
from airledger.streaming.corrections import (
    ACTIVITY_KEY,
    start_fix_activity,
    start_latest_fixes,
)
from airledger.streaming.feed import Feed
from airledger.streaming.fire import (
    compute_cell_maxima,
    start_alerts,
    start_country_totals,
)
from airledger.streaming.inventory import (
    SECTOR_TOTALS_KEY,
    read_file_totals,
    start_line_intake,
    start_sector_totals,
    stream_inventory_totals,
)
from tests.support import make_arrow_table, assert_same_rows, run_sql, collect_sorted


def deliver_with_simulated_crash(output, batches, start_query):
    """Stream two batches, simulating a crash after the first is written but before it is committed."""
    first_df, second_df = batches
    feed = Feed(first_df.sparkSession, f"{output}/inbox", output, state_partitions=2)
    first_df.write.parquet(f"{feed.inbox}/first")
    start_query(feed).awaitTermination()
    for commit_file in Path(feed.path("progress"), "commits").iterdir():
        commit_file.unlink()
    second_df.write.parquet(f"{feed.inbox}/second")
    restarted_query = start_query(feed)
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        0,
        1,
    ]
    return feed


def assert_matches_sql(result_df, data_dir, statement_name):
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, f"SELECT * FROM {statement_name}")
    )


def make_out_of_order_fix_batches(spark, data_dir):
    fixes_df = load(spark, data_dir, "inventory_fixes")
    return fixes_df.where(F.month("issued_at") > 3), fixes_df


def test_latest_fixes(spark, awkward, output):
    feed = deliver_with_simulated_crash(
        output, make_out_of_order_fix_batches(spark, awkward), start_latest_fixes
    )
    assert_matches_sql(
        read_upserted(spark, feed.path("latest"), MERGE_KEY),
        awkward,
        "stream_latest_fixes",
    )


def test_fix_activity(spark, awkward, output):
    feed = deliver_with_simulated_crash(
        output, make_out_of_order_fix_batches(spark, awkward), start_fix_activity
    )
    assert_matches_sql(
        read_upserted(spark, feed.path("activity"), ACTIVITY_KEY),
        awkward,
        "stream_fix_activity",
    )


@pytest.mark.parametrize("salted", [True, False])
def test_sector_totals(spark, awkward, output, salted):
    values_df = load(spark, awkward, "inventory_values")
    mapping_df = load_sector_mapping(spark, awkward)
    batches = values_df.where(F.year("reported_at") == 2024), values_df
    feed = deliver_with_simulated_crash(
        output, batches, lambda feed: start_sector_totals(feed, mapping_df, salted)
    )
    assert_matches_sql(
        read_upserted(spark, feed.path("totals"), SECTOR_TOTALS_KEY),
        awkward,
        "stream_inventory_totals",
    )


@pytest.mark.parametrize("n_copies, n_shuffles", [(2, 2), (200, 3)])
def test_salts_only_when_a_record_is_heavily_duplicated(
    spark, tmp_path, n_copies, n_shuffles
):
    # Synthetic sites of 1 Mt each, duplicates of the first site, and rows with intentionally missing values.
    value_rows = [
        (site, 2001, "CO", "north", "Roads", "kt", 1000.0)
        for site in [*range(100), *[0] * n_copies]
    ]
    value_rows += [
        (100, 2001, None, "north", "Roads", "kt", 1.0),
        (101, 2001, "CO", None, "Roads", "kt", 1.0),
        (102, 2001, "CO", "north", "Roads", "kt", None),
        (103, 2001, "CO", "north", "Roads", "kt", float("nan")),
        (104, 2001, "CO", "north", "", "kt", 1.0),
        *[(None, None, "CO", "", "Roads", "kt", 2000.0)] * 2,
    ]
    mapping_rows = [("Roads", "Transport"), ("Roads", "Energy")]
    for name, rows in {
        "inventory_values": value_rows,
        "sector_map": mapping_rows,
    }.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")

    totals_df = stream_inventory_totals(spark, str(tmp_path))
    assert collect_sorted(totals_df) == [
        ("CO", "", "Energy", None, 2.0, 1),
        ("CO", "", "Transport", None, 2.0, 1),
        ("CO", "north", "Energy", 2001, 100.0, 100),
        ("CO", "north", "Transport", 2001, 100.0, 100),
    ]
    # Each stateful operator has its own shuffle and state store directory.
    run_dir = Path(totals_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert len(list(run_dir.glob("progress/state/[0-9]"))) == n_shuffles


def test_line_intake(spark, awkward, output):
    lines_df = load(spark, awkward, "inventory_lines")
    source_files_df = load(spark, awkward, "source_files")
    batches = lines_df.where("line_id > 300"), lines_df.where("line_id <= 300")
    feed = deliver_with_simulated_crash(
        output, batches, lambda feed: start_line_intake(feed, source_files_df)
    )
    assert_matches_sql(read_file_totals(feed), awkward, "stream_release_lines")
    accepted_df, rejected_df = (
        read_table(spark, feed.path(name)).select("line_id")
        for name in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.union(rejected_df).toArrow(), lines_df.select("line_id").toArrow()
    )


def test_alerts(spark, awkward, output):
    archive = RasterArchive.load(spark, awkward)
    batches = archive.all_strips.where("ix0 > 0"), archive.all_strips.where("ix0 = 0")
    feed = deliver_with_simulated_crash(
        output, batches, lambda feed: start_alerts(feed, compute_cell_maxima(archive))
    )
    assert_matches_sql(
        spark.read.parquet(feed.path("alerts")), awkward, "stream_fire_alerts"
    )


def test_country_totals(spark, awkward, output):
    strips_df = load(spark, awkward, "fire_rasters")
    static_inputs = load_fires_and_factors(spark, awkward)
    in_first_batch = F.col("file_path").rlike("200[03]")
    batches = strips_df.where(in_first_batch), strips_df.where(~in_first_batch)
    feed = deliver_with_simulated_crash(
        output, batches, lambda feed: start_country_totals(feed, *static_inputs)
    )
    assert_matches_sql(
        read_table(spark, feed.path("totals")), awkward, "stream_fire_country_totals"
    )


def test_size_limited_batches_compute_each_year_once_from_complete_file(
    spark, awkward, output
):
    feed = Feed(spark, f"{output}/inbox", output, batch_bytes=1)
    load(spark, awkward, "fire_rasters").repartition(2).write.parquet(
        f"{feed.inbox}/backlog"
    )
    query = start_country_totals(feed, *load_fires_and_factors(spark, awkward))
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert not list(Path(output).glob("_versions/totals/*replaced*"))
    assert_matches_sql(
        read_table(spark, feed.path("totals")), awkward, "stream_fire_country_totals"
    )


def test_backlog_is_processed_in_multiple_batches(spark, awkward, output):
    feed = Feed(spark, f"{output}/inbox", output, state_partitions=1, batch_bytes=1)
    load(spark, awkward, "inventory_fixes").repartition(3).write.parquet(
        f"{feed.inbox}/backlog"
    )
    query = start_latest_fixes(feed)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_matches_sql(
        read_upserted(spark, feed.path("latest"), MERGE_KEY),
        awkward,
        "stream_latest_fixes",
    )


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, awkward, output
):
    feed = Feed(
        spark,
        f"{output}/inbox",
        output,
        interval="100 milliseconds",
        state_partitions=1,
    )
    Path(feed.inbox).mkdir(parents=True)
    original_conf = spark.conf.getAll
    query = start_latest_fixes(feed)
    try:
        assert spark.conf.getAll == original_conf
        load(spark, awkward, "inventory_fixes").write.parquet(f"{output}/delivery")
        Path(output, "delivery").rename(f"{feed.inbox}/delivery")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        read_upserted(spark, feed.path("latest"), MERGE_KEY),
        awkward,
        "stream_latest_fixes",
    )
