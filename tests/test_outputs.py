from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.sources import files, tables
from airledger.sources.outputs import is_current, new_staging_folder, superseded
from airledger.sources.tables import (
    append_batch,
    read_table,
    read_upserted,
    replace_partitions,
    write_table,
)
from airledger.sources.wide_csv import read_wide_csv, read_wide_files, write_wide_csv
from airledger.sources.workspace import run_folder, stage_as_parquet
from tests.support import make_df, collect_sorted

ROW_SCHEMA = "key string, amount int"
JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)


def contents(folder):
    return {path.name: path.read_bytes() for path in Path(folder).rglob("part-*")}


def test_overwrite_is_visible_to_parquet_readers_and_retains_previous_version(
    spark, output
):
    write_table(make_df(spark, ROW_SCHEMA, [("a", 1)]), output)
    before = contents(output)
    write_table(make_df(spark, ROW_SCHEMA, [("b", 2)]), output, ["key"])
    assert (
        collect_sorted(read_table(spark, output))
        == collect_sorted(spark.read.parquet(output), "key", "amount")
        == [("b", 2)]
    )
    assert list(map(contents, superseded(spark, output))) == [before]


def test_write_does_not_overwrite_unmanaged_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="weren't published"):
            write_table(make_df(spark, ROW_SCHEMA, []), str(path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_or_uncommitted_write_is_not_visible(spark, output):
    with pytest.raises(InputError, match="nothing is published"):
        read_table(spark, output)
    replace_partitions(make_df(spark, ROW_SCHEMA, [("a", 1)]), output, ["key"])
    make_df(spark, ROW_SCHEMA, [("a", 2)]).write.partitionBy("key").parquet(
        new_staging_folder(spark, output)
    )
    failing_col = (
        F.when(F.col("id") < 3, 3).otherwise(F.raise_error("stopped")).alias("amount")
    )
    with pytest.raises(JOB_EXCEPTIONS):
        replace_partitions(
            spark.range(4).select(F.lit("a").alias("key"), failing_col), output, ["key"]
        )
    assert collect_sorted(spark.read.parquet(output), "key", "amount") == [("a", 1)]
    replace_partitions(make_df(spark, ROW_SCHEMA, [("a", 4)]), output, ["key"])
    assert collect_sorted(read_table(spark, output)) == [("a", 4)]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, output):
    untouched_key = "kept/as = is%"
    replace_partitions(
        make_df(
            spark,
            ROW_SCHEMA,
            [(untouched_key, 1), ("007", 2), ("007", 3), ("emptied", 4)],
        ),
        output,
        ["key"],
    )
    partition_dir = (
        f"{output}/{files.list_partition_folders(spark, output)[untouched_key]}"
    )
    before = contents(partition_dir)
    replace_partitions(
        make_df(spark, ROW_SCHEMA, [("007", 5), ("new", 6)]),
        output,
        ["key"],
        ["emptied"],
    )
    assert collect_sorted(read_table(spark, output)) == [
        ("007", 5),
        (untouched_key, 1),
        ("new", 6),
    ]
    assert before and contents(partition_dir) == before


def test_empty_table_preserves_schema(spark, output):
    replace_partitions(make_df(spark, ROW_SCHEMA, []), output, ["key"])
    assert read_table(spark, output).dtypes == [("key", "string"), ("amount", "int")]
    assert read_table(spark, output).count() == 0


def test_append_batch_is_idempotent(spark, output):
    for batch_id in (0, 1, 1, 0):
        append_batch(make_df(spark, ROW_SCHEMA, [("a", batch_id)]), output, batch_id)
    assert collect_sorted(read_table(spark, output)) == [("a", 0), ("a", 1)]


def test_compaction_preserves_upserts(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BATCH_FOLDERS", 3)
    expected = {}
    for batch_id, keys in enumerate(["abc", "b", "bd", "a", "e"]):
        expected |= dict.fromkeys(keys, batch_id)
        for amount in (batch_id, -1):
            tables.upsert_batch(
                make_df(spark, ROW_SCHEMA, [(key, amount) for key in keys]),
                output,
                ["key"],
                batch_id,
            )
        assert collect_sorted(read_upserted(spark, output, ["key"])) == sorted(
            expected.items()
        )
    assert len(list(Path(output).glob("batches-*"))) == 2


def test_compacts_small_batches_without_rewriting_large_batch(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCH_FOLDERS", 2)
    append_batch(spark.range(100_000), output)
    large_batch_files = contents(output)
    for _ in range(3):
        append_batch(spark.range(1), output)
    assert sorted(path.name for path in Path(output).glob("batches-*")) == [
        "batches-0-0",
        "batches-1-3",
    ]
    assert large_batch_files.items() < contents(output).items()
    # Simulate a batch left behind by a compaction that was interrupted before cleaning up its inputs.
    spark.range(1).write.parquet(f"{output}/batches-3-3")
    assert read_table(spark, output).count() == 100_003


def test_fingerprint_detects_same_size_change_in_nested_file(spark, tmp_path):
    nested_file = tmp_path / "yr=2000/part-0"
    nested_file.parent.mkdir()
    nested_file.write_text("old")
    before = files.fingerprint(spark, [str(tmp_path)])
    assert files.fingerprint(spark, [str(tmp_path)]) == before
    nested_file.write_text("new")
    assert files.fingerprint(spark, [str(tmp_path)]) != before


def test_control_file_is_never_overwritten(spark, output):
    files.create_text(spark, f"{output}/record", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{output}/record", "second")
    assert files.read_first_line(spark, f"{output}/record") == "first"


@pytest.mark.parametrize("line_breaks", [[], ["f\ng", "h\r\ni", "j\r"]])
def test_wide_csv_round_trips_labels_and_numbers(spark, output, line_breaks):
    labels = [
        None,
        "",
        " ",
        " a ",
        "#b",
        'c,"d"',
        '"',
        '""',
        "e\\",
        '\\"',
        "\tk",
        "\0",
        *line_breaks,
    ]
    labels += ["NA", "null", "Café", "Café", "label", "1990", "x" * 100_000]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7]
    rows = [(label, numbers[i % 5], None) for i, label in enumerate(labels)]
    wide_df = make_df(spark, "label string, `1990` double, `1991` double", rows)
    write_wide_csv(wide_df, output)
    assert read_wide_csv(spark, output).dtypes == wide_df.dtypes
    assert collect_sorted(read_wide_csv(spark, output)) == collect_sorted(wide_df)


def test_wide_csv_is_sorted_and_stale_when_truncated(spark, output):
    wide_df = make_df(
        spark,
        "label string, `2001` double, `999` double",
        [("b", 1, 2), ("a", None, 4)],
    )
    write_wide_csv(wide_df, output, v=1)
    (part_file,) = Path(output).glob("part-*")
    assert part_file.read_text() == "label,999,2001\na,4.0,\nb,2.0,1.0\n"
    assert is_current(spark, output, {"v": 1})
    assert not is_current(spark, output, {"v": 2})
    part_file.write_text("label,999,2001\n")
    assert not is_current(spark, output, {"v": 1})


def test_overwrite_with_empty_dataframe_writes_empty_csv(spark, output):
    wide_df = spark.range(3).selectExpr("string(id) AS label", "double(id) AS `1990`")
    for df in (wide_df, wide_df.where("label = 'none'")):
        write_wide_csv(df, output)
        assert (
            spark.read.csv(output, header=True).count()
            == read_wide_csv(spark, output).count()
            == df.count()
        )


def test_external_wide_csv_schema_is_derived_from_header(spark, tmp_path):
    path = tmp_path / "series.csv"
    path.write_bytes(b'"em",country,X1990,X1991\r\nCO,NA,1.5,NA\r\n')
    wide_df = read_wide_csv(spark, str(path), year_prefix="X", missing="NA")
    assert wide_df.columns == ["em", "country", "1990", "1991"]
    assert collect_sorted(wide_df) == [("CO", "NA", 1.5, None)]


def test_large_wide_csv_is_split_into_multiple_partitions(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    wide_df = session.range(10_000).selectExpr(
        "concat('a, \"', id) AS label", "double(id) AS `1990`"
    )
    write_wide_csv(wide_df.coalesce(1), output)
    result_df = read_wide_csv(session, output)
    assert result_df.select(F.spark_partition_id()).distinct().count() > 2 * len(
        result_df.inputFiles()
    )
    assert collect_sorted(result_df) == collect_sorted(wide_df)


def test_read_wide_files_unpivots_with_given_label_count(spark, tmp_path):
    (tmp_path / "a.csv").write_text("country,em,X1990\nx,CO,1\n")
    (tmp_path / "b.csv").write_text("em,country,X1991,X1992\nBC,y,,3\n")
    paths = [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"]
    expected = [("x", "CO", 1990, 1), ("y", "BC", 1991, None), ("y", "BC", 1992, 3)]
    assert collect_sorted(read_wide_files(spark, paths, 2, year_prefix="X")) == expected
    with pytest.raises(InputError, match="isn't a year"):
        read_wide_files(spark, paths, 1, year_prefix="X")


# These synthetic files are intentionally malformed.
@pytest.mark.parametrize(
    "second_part", ["em,1990\nCO,#REF!\n", "em,1970\nCO,1\n", "em,1990\nCO,1,2\n"]
)
def test_read_fails_on_malformed_number_line_or_header(spark, tmp_path, second_part):
    (tmp_path / "a.csv").write_text("em,1990\nCO,1\n")
    (tmp_path / "b.csv").write_text(second_part)
    with pytest.raises(JOB_EXCEPTIONS):
        read_wide_csv(spark, str(tmp_path)).collect()


def test_intermediate_results_use_session_checkpoint_dir(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", output)
    assert run_folder(session, "job").startswith(output)
    assert all(
        output in path for path in stage_as_parquet(session.range(3)).inputFiles()
    )


def test_run_folder_prefers_checkpoint_dir_and_falls_back_to_warehouse():
    conf = {"spark.sql.warehouse.dir": "hdfs://store/warehouse/"}
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    assert run_folder(session, "job").startswith("hdfs://store/warehouse/scratch/")
    conf["spark.checkpoint.dir"] = "hdfs://store/shared"
    assert run_folder(session, "job").startswith("hdfs://store/shared/")
