"""Read and write wide CSV files: label columns, then one column per year. Labels and numbers round-trip exactly."""

import csv
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from airledger.errors import InputError
from airledger.functions.numbers import nan_to_null
from airledger.operators.reshape import (
    label_columns,
    select_wide,
    to_long,
    year_columns,
)
from airledger.session import run_concurrently
from airledger.sources import files
from airledger.sources.outputs import (
    PublicationMetadata,
    new_staging_folder,
    publish,
    published,
)
from airledger.sources.tables import write_table

# RFC 4180 quoting, without the trimming that Spark's writer does by default.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"


def write_wide_csv(
    wide_df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> None:
    """Write a wide table with ``write_csv``, with rows sorted by label and year columns in ascending order."""
    labels = [
        *partition_by,
        *(name for name in label_columns(wide_df) if name not in partition_by),
    ]
    write_csv(
        select_wide(wide_df, labels).orderBy(*labels), path, partition_by, **options
    )


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    reports: Mapping[str, DataFrame] | None = None,
    **parameters: Any,
) -> None:
    """Publish a table as CSV, overwriting existing output and recording ``parameters``. Each part file has a header.

    ``reports`` maps output paths to tables to write concurrently. The CSV is published only after they all finish.
    """
    spark = rows.sparkSession
    observation = Observation()
    staging_dir = new_staging_folder(spark, path)
    labels = F.concat_ws(
        "", *(F.col(f"`{name}`") for name, dtype in rows.dtypes if dtype == "string")
    )
    observed_df = rows.observe(
        observation, F.count_if(labels.rlike("[\r\n]")).alias("n_multi_line")
    )
    run_concurrently(
        spark,
        lambda: observed_df.write.partitionBy(*partition_by).csv(
            staging_dir, lineSep=_LINE_END, **_CSV_OPTIONS
        ),
        *(
            partial(write_table, report, report_path)
            for report_path, report in (reports or {}).items()
        ),
    )
    n_bytes = files.size_in_bytes(spark, staging_dir)
    multi_line = bool(observation.get["n_multi_line"])
    publish(
        spark,
        staging_dir,
        path,
        PublicationMetadata(parameters, n_bytes=n_bytes, multi_line=multi_line),
    )


def read_wide_csv(
    spark: SparkSession,
    path: str,
    n_labels: int | None = None,
    year_prefix: str = "",
    missing: str = "NaN",
    multi_line: bool = False,
) -> DataFrame:
    """Read a published output, or any wide CSV file or folder, deriving the schema from its header.

    Year headers are ``year_prefix`` followed by a number. The labels are the first ``n_labels`` columns, by default
    all columns before the first year. Numeric fields that are empty or equal to ``missing`` become null. A malformed
    number or a part file with a mismatched header fails the job that reads it. Large files are split across tasks
    unless ``multi_line`` is set, which is required when labels contain line breaks. For published outputs, that
    setting comes from the publication metadata.
    """
    metadata = published(spark, path)
    header = files.read_first_line(spark, path) if files.exists(spark, path) else None
    if header is None:
        raise InputError(f"there is no CSV header at {path}")
    names = next(csv.reader([header]))
    year_matches = [
        re.fullmatch(rf"{re.escape(year_prefix)}([0-9]+)", name) for name in names
    ]
    if n_labels is None:
        n_labels = next(
            (position for position, year in enumerate(year_matches) if year), len(names)
        )
    if not all(year_matches[n_labels:]):
        raise InputError(
            f"the header of {path} has a field after its {n_labels} labels that isn't a year"
        )
    dtypes = [StringType()] * n_labels + [DoubleType()] * (len(names) - n_labels)
    if metadata:
        # Nulls are written as empty fields and empty labels as "". Spark needs a non-empty nullValue to tell them apart.
        options = {
            "lineSep": _LINE_END,
            "nullValue": uuid.uuid4().hex,
            "multiLine": metadata.multi_line,
        }
    else:
        options = {"nanValue": missing, "multiLine": multi_line}
    wide_df = spark.read.csv(
        path,
        StructType(
            [
                StructField(name, dtype)
                for name, dtype in zip(names, dtypes, strict=True)
            ]
        ),
        mode="FAILFAST",
        enforceSchema=False,
        recursiveFileLookup=True,
        **_CSV_OPTIONS,
        **options,
    ).toDF(*names[:n_labels], *(year[1] for year in year_matches[n_labels:]))
    return (
        wide_df
        if metadata
        else wide_df.withColumns(
            {year: nan_to_null(year) for year in year_columns(wide_df)}
        )
    )


def read_wide_files(
    spark: SparkSession, paths: Sequence[str], n_labels: int, **options: Any
) -> DataFrame:
    """Read wide CSV files with ``n_labels`` labels into one long table. Label order and years may vary by file."""
    wide_dfs = run_concurrently(
        spark,
        *(partial(read_wide_csv, spark, path, n_labels, **options) for path in paths),
    )
    return reduce(DataFrame.unionByName, map(to_long, wide_dfs))
