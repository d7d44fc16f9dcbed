"""Read manually maintained lookup sheets, exported from a spreadsheet as CSV or Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.labels import build_mapping, require_columns
from airledger.sources.inputs import load

SPECIES_COLUMNS = ("species_name", "nmvoc_flag", "carbon_weight", "molecular_weight")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet using the file's own schema: as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"', multiLine=True)
    return spark.read.parquet(path)


def read_sector_mapping(
    spark: SparkSession,
    path: str,
    source_col: str = "sector",
    target_col: str = "report_sector",
) -> DataFrame:
    """The ``(sector, report_sector)`` pairs in two columns of a sheet; fails if it lacks either."""
    return build_mapping(read_sheet(spark, path), source_col, target_col)


def load_sector_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``(sector, report_sector)`` pairs of a data folder."""
    return build_mapping(load(spark, data_dir, "sector_map"))


def read_species_sheet(
    spark: SparkSession, path: str, source_cols: Sequence[str] = SPECIES_COLUMNS
) -> DataFrame:
    """Read a sheet of compounds into the ``species_sheet`` table's schema. Raises if a column is missing.

    ``source_cols`` are the names of the four columns in the source sheet.
    """
    sheet = require_columns(
        read_sheet(spark, path), source_cols, "the species sheet"
    ).toDF(*SPECIES_COLUMNS)
    return sheet.withColumns(
        {
            name: F.col(name).try_cast("double")
            for name in ("carbon_weight", "molecular_weight")
        }
    )
