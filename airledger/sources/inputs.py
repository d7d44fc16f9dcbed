"""Input table schemas and loaders. Each table is stored as ``<name>.parquet``, a file or a folder of part files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from airledger.errors import InputError
from airledger.sources import files

SCHEMAS = {
    "source_files": "file_path string, header_line string, modified_at timestamp_ntz",
    "inventory_lines": "line_id bigint, file_path string, line_text string",
    "inventory_values": (
        "series_id bigint, yr int, em string, country string, sector string, units string, amount double, "
        "reported_at timestamp_ntz"
    ),
    "inventory_fixes": (
        "fix_id bigint, series_id bigint, yr int, op string, em string, country string, sector string, "
        "units string, amount double, issued_at timestamp_ntz, received_at timestamp_ntz, remark string"
    ),
    "sector_map": "sector string, report_sector string, old_sector string, remark string",
    "region_links": "area_code string, scheme string, parent_code string",
    "fire_rasters": "file_path string, dataset string, iy int, ix0 int, vals array<double>",
    "raster_chunks": (
        "chunk_id bigint, file_path string, dataset string, iy0 int, ix0 int, n_rows int, n_cols int, payload binary"
    ),
    "raster_files": "file_id bigint, file_path string, ix0 int, modified_at timestamp_ntz, payload binary",
    "grid_files": "file_id bigint, file_path string, payload binary",
    "grid_template": "lat double, lon double, month_no int, flux double",
    "country_mask": "iso string, lat double, lon double, weight double",
    "factor_lines": "line_no bigint, line_text string",
    "species_sheet": "species_name string, nmvoc_flag string, carbon_weight double, molecular_weight double",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    require_inputs(spark, data_dir, [table_name])
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def load_or_empty(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if it does not exist yet."""
    if find_missing_inputs(spark, data_dir, [table_name]):
        return spark.createDataFrame([], SCHEMAS[table_name])
    return load(spark, data_dir, table_name)


def find_missing_inputs(
    spark: SparkSession, data_dir: str, table_names: Collection[str]
) -> list[str]:
    """Return the sorted names of the given tables that are missing from ``data_dir``."""
    return sorted(
        name
        for name in table_names
        if not files.exists(spark, input_path(data_dir, name))
    )


def require_inputs(
    spark: SparkSession, data_dir: str, table_names: Collection[str]
) -> None:
    """Raise ``InputError`` if any of the tables is missing from ``data_dir``."""
    if missing_tables := find_missing_inputs(spark, data_dir, table_names):
        raise InputError(f"{data_dir} lacks the tables {', '.join(missing_tables)}")


def fingerprint_inputs(
    spark: SparkSession,
    data_dir: str,
    required_tables: Collection[str],
    optional_tables: Collection[str] = (),
) -> str:
    """Fingerprint the input tables to detect stale results. Only optional tables may be missing."""
    require_inputs(spark, data_dir, required_tables)
    existing_tables = {*required_tables, *optional_tables} - set(
        find_missing_inputs(spark, data_dir, optional_tables)
    )
    return files.fingerprint(
        spark, (input_path(data_dir, name) for name in existing_tables)
    )


def add_to_listing(source_files: DataFrame, data_dir: str) -> None:
    """Append files not yet listed to the ``source_files`` table. This is the last step of an import."""
    existing_files = load_or_empty(source_files.sparkSession, data_dir, "source_files")
    new_files = source_files.join(existing_files, "file_path", "left_anti").hint(
        "rebalance"
    )
    new_files.write.parquet(input_path(data_dir, "source_files"), mode="append")
