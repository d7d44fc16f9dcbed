"""Read and export inventory releases: one wide CSV file per species, each with its own label order and years.

All files are read in a single scan. Each line is joined to its file's header metadata and parsed accordingly,
so large files can be split across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.functions.csv_fields import (
    parse_numeric_fields,
    has_only_numbers,
    split_fields,
    unquote,
)
from airledger.functions.evaluation import evaluate_once
from airledger.functions.labels import look_up
from airledger.functions.numbers import nan_to_null
from airledger.functions.periods import year_from_header
from airledger.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    lookup_table,
)
from airledger.sources import files
from airledger.sources.inputs import load
from airledger.sources.workspace import stage_as_parquet
from airledger.vocabulary import INVENTORY_LABELS, INVENTORY_RELEASE, SPECIES

RAW_FOLDER = "inventory/data_raw"
FILE_NAME = "{em}_INV_emissions_by_country_sector_v{release}.csv"

# The values that parse_lines assigns to the reason column.
MALFORMED_REASONS = ("no_header", "blank", "field_count", "bad_number")

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class ReleaseFiles:
    """The file locations and label columns of a release."""

    release: str = INVENTORY_RELEASE
    folder: str = RAW_FOLDER
    species: Sequence[str] = SPECIES
    file_name: str = FILE_NAME
    labels: Sequence[str] = INVENTORY_LABELS

    @property
    def paths(self) -> dict[str, str]:
        """The file paths, keyed by species."""
        return {
            em: f"{self.folder}/{self.file_name.format(em=em, release=self.release)}"
            for em in self.species
        }


def parse_headers(
    headers: DataFrame, labels: Sequence[str] = INVENTORY_LABELS
) -> DataFrame:
    """Parse each ``header_line``, adding ``label_names``, ``years`` and the validity flag ``is_sound``.

    A valid header has the labels in any order, followed by one or more distinct years.
    """
    fields = F.transform(split_fields("header_line"), unquote)
    parsed = headers.withColumns(
        {
            "label_names": F.slice(fields, 1, len(labels)),
            "years": F.transform(
                _fields_after_labels(labels, fields), year_from_header
            ),
        }
    )
    n_years = F.array_size(F.array_distinct(F.array_compact("years")))
    is_valid = (F.sort_array("label_names") == F.lit(sorted(labels))) & (
        n_years == F.array_size("years")
    )
    return parsed.withColumn("is_sound", (is_valid & (n_years > 0)).eqNullSafe(True))


def parse_lines(
    lines: DataFrame, headers: DataFrame, labels: Sequence[str] = INVENTORY_LABELS
) -> DataFrame:
    """Parse each ``line_text`` using its file's parsed header. Also supports streaming DataFrames.

    Adds the header's columns, the labels (null if empty), ``amounts`` in the order of the header's years (null or
    NaN if missing), and ``reason``, which says why the line is malformed and is null for valid lines.
    """
    reason = (
        F.when(F.isnull("label_names"), "no_header")
        .when(F.col("line_text") == "", "blank")
        .when(
            F.array_size("fields")
            != F.array_size("label_names") + F.array_size("years"),
            "field_count",
        )
        .when(~has_only_numbers("line_text", len(labels)), "bad_number")
    )
    label_exprs = {
        name: F.nullif(
            unquote(
                F.get("fields", F.array_position("label_names", name).cast("int") - 1)
            ),
            F.lit(""),
        )
        for name in labels
    }
    return (
        lines.select("*", evaluate_once(fields=split_fields("line_text")))
        .join(broadcast_if_small(headers), "file_path", "left")
        .select("*", evaluate_once(**label_exprs, reason=reason))
        .withColumn(
            "amounts",
            parse_numeric_fields(_fields_after_labels(labels, F.col("fields"))),
        )
        .drop("fields", "label_names", "is_sound")
    )


@dataclass(frozen=True)
class Release:
    """The parsed lines of a release, including malformed ones, and each file's years keyed by path.

    In addition to the columns from ``parse_lines``, each line has its file's ``file_path`` and ``species``.
    For a line identical to its header, ``header_of`` holds the path of its part file.
    """

    lines: DataFrame
    file_years: Mapping[str, list[int]]
    labels: Sequence[str] = INVENTORY_LABELS

    @classmethod
    def from_files(cls, spark: SparkSession, spec: ReleaseFiles) -> "Release":
        """Read a release from CSV. Each path is a file or a folder of part files that all start with the header."""
        paths = [path for path in spec.paths.values() if files.exists(spark, path)]
        headers, years = _validate_headers(
            spark, spec, {path: files.read_first_line(spark, path) for path in paths}
        )
        part = F.concat("_metadata.file_path", F.lit("/"))
        file_path = F.coalesce(
            *(
                F.when(part.contains(f"{files.to_uri_path(spark, path)}/"), path)
                for path in paths
            )
        )
        lines = (
            spark.read.text(paths)
            .select(file_path, "value", part)
            .toDF("file_path", "line_text", "part")
        )
        header_of = F.when(F.col("line_text") == F.col("header_line"), F.col("part"))
        parsed = parse_lines(lines, headers, spec.labels).withColumn(
            "header_of", header_of
        )
        return cls(parsed.drop("part", "header_line"), years, spec.labels)

    @classmethod
    def from_tables(
        cls, source_files: DataFrame, lines: DataFrame, spec: ReleaseFiles
    ) -> "Release":
        """Read a release from a table of files and their headers, and a table of their lines."""
        headers, years = _validate_headers(
            lines.sparkSession, spec, _load_stored_headers(source_files, spec)
        )
        release_lines = lines.where(F.col("file_path").isin(*spec.paths.values()))
        parsed = parse_lines(
            release_lines.withColumn("header_of", F.lit(None).cast("string")),
            headers,
            spec.labels,
        )
        return cls(parsed.drop("header_line"), years, spec.labels)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        release: str = INVENTORY_RELEASE,
        species: Sequence[str] = SPECIES,
    ) -> "Release":
        """Load a release from the tables in ``data_dir``."""
        source_files = load(spark, data_dir, "source_files")
        lines = load(spark, data_dir, "inventory_lines")
        return cls.from_tables(
            source_files, lines, ReleaseFiles(release, species=species)
        )

    @property
    def years(self) -> list[int]:
        """The distinct years across all headers, in ascending order."""
        return sorted(set().union(*self.file_years.values()))

    def with_lines(self, lines: DataFrame) -> "Release":
        """Return a copy of the release with its lines replaced."""
        return replace(self, lines=lines)

    def staged(self) -> "Release":
        """Materialize the release so it is parsed only once. Only rejected lines retain their ``line_text``."""
        rejected_text = F.when(F.isnotnull("reason"), F.col("line_text"))
        return self.with_lines(
            stage_as_parquet(
                self.lines.drop("years").withColumn("line_text", rejected_text)
            )
        )

    def long(self, *extra_cols: str) -> DataFrame:
        """Return long format: one row per valid line and year in its file, including any ``extra_cols``."""
        year_lists = pa.array(self.file_years.values(), pa.list_(pa.int32()))
        years = lookup_table(
            self.lines.sparkSession,
            {"file_path": list(self.file_years), "years": year_lists},
        )
        # Every line has amounts; the outer variant only stops Spark from parsing them again to check for empty arrays.
        values = F.posexplode_outer("amounts").alias("position", "amount")
        valid = (
            self.lines.where(F.isnull("reason"))
            .drop("years")
            .join(years, "file_path")
            .select("*", values)
        )
        year = F.get("years", "position").alias("yr")
        return valid.select(
            "species",
            "file_path",
            *self.labels,
            year,
            nan_to_null("amount").alias("amount"),
            *extra_cols,
        )

    def wide(self, labels: Sequence[str] = INVENTORY_LABELS) -> DataFrame:
        """Return wide format: one row per valid line, with a column for every year in the release."""
        years = self.years
        positions = [
            [yrs.index(year) if year in yrs else -1 for year in years]
            for yrs in self.file_years.values()
        ]
        layouts = {
            "file_path": list(self.file_years),
            "positions": pa.array(positions, pa.list_(pa.int32())),
        }
        valid = self.lines.where(F.isnull("reason")).join(
            lookup_table(self.lines.sparkSession, layouts), "file_path"
        )
        return valid.selectExpr(
            *labels,
            *(
                f"get(amounts, positions[{i}]) AS `{year}`"
                for i, year in enumerate(years)
            ),
        )

    def rejected(self) -> DataFrame:
        """Count the rejected lines by file, reason and text."""
        return _count_lines(
            self.lines.where(F.isnotnull("reason")), "file_path", "reason", "line_text"
        )

    def texts(self) -> DataFrame:
        """Return the ``species`` and ``line_text`` of every line except each part file's leading header."""
        duplicate_headers = _count_lines(
            self.lines.where(F.isnotnull("header_of")), "species", "line_text"
        )
        repeated_text = F.explode(
            F.array_repeat("line_text", F.col("n_lines").cast("int"))
        ).alias("line_text")
        data_lines = self.lines.where(F.isnull("header_of")).select(
            "species", "line_text"
        )
        return data_lines.unionByName(
            duplicate_headers.select("species", repeated_text)
        )


def export_release(
    source_files: DataFrame, lines: DataFrame, spec: ReleaseFiles, output_dir: str
) -> ReleaseFiles:
    """Export a release from tables to CSV in a new folder and return the new file locations.

    The lines are scanned once. Each file becomes a folder of part files that all start with its header, so no task
    has to write a whole file. To do this, each task emits the headers of all species along with its first line.
    """
    spark = lines.sparkSession
    headers = {
        path: header or ""
        for path, header in _load_stored_headers(source_files, spec).items()
    }
    if headers:
        line = F.array(F.struct("file_path", F.lit(1).alias("order"), "line_text"))
        header_rows = F.array(
            *(
                F.struct(F.lit(path), F.lit(0), F.lit(header))
                for path, header in headers.items()
            )
        )
        header_rows = header_rows.cast(
            "array<struct<file_path: string, order: int, line_text: string>>"
        )
        is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        release_lines = lines.where(F.col("file_path").isin(*headers)).withColumn(
            "starts_task", is_first_row
        )
        rows = release_lines.select(
            F.inline(
                F.when(F.col("starts_task"), F.concat(header_rows, line)).otherwise(
                    line
                )
            )
        )
        species = look_up("file_path", {path: em for em, path in spec.paths.items()})
        sorted_rows = (
            rows.withColumn("em", species)
            .sortWithinPartitions("em", "order")
            .select("em", "line_text")
        )
        sorted_rows.write.option("maxRecordsPerFile", 0).partitionBy("em").text(
            output_dir
        )

    exported = replace(spec, folder=output_dir)
    for em, path in spec.paths.items():
        if files.exists(spark, f"{output_dir}/em={em}"):
            files.move(spark, f"{output_dir}/em={em}", exported.paths[em])
        elif path in headers:
            files.create_text(spark, exported.paths[em], f"{headers[path]}\n")
    return exported


def _count_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Count lines by ``columns``, excluding one header per part file.

    A split scan has no line numbers to distinguish the real header from a duplicate, so one occurrence is subtracted.
    """
    n_lines = (F.col("count") - F.isnotnull("header_of").cast("int")).alias("n_lines")
    return (
        lines.groupBy(*columns, "header_of")
        .count()
        .select(*columns, n_lines)
        .where(F.col("n_lines") > 0)
    )


def _fields_after_labels(labels: Sequence[str], fields: Column) -> Column:
    return F.slice(fields, len(labels) + 1, F.array_size(fields))


def _load_stored_headers(
    source_files: DataFrame, spec: ReleaseFiles
) -> dict[str, str | None]:
    listing = source_files.where(F.col("file_path").isin(*spec.paths.values())).select(
        "file_path", "header_line"
    )
    headers = collect_bounded(
        listing, len(spec.species), f"files of release {spec.release}"
    )
    return dict(zip(*(column.to_pylist() for column in headers.columns), strict=True))


def _validate_headers(
    spark: SparkSession, spec: ReleaseFiles, header_lines: dict[str, str | None]
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return a lookup table of parsed headers and each file's years. Raises on a missing file or invalid header."""
    missing_paths = [path for path in spec.paths.values() if path not in header_lines]
    if missing_paths:
        raise InputError(f"release {spec.release} lacks {', '.join(missing_paths)}")
    paths = list(spec.paths.values())
    lines = pa.array([header_lines[path] for path in paths], pa.string())
    listing = lookup_table(
        spark,
        {"species": list(spec.paths), "file_path": paths, "header_line": lines},
        hint=False,
    )
    headers = collect_bounded(
        parse_headers(listing, spec.labels), len(paths), "headers"
    )
    invalid_paths = [
        header["file_path"] for header in headers.to_pylist() if not header["is_sound"]
    ]
    if invalid_paths:
        raise InputError(
            f"the header isn't the labels followed by distinct years in {', '.join(invalid_paths)}"
        )
    return lookup_table(spark, headers), {
        header["file_path"]: header["years"] for header in headers.to_pylist()
    }
