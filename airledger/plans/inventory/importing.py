"""Incrementally import releases into a data folder and promote the latest complete one to ``inventory_values``."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import look_up
from airledger.operators.bounded import collect_bounded, distinct_values, lookup_table
from airledger.plans.inventory.intake import get_release_names, get_release_status
from airledger.session import run_concurrently
from airledger.sources import files
from airledger.sources.inputs import (
    SCHEMAS,
    add_to_listing,
    input_path,
    load,
    load_or_empty,
)
from airledger.sources.outputs import is_current, published
from airledger.sources.release import Release, ReleaseFiles
from airledger.sources.tables import read_table, replace_partitions, write_table
from airledger.sources.workspace import run_folder
from airledger.vocabulary import INVENTORY_LABELS, SPECIES

# Only files with one of these validation statuses are imported.
USABLE_STATUSES = ("ok", "year_gap")


def import_release_files(
    spark: SparkSession, release_files: ReleaseFiles, data_dir: str
) -> None:
    """Append a release's CSV files to ``inventory_lines``, skipping those already imported, and update the listing.

    Files are registered under the standard names, regardless of their own. Invalid lines are kept for the audits.
    """
    standard_paths = ReleaseFiles(
        release_files.release, species=release_files.species
    ).paths
    existing_lines = load_or_empty(spark, data_dir, "inventory_lines")
    release_path = F.when(
        F.col("file_path").isin(*standard_paths.values()), F.col("file_path")
    )
    existing_paths, next_id = existing_lines.agg(
        F.collect_set(release_path), F.coalesce(F.max("line_id") + 1, F.lit(0))
    ).first()
    if new_species := [
        em for em, path in standard_paths.items() if path not in existing_paths
    ]:
        lines = Release.from_files(
            spark, replace(release_files, species=new_species)
        ).texts()
        line_id = (F.monotonically_increasing_id() + next_id).alias("line_id")
        lines_with_ids = lines.select(
            line_id, look_up("species", standard_paths).alias("file_path"), "line_text"
        )
        lines_with_ids.write.parquet(
            input_path(data_dir, "inventory_lines"), mode="append"
        )

    headers = [
        files.read_first_line(spark, path) for path in release_files.paths.values()
    ]
    listing = lookup_table(
        spark,
        {"file_path": list(standard_paths.values()), "header_line": headers},
        hint=False,
    )
    add_to_listing(listing.withColumn("modified_at", F.localtimestamp()), data_dir)


@dataclass(frozen=True)
class ReleaseStore:
    """Stores a data folder's parsed releases in the ``values``, ``quarantine`` and ``files`` tables under ``releases/``.

    The tables are partitioned by release, so adding one release neither reads nor rewrites another.
    """

    spark: SparkSession
    data_dir: str
    species: Sequence[str] = SPECIES

    def add(self, release: str, source_dir: str | None = None) -> None:
        """Idempotently import a release's usable files from the raw lines in ``source_dir`` (default: this folder)."""
        release_files = ReleaseFiles(release, species=self.species)
        in_release = F.col("file_path").isin(*release_files.paths.values())
        tables = (
            load(self.spark, source_dir or self.data_dir, name)
            for name in ("source_files", "inventory_lines")
        )
        source_files, lines = (df.where(in_release) for df in tables)
        statuses = collect_bounded(
            get_release_status(source_files, lines, self.species),
            len(self.species),
            "files",
        )

        def write_partition(name: str, df: DataFrame) -> None:
            with_release = df.withColumn("release_name", F.lit(release))
            replace_partitions(
                with_release, self._path(name), ["release_name"], [release]
            )

        if usable_species := [
            row["em"]
            for row in statuses.to_pylist()
            if row["status"] in USABLE_STATUSES
        ]:
            parsed = Release.from_tables(
                source_files, lines, replace(release_files, species=usable_species)
            ).staged()
            # Safe to broadcast: the filtered listing has one row per species.
            file_timestamps = F.broadcast(
                source_files.select(
                    "file_path", F.col("modified_at").alias("reported_at")
                )
            )
            values = (
                parsed.long("line_id")
                .join(file_timestamps, "file_path")
                .withColumnRenamed("line_id", "series_id")
            )
            values = values.select(
                "series_id", "yr", *INVENTORY_LABELS, "amount", "reported_at"
            )
            run_concurrently(
                self.spark,
                partial(write_partition, "values", values),
                partial(write_partition, "quarantine", parsed.rejected()),
            )
        # Write the files table last so an interrupted import is never treated as complete.
        write_partition(
            "files", lookup_table(self.spark, statuses, hint=False).coalesce(1)
        )

        current_release = self.current()
        path = input_path(self.data_dir, "inventory_values")
        if current_release and (
            current_release == release
            or not is_current(self.spark, path, {"release": current_release})
        ):
            current_values = read_table(self.spark, self._path("values")).where(
                F.col("release_name") == current_release
            )
            write_table(
                current_values.drop("release_name"), path, release=current_release
            )

    def current(self) -> str | None:
        """Return the latest (by name) release whose files were all imported, or None."""
        counts = (
            self.files()
            .where(F.col("status").isin(*USABLE_STATUSES))
            .groupBy("release_name")
            .count()
        )
        return (
            counts.where(F.col("count") >= len(self.species))
            .agg(F.max("release_name"))
            .first()[0]
        )

    def files(self) -> DataFrame:
        """Return the ``status`` of each species' file in each added release, including missing files."""
        return read_table(self.spark, self._path("files"))

    def values(self) -> DataFrame:
        """Return the rows of all releases, with their ``release_name`` and an ``is_current`` flag."""
        if published(self.spark, self._path("values")) is None:
            schema = f"release_name string, is_current boolean, {SCHEMAS['inventory_values']}"
            return self.spark.createDataFrame([], schema)
        df = read_table(self.spark, self._path("values"))
        is_latest = F.col("release_name").eqNullSafe(self.current()).alias("is_current")
        return df.select("release_name", is_latest, *df.drop("release_name").columns)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/releases/{name}"


def import_inventory_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each listed release into a new data folder and read the values back.

    Returns one row per well-formed line and year, with the ``inventory_values`` columns and the line id as
    ``series_id``. The release flagged ``is_current`` is promoted to the new folder's ``inventory_values`` table.
    """
    store = ReleaseStore(spark, run_folder(spark, "release-store"))
    for release in distinct_values(
        get_release_names(load(spark, data_dir, "source_files")), "release_name"
    ):
        store.add(release, data_dir)
    return store.values()
