"""Command-line interface."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger import plans, streaming
from airledger.errors import CheckFailed, InputError
from airledger.operators.grid import EARTHS
from airledger.plans.fire.countries import COUNTRY_TABLE
from airledger.plans.fire.importing import import_fire_files, import_fire_lookups
from airledger.plans.fire.report import REPORT_TABLE, FireJob
from airledger.plans.fire.updates import ingest_delivered_files
from airledger.plans.history.refresh import RefreshJob
from airledger.plans.inventory.importing import ReleaseStore, import_release_files
from airledger.plans.inventory.prepare import INVENTORY_TABLE, run_inventory_job
from airledger.scope import Scope
from airledger.session import build_session
from airledger.sources.inputs import SCHEMAS, input_path
from airledger.sources.outputs import superseded
from airledger.sources.rasters import INCOMING_FOLDER, RAW_FOLDER
from airledger.sources.release import FILE_NAME, Release, ReleaseFiles
from airledger.sources.sheets import (
    SPECIES_COLUMNS,
    read_sector_mapping,
    read_species_sheet,
)
from airledger.sources.tables import write_table
from airledger.vocabulary import (
    FIRE_RELEASE,
    INVENTORY_LABELS,
    INVENTORY_RELEASE,
    INVENTORY_UNITS,
    VOC_AS_MASS,
    VOC_UNITS,
    YEARLY_UNITS,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid input or a failed check, print the error to stderr and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (InputError, CheckFailed) as error:
        print(f"airledger: {error}", file=sys.stderr)
        return 1
    return 0


def discover_entry_points() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs and analyses that build a DataFrame from a data directory, keyed by name."""
    entry_points = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            entry_points.update(
                inspect.getmembers(
                    importlib.import_module(module.name), _is_entry_point
                )
            )
    return dict(sorted(entry_points.items()))


def _is_entry_point(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    is_job = member.__module__.startswith((plans.__name__, streaming.__name__))
    return (
        is_job
        and list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the inventory from a directory of wide-format CSV files."""
    mapping = read_sector_mapping(spark, options.mapping, *options.mapping_columns)
    release = Release.from_files(
        spark, _release_files(options, [*INVENTORY_LABELS, *options.more_labels])
    )
    units = YEARLY_UNITS if options.all_units else INVENTORY_UNITS
    groups = _load_scope(options).country_groups
    settings = {
        "strict": options.strict,
        "country_groups": groups,
        "inventory_release": options.release,
    }
    run_inventory_job(release, mapping, options.output, units, **settings)
    print(f"{options.output}/{INVENTORY_TABLE}")


def _import_inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a release's CSV files into a data directory and set inventory_values to the latest complete release."""
    mapping = read_sector_mapping(spark, options.mapping, *options.mapping_columns)
    release_files = _release_files(options, INVENTORY_LABELS)
    import_release_files(spark, release_files, options.output)
    write_table(mapping, input_path(options.output, "sector_map"))
    ReleaseStore(spark, options.output, release_files.species).add(options.release)


def _import_fire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import new fire files into a data directory and optionally update its factors, mask or template."""
    sheet = (
        read_species_sheet(spark, options.species_sheet, options.species_columns)
        if options.species_sheet
        else None
    )
    import_fire_lookups(
        spark, options.output, options.factors, sheet, options.mask, options.template
    )
    if options.rasters:
        import_fire_files(
            spark,
            options.rasters,
            options.output,
            INCOMING_FOLDER if options.incoming else RAW_FOLDER,
        )


def _add_fire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert years and tiles into a data directory from a Parquet table of delivered raster files."""
    files_df = spark.read.schema(SCHEMAS["raster_files"]).parquet(options.files)
    for rejected_file in ingest_delivered_files(
        files_df, options.output
    ).toLocalIterator():
        print(f"set aside {rejected_file['file_path']}: {rejected_file['reason']}")


def _fire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the fire report from a data directory, resuming any interrupted run."""
    settings = {
        "release": options.fire_release,
        "voc_unit": options.voc_unit,
        "earth": EARTHS[options.earth],
    }
    FireJob(
        spark, options.input, options.output, **settings, scope=_load_scope(options)
    ).run(resume=not options.redo)
    print(
        *(f"{options.output}/{name}" for name in (COUNTRY_TABLE, REPORT_TABLE)),
        sep="\n",
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the inventory, fire report and national history if stale, and print the updated paths."""
    settings = (
        options.release,
        options.voc_unit,
        options.fire_release,
        _load_scope(options),
    )
    for name in RefreshJob(spark, options.input, options.output, *settings).steps():
        print(f"{options.output}/{name}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job or analysis on a data directory and write the result as Parquet."""
    write_table(
        discover_entry_points()[options.name](spark, options.input), options.output
    )
    print(options.output)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the directories containing an output's previous versions and abandoned writes."""
    for folder in superseded(spark, options.path):
        print(folder)


def _load_scope(options: argparse.Namespace) -> Scope:
    return Scope.from_file(options.scope) if options.scope else Scope()


def _release_files(options: argparse.Namespace, labels: Sequence[str]) -> ReleaseFiles:
    species = options.species or _load_scope(options).inventory_species
    return ReleaseFiles(
        options.release, options.input, species, options.file_name, labels
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airledger", description="Historical emissions on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, metavar="PATH")
        return subparser

    inventory = add_command("inventory", _inventory, "--input", "--mapping", "--output")
    inventory.add_argument(
        "--all-units", action="store_true", help="give N2O a unit too"
    )
    inventory.add_argument(
        "--strict", action="store_true", help="stop if a sector is unmapped"
    )
    inventory.add_argument(
        "--more-labels",
        nargs="+",
        default=(),
        help="further label columns, such as a site",
    )
    import_inventory = add_command(
        "import-inventory", _import_inventory, "--input", "--mapping", "--output"
    )
    for csv_cmd in (inventory, import_inventory):
        csv_cmd.add_argument(
            "--file-name",
            default=FILE_NAME,
            help="the files' name, with {em} and {release}",
        )
        csv_cmd.add_argument(
            "--species", nargs="+", help="in place of those of the scope"
        )
        csv_cmd.add_argument(
            "--mapping-columns",
            nargs=2,
            default=("sector", "report_sector"),
            metavar=("FROM", "TO"),
        )

    add_command("add-fire", _add_fire, "--files", "--output")
    import_fire = add_command("import-fire", _import_fire, "--output")
    for source in ("--rasters", "--factors", "--species-sheet", "--mask", "--template"):
        import_fire.add_argument(source, metavar="PATH")
    import_fire.add_argument(
        "--incoming",
        action="store_true",
        help="the files are new issues of stored years",
    )
    import_fire.add_argument(
        "--species-columns", nargs=4, default=SPECIES_COLUMNS, metavar=SPECIES_COLUMNS
    )

    fire = add_command("fire", _fire, "--input", "--output")
    fire.add_argument(
        "--redo", action="store_true", help="ignore a saved country table"
    )
    fire.add_argument(
        "--earth",
        default="sphere",
        choices=EARTHS,
        help="the shape that cell areas are measured on",
    )
    refresh = add_command("refresh", _refresh, "--input", "--output")
    for inventory_cmd in (inventory, import_inventory, refresh):
        inventory_cmd.add_argument("--release", default=INVENTORY_RELEASE)
    for scoped_cmd in (inventory, import_inventory, fire, refresh):
        scoped_cmd.add_argument(
            "--scope",
            metavar="PATH",
            help="a JSON file of species, groups and burning sectors",
        )
    for fire_cmd in (fire, refresh):
        fire_cmd.add_argument("--fire-release", default=FIRE_RELEASE)
        fire_cmd.add_argument("--voc-unit", default=VOC_AS_MASS, choices=VOC_UNITS)

    query = add_command("query", _query, "--input", "--output")
    query.add_argument(
        "name",
        choices=discover_entry_points(),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add_command("superseded", _superseded).add_argument("path")
    return parser
