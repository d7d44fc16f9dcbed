"""Aggregate the stored inventory by variable hierarchy, by region hierarchy, across gases and by grid cell."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.labels import format_label, relabel
from airledger.functions.numbers import or_zero
from airledger.functions.units import mass_factor
from airledger.operators.aggregate import sum_by, sum_with_world
from airledger.operators.grid import Grid
from airledger.operators.hierarchy import find_ancestors
from airledger.operators.labels import map_labels
from airledger.operators.partitions import repartition_by_keys
from airledger.operators.skew import fan_out_join
from airledger.operators.zones import align_mask, with_country_share
from airledger.plans.inventory.rules import (
    SERIES_KEY,
    filter_reportable,
    sum_reportable_kt,
)
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.tables import write_table
from airledger.sources.workspace import run_folder, stage_as_parquet
from airledger.vocabulary import REPORT_SPECIES, VARIABLE_ROOT

# 100-year global warming potentials (GWP100).
GWP_WEIGHTS = {"CO2": 1.0, "CH4": 27.9, "N2O": 273.0}


def roll_up_variables(values: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up emissions in Mt to species, reporting sector and detailed sector variables, per country and World.

    The values are shuffled once, by country, year and top-level variable. All per-country aggregations reuse that
    partitioning.
    """
    levels = ("|{em}", "|{em}|{report_sector}", "|{em}|{report_sector}|{sector}")
    species = relabel("em", REPORT_SPECIES)
    variables = F.array(*(format_label(level, em=species) for level in levels))
    reportable = filter_reportable(values).withColumn(
        "branch", F.substring_index(species, "|", 1)
    )
    totals = sum_reportable_kt(
        repartition_by_keys(reportable, "country", "branch", "yr"),
        [*SERIES_KEY, "branch", "yr"],
    )
    series = map_labels(totals, mapping).withColumn("variable", F.explode(variables))
    sums = sum_with_world(
        series, ["country", "branch", "variable", "yr"], ["amount_kt"], partitioned=True
    )
    amount = (F.col("amount_kt") * mass_factor("kt", "Mt")).alias("amount_mt")
    return sums.select(
        "country",
        format_label(VARIABLE_ROOT + "{variable}").alias("variable"),
        "yr",
        amount,
    )


def compute_co2_equivalents(
    values: DataFrame, weights: Mapping[str, float] = GWP_WEIGHTS
) -> DataFrame:
    """Compute Mt CO2-equivalent by gas and in total per country and year, flagging whether all gases were reported."""
    columns = {gas: f"{gas.lower()}_mt" for gas in weights}
    weighted_sums = (
        (
            F.sum(F.when(F.col("em") == gas, F.col("amount")))
            * mass_factor("kt", "Mt")
            * weight
        ).alias(columns[gas])
        for gas, weight in weights.items()
    )
    totals = (
        filter_reportable(values)
        .where(F.col("em").isin(list(weights)))
        .groupBy("country", "yr")
        .agg(*weighted_sums)
    )
    return totals.withColumns(
        {
            "total_mt": sum(map(or_zero, columns.values())),
            "is_complete": sum(map(F.col, columns.values())).isNotNull(),
        }
    )


def roll_up_regions(values: DataFrame, links: DataFrame) -> DataFrame:
    """Roll up country totals in kt to all ancestor regions within each scheme.

    A country is counted once per region, even if multiple paths lead to that region.
    """
    totals = stage_as_parquet(sum_reportable_kt(values, ["country", "em", "yr"]))
    edges = links.withColumnsRenamed({"area_code": "child", "parent_code": "parent"})
    ancestors = find_ancestors(
        edges, totals.select(F.col("country").alias("child")).distinct(), ["scheme"]
    )
    joined = totals.join(ancestors.toDF("scheme", "country", "region"), "country")
    return sum_by(
        joined,
        ["scheme", "region", "em", "yr"],
        ["amount_kt"],
        n_countries=F.count("*"),
    )


def allocate_to_grid(
    values: DataFrame, mask: DataFrame, grid: Grid, report_path: str
) -> DataFrame:
    """Allocate country totals to grid cells by area, writing totals of countries without cells to ``report_path``.

    The output is much larger than either input, but only cells shared between countries need aggregating. All other
    cells go straight from the join to the output without a shuffle.
    """
    shares = with_country_share(align_mask(mask, grid)).withColumnRenamed(
        "iso", "country"
    )
    totals, zones = run_concurrently(
        grid.spark,
        lambda: stage_as_parquet(sum_reportable_kt(values, ["em", "country", "yr"])),
        lambda: stage_as_parquet(
            shares.withColumn(
                "is_shared", F.count("*").over(Window.partitionBy(grid.y, grid.x)) > 1
            )
        ),
    )
    write_table(
        totals.join(zones.select("country").distinct(), "country", "left_anti"),
        report_path,
    )

    keys = ["em", "yr", grid.y, grid.x]
    allocated = fan_out_join(zones, totals, "country").withColumn(
        "amount_kt", F.col("amount_kt") * F.col("country_share")
    )
    interior = allocated.where(~F.col("is_shared")).select(
        *keys, "amount_kt", F.lit(1).cast("long").alias("n_countries")
    )
    borders = sum_by(
        allocated.where("is_shared"), keys, ["amount_kt"], n_countries=F.count("*")
    )
    cells = grid.with_coordinates(interior.unionByName(borders))
    return cells.select("em", "yr", "lat", "lon", "amount_kt", "n_countries")


def variable_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored inventory by hierarchical variable name, with subtotals at every level.

    Returns ``amount_mt`` per ``country, variable, yr``. Each variable is the sum of its children, and World is the
    sum of all countries. Unmapped sectors are excluded from both.
    """
    return roll_up_variables(
        load(spark, data_dir, "inventory_values"), load_sector_mapping(spark, data_dir)
    )


def co2_equivalent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total greenhouse gas emissions in CO2-equivalent per country and year.

    Returns each gas's contribution, ``total_mt`` and ``is_complete``. The flag is false when a gas is missing; such
    totals should not be compared with complete ones.
    """
    return compute_co2_equivalents(load(spark, data_dir, "inventory_values"))


def region_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up national emissions through region hierarchies of any depth.

    Returns ``amount_kt`` and ``n_countries`` per ``scheme, region, em, yr``. A country with two parents counts in
    both, so regional totals may not sum to the World total.
    """
    return roll_up_regions(
        load(spark, data_dir, "inventory_values"), load(spark, data_dir, "region_links")
    )


def spread_inventory_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate national totals onto the target grid, weighted by area.

    This is the reverse of aggregating by country, for models that need gridded input. Returns ``amount_kt`` and the
    number of contributing countries, ``n_countries``, per ``em, yr, lat, lon``.
    """
    grid = Grid.from_template(load(spark, data_dir, "grid_template"))
    values = load(spark, data_dir, "inventory_values")
    mask = load(spark, data_dir, "country_mask")
    return allocate_to_grid(values, mask, grid, run_folder(spark, "unplaced-countries"))
