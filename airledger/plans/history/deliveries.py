"""Historical emissions outputs for downstream models: regional totals, global totals and base-year values."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.functions.labels import (
    safe_folder_name,
    format_label,
    argmax_label,
    relabel,
)
from airledger.functions.numbers import array_sum
from airledger.operators.aggregate import sum_by
from airledger.operators.reshape import (
    sliced_cross_join,
    to_long,
    year_array,
    year_columns,
)
from airledger.plans.history.national import (
    FIRE,
    INVENTORY,
    SERIES_KEY,
    YEARLY_UNIT,
    Sources,
)
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.tables import write_table
from airledger.sources.wide_csv import read_wide_csv, write_csv, write_wide_csv
from airledger.sources.workspace import checkpoint, run_folder
from airledger.vocabulary import (
    FIRE_RELEASE,
    INVENTORY_RELEASE,
    REPORT_MODEL,
    REPORT_SPECIES,
    VARIABLE_ROOT,
)

UNASSIGNED = "Unassigned"


def assign_regions(countries: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``country`` to one ``region`` per ``scheme``.

    Uses the lowest code among the country's ``n_regions`` direct parents, or ``Unassigned`` if it has none.
    """
    parents = links.groupBy("scheme", F.col("area_code").alias("country")).agg(
        F.min("parent_code").alias("region"),
        F.count_distinct("parent_code").alias("n_regions"),
    )
    country_schemes = sliced_cross_join(
        countries.select("country").distinct(),
        "country",
        links.select("scheme").distinct(),
    )
    return country_schemes.join(parents, ["scheme", "country"], "left").fillna(
        {"region": UNASSIGNED, "n_regions": 0}
    )


def publish_regional_history(
    sources: Sources, links: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the regional history in wide format, with one CSV folder per scheme.

    Also writes a report of countries that do not have exactly one parent region in a scheme.
    """
    spark = links.sparkSession
    years = sources.common_years
    national = checkpoint(
        sum_by(sources.stacked(years), ["country", "em", "sector"], years)
    )
    regions = assign_regions(national, links)
    by_region = sum_by(
        national.join(regions, "country"),
        ["scheme", "region", "em", "sector"],
        years,
        n_countries=F.count("*"),
    )
    regional, _ = run_concurrently(
        spark,
        lambda: checkpoint(by_region),
        lambda: write_table(
            regions.where(F.col("n_regions") != 1),
            f"{output_dir}/reports/unclear_regions",
        ),
    )
    write_wide_csv(
        regional.withColumn("folder", safe_folder_name("scheme")),
        f"{output_dir}/regional_history",
        ["folder"],
    )
    return regional


def compute_world_totals(sources: Sources) -> DataFrame:
    """Compute each source's global total per species and year.

    The combined total and its cumulative sum are null unless both sources have a value for that year.
    """
    long_df = to_long(sources.inventory_rows()).unionByName(
        to_long(sources.fire_rows())
    )
    totals = _aggregate_by_origin(long_df.groupBy("em", "yr")).withColumn(
        "total_mt", F.col("inventory_mt") + F.col("fire_mt")
    )
    running_total = F.sum("total_mt").over(Window.partitionBy("em").orderBy("yr"))
    return totals.select(
        "em",
        format_label(YEARLY_UNIT).alias("unit"),
        "yr",
        "inventory_mt",
        "fire_mt",
        "total_mt",
        F.when(F.isnotnull("total_mt"), running_total).alias("cumulative_mt"),
    )


def compute_fire_shares(history: DataFrame) -> DataFrame:
    """Compute source totals, the fire share and the largest fire sector per country, species and year."""
    inventory = F.col("inventory_mt")
    fire = F.col("fire_mt")
    top_fire_sector = argmax_label(
        "sector", F.when(F.col("origin") == FIRE, F.col("amount"))
    ).alias("largest")
    totals = _aggregate_by_origin(
        to_long(history).groupBy("country", "em", "yr"), top_fire_sector
    )
    return totals.withColumns(
        {
            "fire_share": F.when(inventory >= 0, F.try_divide(fire, inventory + fire)),
            "main_fire_sector": F.when(fire > 0, F.col("largest")),
        }
    ).drop("largest")


def compute_base_year_values(history: DataFrame, span: int = 10) -> DataFrame:
    """Compute each series' base-year value, with its minimum and maximum over the last ``span`` years.

    Fire series use the mean over those years as the base value; other series use the latest year's value.
    """
    if not year_columns(history):
        raise InputError("the sources have no year in common")
    base_year = max(map(int, year_columns(history)))
    recent_years = [
        year for year in year_columns(history) if int(year) > base_year - span
    ]
    amounts = year_array(history, recent_years)
    mean = array_sum(amounts) / len(recent_years)
    return history.select(
        *SERIES_KEY,
        F.lit(base_year).alias("base_yr"),
        F.when(F.col("origin") == FIRE, mean)
        .otherwise(F.col(str(base_year)))
        .alias("base_mt"),
        F.array_min(amounts).alias("low_mt"),
        F.array_max(amounts).alias("high_mt"),
    )


def scenario_table(history: DataFrame, scenario: str) -> DataFrame:
    """Convert the wide history to IAMC format (five index columns), with sector rows and a total per species."""
    species = format_label(VARIABLE_ROOT + "|{em}", em=relabel("em", REPORT_SPECIES))
    variables = F.explode(
        F.array(species, format_label("{species}|{sector}", species=species))
    )
    labeled = history.withColumnRenamed("country", "region").withColumn(
        "variable", variables
    )
    totals = sum_by(labeled, ["region", "variable", "unit"], year_columns(history))
    return totals.select(
        F.lit(REPORT_MODEL).alias("model"), F.lit(scenario).alias("scenario"), "*"
    )


def backfill_early_fire_years(sources: Sources, span: int = 10) -> Sources:
    """Backfill each fire series to the inventory's first year with the mean of its first ``span`` observed years."""
    fire_years = sorted(year_columns(sources.fire_countries), key=int)
    if not fire_years:
        raise InputError("there is no year of fires to extend")
    baseline_mean = sum(map(F.col, fire_years[:span])) / len(fire_years[:span])
    backfill_exprs = [
        f"usual AS `{year}`"
        for year in year_columns(sources.inventory)
        if int(year) < int(fire_years[0])
    ]
    backfilled = (
        sources.fire_countries.withColumn("usual", baseline_mean)
        .selectExpr("*", *backfill_exprs)
        .drop("usual")
    )
    return Sources(sources.inventory, backfilled)


def _aggregate_by_origin(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    totals = (
        F.sum(F.when(F.col("origin") == origin, F.col("amount"))).alias(f"{origin}_mt")
        for origin in (INVENTORY, FIRE)
    )
    return grouped.agg(*totals, *extra_aggs)


def build_regional_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the combined history by region for each grouping scheme.

    Returns ``amount`` in Mt and ``n_countries`` per ``scheme, region, em, sector, yr``. Every country maps to exactly
    one region per scheme, defaulting to ``Unassigned``, so the regions sum to the global total.
    """
    links = load(spark, data_dir, "region_links")
    regional = publish_regional_history(
        Sources.load(spark, data_dir), links, run_folder(spark, "history")
    )
    return to_long(regional).select(
        "scheme", "region", "em", "sector", "yr", "amount", "n_countries"
    )


def build_global_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global totals per species and year from both sources and write them to CSV.

    Used as input to a global climate model. ``total_mt`` and ``cumulative_mt`` are null for years covered by only
    one source.
    """
    totals = checkpoint(
        compute_world_totals(Sources.load(spark, data_dir)).orderBy("em", "yr")
    )
    write_csv(totals, run_folder(spark, "global-history"))
    return totals


def fire_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of emissions from open fires per country, species and year.

    ``fire_share`` is null if the country is missing from a source, the inventory is a net sink or the total is zero.
    """
    return compute_fire_shares(Sources.load(spark, data_dir).history())


def base_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base-year values used to harmonize future scenarios, smoothing the highly variable fire sectors.

    Returns ``base_mt`` for ``base_yr``, the last historical year, and the range ``low_mt`` to ``high_mt`` over the
    ten years ending in ``base_yr``.
    """
    return compute_base_year_values(Sources.load(spark, data_dir).history())


def export_scenario_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both sources as a single IAMC-format file starting from the inventory's first year.

    Returns ``model, scenario, region, variable, unit, yr, amount``. Fire emissions before the first observed year are
    imputed with the mean of the first ten observed years.
    """
    history = backfill_early_fire_years(Sources.load(spark, data_dir)).history()
    path = run_folder(spark, "scenario-table")
    write_wide_csv(scenario_table(history, f"{INVENTORY_RELEASE}+{FIRE_RELEASE}"), path)
    return to_long(read_wide_csv(spark, path))
