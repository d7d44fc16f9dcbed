"""Data quality checks for inventory labels, units and values. Each returns its findings as a DataFrame."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.functions.labels import format_label, normalise_code
from airledger.functions.numbers import (
    is_positive,
    nan_to_null,
    median_of_sorted,
    or_zero,
    total,
    sum_if,
)
from airledger.operators.bounded import lookup_table
from airledger.operators.labels import mapping_targets, symmetric_difference
from airledger.operators.profile import summarise_labels
from airledger.operators.series import series_points
from airledger.plans.inventory.rules import REPORTING_PREFIX
from airledger.sources.inputs import load
from airledger.sources.release import Release
from airledger.sources.sheets import load_sector_mapping
from airledger.vocabulary import INVENTORY_LABELS, INVENTORY_UNITS, WORLD


def find_mapping_issues(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find sectors that are ``unmapped`` or ``unused``, have ``many_targets``, or have rows with a ``null_label``.

    Rows are pre-aggregated to counts per sector, so the full outer join is only about the size of the mapping.
    """
    sector_counts = df.groupBy("sector").agg(
        F.count("*").alias("n_rows"),
        F.count_if(reduce(or_, map(F.isnull, INVENTORY_LABELS))).alias("n_incomplete"),
    )
    mapping_pairs = mapping.withColumn(
        "n_targets", F.count("*").over(Window.partitionBy("sector"))
    )
    checks = {
        "unmapped": F.when(
            F.isnotnull("sector") & F.isnull("report_sector"), F.col("n_rows")
        ),
        "unused": F.when(F.isnull("n_rows"), or_zero("n_rows")),
        "many_targets": F.when(F.col("n_targets") > 1, or_zero("n_rows")),
        "null_label": F.when(F.col("n_incomplete") > 0, F.col("n_incomplete")),
    }
    issue_counts = (
        sector_counts.join(mapping_pairs, "sector", "full")
        .withColumns(checks)
        .drop("n_rows")
    )
    return issue_counts.unpivot(
        ["sector", "report_sector"], list(checks), "reason", "n_rows"
    ).dropna(subset="n_rows")


def find_unit_mismatches(
    df: DataFrame, expected: Mapping[str, str] = INVENTORY_UNITS
) -> DataFrame:
    """Find (species, unit) pairs that are present but unexpected, or expected but missing.

    Only a leading ``kt`` is replaced by ``Mt``, so rows in any other mass unit are reported as mismatches.
    """
    substance = F.trim(
        F.regexp_replace(format_label("{units}/yr"), rf"\A{REPORTING_PREFIX}", "")
    )
    actual_pairs = (
        df.groupBy("em", "units")
        .count()
        .dropna()
        .groupBy(
            "em", format_label("Mt {substance}", substance=substance).alias("unit")
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    expected_pairs = lookup_table(
        df.sparkSession,
        {"em": list(expected), "unit": list(expected.values())},
        hint=False,
    )
    mismatches = symmetric_difference(
        actual_pairs, expected_pairs, ["em", "unit"], ("found_only", "wanted_only")
    )
    return mismatches.select("em", "unit", "side", or_zero("n_rows").alias("n_rows"))


def compute_mass_balance(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the raw, dropped, double-counted and reported totals in kt per species and year."""
    kt_rows = df.where(
        F.isnotnull("em")
        & F.col("units").startswith(REPORTING_PREFIX)
        & F.isnotnull("amount")
    )
    has_valid_labels = F.isnotnull("sector") & (F.col("country") != WORLD).eqNullSafe(
        True
    )
    amount = F.col("amount")
    n_targets = F.col("n_targets")
    return (
        kt_rows.join(mapping_targets(mapping), "sector", "left")
        .groupBy("em", "yr")
        .agg(
            total(amount).alias("raw_kt"),
            sum_if(~has_valid_labels, amount).alias("bad_label_kt"),
            sum_if(has_valid_labels & n_targets.isNull(), amount).alias("unmapped_kt"),
            sum_if(has_valid_labels & (n_targets > 1), amount * (n_targets - 1)).alias(
                "doubled_kt"
            ),
            sum_if(has_valid_labels, amount * n_targets).alias("reported_kt"),
        )
    )


def find_duplicate_keys(values: DataFrame) -> DataFrame:
    """Find (labels, year) keys with multiple rows, counting distinct series and duplicates and summing the duplicates."""
    key_columns = [*INVENTORY_LABELS, "yr"]
    n_duplicates = F.col("n_rows") - 1
    return (
        values.dropna(subset=key_columns)
        .groupBy(*key_columns, "series_id")
        .agg(F.count("*").alias("n_rows"), F.max(nan_to_null("amount")).alias("amount"))
        .groupBy(*key_columns)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_series"),
            F.sum(n_duplicates).alias("n_copies"),
            sum_if(n_duplicates > 0, n_duplicates * F.col("amount")).alias(
                "excess_amount"
            ),
        )
        .where(F.col("n_rows") > 1)
    )


def find_spikes(
    values: DataFrame, radius: int = 3, ratio: float = 10, min_neighbours: int = 3
) -> DataFrame:
    """Find positive values more than ``ratio`` times above or below the median of neighbours within ``radius`` years."""
    series = series_points(values.where(is_positive("amount")))
    min_amount = F.array_min("points.amount")
    max_amount = F.array_max("points.amount")
    candidates = series.where(
        (max_amount > ratio * min_amount) | (min_amount < max_amount / ratio)
    )
    neighbours = F.filter(
        "points", lambda point: F.abs(point["yr"] - F.col("yr")).between(1, radius)
    )
    with_median = (
        candidates.select("*", F.inline("points"))
        .select("*", evaluate_once(neighbours=F.sort_array(neighbours["amount"])))
        .select(
            "series_id",
            "yr",
            "amount",
            median_of_sorted("neighbours").alias("typical"),
            F.array_size("neighbours").alias("n_neighbours"),
        )
    )
    amount, median = F.col("amount"), F.col("typical")
    direction = F.when(amount > ratio * median, "high").when(
        amount < median / ratio, "low"
    )
    flagged = with_median.withColumn(
        "direction", F.when(F.col("n_neighbours") >= min_neighbours, direction)
    )
    return flagged.where(F.isnotnull("direction"))


def find_country_code_issues(
    values: DataFrame, mask: DataFrame, region_links: DataFrame
) -> DataFrame:
    """Compare country codes across the inventory, mask and region list, suggesting mask codes for unmatched ones."""
    inventory_counts = (
        values.groupBy("country").agg(F.count("*").alias("n_inventory_rows")).dropna()
    )
    mask_counts = mask.groupBy(F.col("iso").alias("country")).agg(
        F.count("*").alias("n_mask_rows")
    )
    scheme_counts = (
        region_links.where(F.isnotnull("parent_code"))
        .groupBy(F.col("area_code").alias("country"))
        .agg(F.count_distinct("scheme").alias("n_schemes"))
    )
    suggestions = mask_counts.groupBy(normalise_code("country").alias("loose")).agg(
        F.min("country").alias("lookalike")
    )
    only_in_inventory = F.isnull("n_mask_rows")
    status = F.when(only_in_inventory, "inventory_only").when(
        F.isnull("n_inventory_rows"), "mask_only"
    )
    return (
        inventory_counts.join(mask_counts, "country", "full")
        .join(scheme_counts, "country", "left")
        .withColumn("loose", normalise_code("country"))
        .join(suggestions, "loose", "left")
        .select(
            "country",
            status.otherwise("both").alias("status"),
            *(
                or_zero(name).alias(name)
                for name in ("n_inventory_rows", "n_mask_rows", "n_schemes")
            ),
            F.when(only_in_inventory, F.col("lookalike")).alias("likely_code"),
        )
    )


def audit_sector_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped sectors, unused mapping entries, double-counted sectors and rows with null labels.

    Returns one row per ``sector, report_sector`` and ``reason``, with the ``n_rows`` affected. Each indicates
    dropped or double-counted emissions, or a stale entry in the mapping sheet.
    """
    return find_mapping_issues(
        load(spark, data_dir, "inventory_values"), load_sector_mapping(spark, data_dir)
    )


def audit_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (species, unit) mismatches between the stored inventory and the expected units.

    The inventory job labels its output without converting between substances, so ``found_only`` pairs should be
    reviewed. ``n_rows`` is the number of affected rows.
    """
    return find_unit_mismatches(load(spark, data_dir, "inventory_values"))


def describe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in each label column of the stored inventory.

    Returns one row per ``label_name``. Useful for spotting inconsistent spellings and missing labels.
    """
    return summarise_labels(load(spark, data_dir, "inventory_values"), INVENTORY_LABELS)


def audit_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current release's raw total with its reported World total.

    Per species and year, ``raw_kt - bad_label_kt - unmapped_kt + doubled_kt`` equals ``reported_kt``.
    """
    return compute_mass_balance(
        Release.load(spark, data_dir).long(), load_sector_mapping(spark, data_dir)
    )


def audit_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (labels, year) keys that occur more than once in the stored inventory.

    Separate sites (``n_series``) should be summed, but duplicate deliveries (``n_copies``) should not.
    ``excess_amount`` is how much the duplicates inflate a plain sum.
    """
    return find_duplicate_keys(load(spark, data_dir, "inventory_values"))


def audit_series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are outliers relative to neighbouring years, such as unit errors.

    Returns each suspect ``amount``, the median of the three years on either side (``typical``), and whether the
    value is too ``high`` or too ``low``.
    """
    return find_spikes(load(spark, data_dir, "inventory_values"))


def audit_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which country codes appear in each source, before the sources are combined.

    A code found in only one source gets only that source's emissions. ``likely_code`` suggests a mask code that
    differs only in case or whitespace.
    """
    return find_country_code_issues(
        *(
            load(spark, data_dir, name)
            for name in ("inventory_values", "country_mask", "region_links")
        )
    )
