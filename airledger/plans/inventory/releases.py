"""Compare a new release with the stored one, and merge them by splicing or balancing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.functions.numbers import array_sum
from airledger.operators.aggregate import sum_by
from airledger.operators.balancing import Balancing
from airledger.operators.reshape import (
    year_array,
    year_columns,
    year_maps,
    year_numbers,
)
from airledger.plans.inventory.rules import (
    SERIES_KEY,
    has_reportable_labels,
    filter_reportable,
)
from airledger.sources.inputs import load
from airledger.sources.release import Release


def join_release_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join long-format ``old`` and wide-format ``new`` on the series key.

    ``points`` holds a ``(yr, old_kt, new_kt)`` struct for each year with a total on either side.
    """
    new_by_year = F.map_from_arrays(year_numbers(year_columns(new)), year_array(new))
    new_series = new.select(
        *SERIES_KEY,
        F.map_filter(new_by_year, lambda _, amount: amount.isNotNull()).alias("new"),
    )
    joined = year_maps(old, SERIES_KEY).join(new_series, list(SERIES_KEY), "full")
    maps = (
        F.coalesce(name, F.create_map().cast("map<int, double>"))
        for name in ("by_year", "new")
    )
    points = F.map_zip_with(
        *maps,
        lambda yr, a, b: F.struct(yr.alias("yr"), a.alias("old_kt"), b.alias("new_kt")),
    )
    return joined.select(
        *SERIES_KEY, evaluate_once(points=F.sort_array(F.map_values(points)))
    )


def _load_joined_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reportable totals of the stored and current releases and join them with ``join_release_series``."""
    old = filter_reportable(load(spark, data_dir, "inventory_values"))
    new = Release.load(spark, data_dir).wide().where(has_reportable_labels())
    return join_release_series(
        old, sum_by(new, SERIES_KEY, year_columns(new), empty_is_zero=False)
    )


def find_revisions(joined: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return totals that were ``added``, ``removed``, or ``revised`` beyond ``tolerance``.

    The tolerance is relative to the larger of the two absolute values.
    """
    old, new = F.col("old_kt"), F.col("new_kt")
    status = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            F.abs(new - old) > tolerance * F.greatest(F.abs(old), F.abs(new)), "revised"
        )
    )
    return (
        _explode_points(joined)
        .select(*SERIES_KEY, "yr", status.alias("status"), old, new)
        .where(F.isnotnull("status"))
    )


def splice_series(joined: DataFrame) -> DataFrame:
    """Fill years missing from the old series with new totals, scaled so the sums match over the overlapping years."""

    def is_overlap(point: Column) -> Column:
        return point["old_kt"].isNotNull() & point["new_kt"].isNotNull()

    old_total, new_total = (
        array_sum(F.filter("points", is_overlap)[name]) for name in ("old_kt", "new_kt")
    )
    ratio = F.when((old_total > 0) & (new_total > 0), old_total / new_total).otherwise(
        1.0
    )
    return _explode_points(joined.withColumn("ratio", ratio)).select(
        *SERIES_KEY,
        "yr",
        F.coalesce("old_kt", F.col("new_kt") * F.col("ratio")).alias("amount_kt"),
        F.when(F.isnull("old_kt"), "spliced").otherwise("stored").alias("origin"),
        "ratio",
    )


def balance_to_new_totals(joined: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Fit the old country-by-sector matrices to the new marginal totals, using cells positive in both releases."""
    cells = _explode_points(joined).where((F.col("old_kt") > 0) & (F.col("new_kt") > 0))
    fitted = Balancing(["em", "yr"], "country", "sector", n_iterations).apply(
        cells.withColumnsRenamed({"old_kt": "start", "new_kt": "goal"})
    )
    return fitted.select(
        "em",
        "yr",
        "country",
        "sector",
        F.col("start").alias("old_kt"),
        F.col("balanced").alias("balanced_kt"),
    )


def _explode_points(joined: DataFrame) -> DataFrame:
    return joined.select("*", F.inline("points")).drop("points")


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and revisions in the current release relative to the stored one.

    Returns one row per series and year that differs by more than 0.1 percent, with its ``status``, ``old_kt`` and
    ``new_kt``.
    """
    return find_revisions(_load_joined_series(spark, data_dir))


def splice_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored series backwards, forwards and across gaps using the current release.

    Scaling by each series' ``ratio`` avoids a discontinuity between releases. ``origin`` marks each amount as
    ``stored`` or ``spliced``.
    """
    return splice_series(_load_joined_series(spark, data_dir))


def balance_to_release_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the stored tables to match both the country and sector totals of the current release.

    This preserves the stored structure under the new totals. After twenty iterations, ``balanced_kt`` matches the
    sector totals exactly and the country totals approximately.
    """
    return balance_to_new_totals(_load_joined_series(spark, data_dir))
