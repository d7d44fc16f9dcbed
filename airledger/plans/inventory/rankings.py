"""Inventory rankings, key categories, national trends and sampling of series for review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import exact_sum
from airledger.operators.aggregate import top_rows
from airledger.operators.bounded import broadcast_if_few_rows
from airledger.operators.ordering import running_sum
from airledger.plans.inventory.rules import filter_reportable, sum_reportable_kt
from airledger.sources.inputs import load
from airledger.sources.workspace import checkpoint


def rank_top_emitters(values: DataFrame, count: int = 10) -> DataFrame:
    """Return the top emitting countries per species and year, with their world share and previous-year rank.

    Avoids ranking every country in a year. A top emitter's previous rank is one plus the number of countries ahead
    of it that year, which can be computed as a distributed count.
    """
    keys = ["em", "yr"]
    totals = checkpoint(
        sum_reportable_kt(values, [*keys, "country"], exact_sum).where(
            F.col("amount_kt") > 0
        )
    )
    top_n = top_rows(totals, keys, [F.desc("amount_kt"), "country"], count)
    world_totals = totals.groupBy(*keys).agg(F.sum("amount_kt").alias("world_kt"))

    sort_key = F.struct((-F.col("amount_kt")).alias("behind"), "country").alias(
        "standing"
    )
    previous_year = totals.select(
        "em", (F.col("yr") + 1).alias("yr"), "country", sort_key
    )
    top_n_previous_year = broadcast_if_few_rows(
        previous_year.join(top_n, [*keys, "country"], "left_semi")
    )
    previous_ranks = (
        previous_year.select(*keys, F.col("standing").alias("rival"))
        .join(top_n_previous_year, keys)
        .groupBy(*keys, "country")
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_rank")
        )
    )
    share = (F.col("amount_kt") / F.col("world_kt")).alias("world_share")
    ranked = top_n.join(world_totals, keys).join(
        previous_ranks, [*keys, "country"], "left"
    )
    return ranked.select(
        *keys, "rank_no", "country", "amount_kt", share, "previous_rank"
    )


def select_key_sectors(values: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Select the largest sectors per species, country and year until their cumulative share reaches ``coverage``.

    Sinks count by absolute value. Each window partition holds only one row per sector.
    """
    keys = ["em", "country", "yr"]
    abs_amount = F.abs("amount_kt")
    window = Window.partitionBy(*keys).orderBy(F.desc("ranked_by"), "sector")
    total = F.sum(abs_amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def cumulative_share(frame_end: int) -> Column:
        return (
            F.sum(abs_amount).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            / total
        )

    ranked = (
        sum_reportable_kt(values, [*keys, "sector"], exact_sum)
        .where(F.col("amount_kt") != 0)
        .withColumn("ranked_by", abs_amount)
        .select(
            *keys,
            "sector",
            F.row_number().over(window).alias("rank_no"),
            "amount_kt",
            (abs_amount / total).alias("sector_share"),
            cumulative_share(Window.currentRow).alias("running_share"),
            cumulative_share(-1).alias("share_before"),
        )
    )
    return ranked.where(
        F.isnull("share_before") | (F.col("share_before") < coverage)
    ).drop("share_before")


def compute_national_trends(values: DataFrame) -> DataFrame:
    """Compute yearly totals per species and country, with growth, five-year rolling mean and running sum and max.

    Window frames are ranges over calendar years, so missing years are skipped rather than treated as zero.
    """
    window = Window.partitionBy("em", "country").orderBy("yr")
    previous_year_kt = F.max("amount_kt").over(window.rangeBetween(-1, -1))
    return sum_reportable_kt(values, ["em", "country", "yr"]).withColumns(
        {
            "growth_factor": F.when(
                previous_year_kt > 0, F.col("amount_kt") / previous_year_kt
            ),
            "mean_5y_kt": F.avg("amount_kt").over(
                window.rangeBetween(-4, Window.currentRow)
            ),
            "cumulative_kt": F.sum("amount_kt").over(window),
            "peak_kt": F.max("amount_kt").over(window),
        }
    )


def draw_systematic_sample(values: DataFrame, n_draws: int = 50) -> DataFrame:
    """Draw a deterministic probability-proportional-to-size (PPS) sample of each species' series.

    A series' size is the sum of its absolute amounts. Sizes are accumulated in id order, and a series is selected
    if its interval contains one of the evenly spaced sampling points. Sizes are quantised to integer ticks, so the
    running sum is exact in any summation order and every point falls in exactly one series.
    """
    nonzero = filter_reportable(values).where(F.col("amount") != 0)
    abs_sum = F.sum(F.abs("amount"))
    sizes = nonzero.groupBy("em", "series_id").agg(abs_sum.alias("size_kt"))
    # Use the largest power-of-two scale that avoids 64-bit overflow in the arithmetic below.
    tick_bits = 61 - (2 * n_draws).bit_length()
    ticks_per_kt = F.pow(2, tick_bits - F.ceil(F.log2(abs_sum))).alias("ticks_per_kt")
    quantised = sizes.join(
        broadcast_if_few_rows(nonzero.groupBy("em").agg(ticks_per_kt)), "em"
    ).select(
        "em",
        "series_id",
        "size_kt",
        F.floor(F.col("size_kt") * F.col("ticks_per_kt")).alias("ticks"),
    )

    def count_draws_before(position: str) -> Column:
        return F.expr(
            f"({2 * n_draws} * ({position}) + group_total - 1) div (2 * group_total)"
        )

    draw_count = (
        (count_draws_before("running") - count_draws_before("running - ticks"))
        .cast("int")
        .alias("n_marks")
    )
    cumulative = running_sum(quantised, ["em"], ["series_id"], F.col("ticks"))
    return cumulative.select("em", "series_id", "size_kt", draw_count).where(
        F.col("n_marks") > 0
    )


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten emitting countries for each species and year.

    Includes ``rank_no, country, amount_kt``, the ``world_share`` of all positive totals, and the ``previous_rank``
    from the year before, even if it was outside the top ten.
    """
    return rank_top_emitters(load(spark, data_dir, "inventory_values"))


def key_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detailed sectors that account for 95 percent of each country's emissions of a species.

    These are the sectors where better data has the most impact. Each row includes ``rank_no``, ``sector_share`` and
    ``running_share`` within its country, species and year.
    """
    return select_key_sectors(load(spark, data_dir, "inventory_values"))


def growth_and_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth, five-year rolling mean, cumulative emissions and running max per country and species.

    Returns one row per ``em, country, yr``. ``growth_factor`` is null unless the previous calendar year has a
    positive total.
    """
    return compute_national_trends(load(spark, data_dir, "inventory_values"))


def sample_series_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, emissions-weighted sample of series for expert review.

    Makes fifty draws per species. A series with more than a fiftieth of the total is always selected, and
    ``n_marks`` is the number of times a series was drawn.
    """
    return draw_systematic_sample(load(spark, data_dir, "inventory_values"))
