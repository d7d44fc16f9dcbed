"""Forecast inventory series beyond their last reported year.

Each series is extrapolated from its last non-outlier value using a weighted combination of its short-, medium- and
long-term growth rates. The weights are fitted across all series by predicting the last reported years from earlier
ones.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.functions.numbers import array_sum, is_positive, or_zero
from airledger.operators.reshape import explode_values
from airledger.operators.series import series_points
from airledger.plans.models.linear import LinearModel
from airledger.sources.inputs import load
from airledger.sources.workspace import stage_as_parquet

LAST_TRAINING_YEAR = 2018
MIN_HISTORY = 5

# Number of most recent growth rates averaged for each feature.
GROWTH_SPANS = {"short": 4, "medium": 10, "long": 30}

# Changes beyond this threshold are treated as unit errors or structural breaks rather than growth.
MAX_LOG_CHANGE = math.log(10)


def forecast_series(
    values: DataFrame, cutoff_year: int = LAST_TRAINING_YEAR, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` years past ``cutoff_year`` for each series with enough positive amounts up to the cutoff.

    Amounts after the cutoff are returned as ``observed`` but do not affect ``forecast``.
    """
    series = stage_as_parquet(series_points(values.where(is_positive("amount"))))
    features = {
        name: F.col(name) * (F.col("yr") - F.col("start.yr")) for name in GROWTH_SPANS
    }

    log_change = F.log("observed") - F.log("start.amount")
    training = _build_forecast_features(series, cutoff_year - horizon, horizon).where(
        F.abs(log_change) < MAX_LOG_CHANGE
    )
    model = LinearModel.fit(training, features, log_change, ridge=0.001)

    forecast = F.col("start.amount") * F.exp(model.predict(features))
    clipped = F.least(
        F.greatest(forecast, F.lit(sys.float_info.min)), F.lit(sys.float_info.max)
    ).alias("forecast")
    return _build_forecast_features(series, cutoff_year, horizon).select(
        "series_id", "yr", "last_known", "observed", clipped
    )


def _build_forecast_features(
    series: DataFrame, cutoff_year: int, horizon: int
) -> DataFrame:
    """Build one feature row per series and forecast year.

    Each row holds the last non-outlier point, ``start``, and the mean growth rates as of ``cutoff_year``.
    """
    history = F.col("history")
    with_history = series.select(
        "*",
        evaluate_once(
            history=F.filter("points", lambda point: point["yr"] <= cutoff_year)
        ),
    )
    latest = F.slice(history, -MIN_HISTORY, MIN_HISTORY)
    n_steps = F.array_size(history) - 1
    growth_rates = F.zip_with(
        F.slice(history, 1, n_steps), F.slice(history, 2, n_steps), _yearly_growth
    )
    median = F.sort_array(latest["amount"])[MIN_HISTORY // 2]
    with_stats = with_history.where(F.array_size(history) >= MIN_HISTORY).select(
        "*", evaluate_once(usual=median, rates=F.reverse(F.array_compact(growth_rates)))
    )
    inliers = F.filter(
        latest,
        lambda point: F.abs(F.log(point["amount"]) - F.log("usual")) < MAX_LOG_CHANGE,
    )
    with_features = with_stats.select(
        "series_id",
        evaluate_once(
            reported=F.map_from_entries(
                F.filter("points", lambda point: point["yr"] > cutoff_year)
            ),
            last_known=F.element_at(history, -1)["amount"],
            start=F.element_at(inliers, -1),
            **{
                name: _mean_or_zero(F.slice("rates", 1, span))
                for name, span in GROWTH_SPANS.items()
            },
        ),
    )
    exploded = explode_values(
        with_features, "yr", range(cutoff_year + 1, cutoff_year + horizon + 1), "int"
    )
    return exploded.withColumn("observed", F.try_element_at("reported", "yr"))


def _yearly_growth(earlier: Column, later: Column) -> Column:
    log_change = F.log(later["amount"]) - F.log(earlier["amount"])
    return F.when(
        F.abs(log_change) < MAX_LOG_CHANGE, log_change / (later["yr"] - earlier["yr"])
    )


def _mean_or_zero(rates: Column) -> Column:
    return or_zero(F.try_divide(array_sum(rates), F.array_size(rates)))


def forecast_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stored series for 2019-2021 from data up to 2018, alongside the reported values.

    ``forecast`` is useful where it is closer to ``observed`` than the naive baseline of carrying ``last_known``
    forward.
    """
    return forecast_series(load(spark, data_dir, "inventory_values"))
