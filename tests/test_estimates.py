"""Tests for sketches, bootstrapping and models: accuracy against exact or held-out values, and determinism."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from airledger.plans.fire.country_statistics import (
    bootstrap_fire_means,
    bootstrap_means,
)
from airledger.plans.models.burned_fraction import estimate_burned_fraction
from airledger.plans.models.fire_regimes import cluster_fire_regimes, cluster_profiles
from airledger.plans.models.fire_type import FireTypeModel, predict_fire_type
from airledger.plans.models.forecast import forecast_inventory, forecast_series
from airledger.plans.models.linear import LinearModel
from airledger.plans.models.sector_suggestions import (
    suggest_sector_mapping,
    suggest_targets,
)
from airledger.sources.inputs import input_path, load
from airledger.sources.tables import read_table
from airledger.vocabulary import FIRE_TYPES
from tests.support import assert_same_rows, make_df, run_sql, sample_dir, collect_sorted

DRY_MATTER_BY_TYPE_SQL = "SELECT *, year(month_start) AS yr FROM assemble_monthly_grid WHERE var_name = 'DM' AND amount > 0"


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request):
    return sample_dir(request.param)


def copy_with_scrambled_rasters(spark, data_dir, output_dir, datasets, first_year):
    """Copy the rasters, reversing each strip of the matching datasets from ``first_year`` onward."""
    in_year_range = (
        F.regexp_extract("file_path", r"_(\d{4})", 1).cast("int") >= first_year
    )
    scrambled = F.when(
        in_year_range & F.col("dataset").contains(datasets), F.reverse("vals")
    ).otherwise(F.col("vals"))
    strips = load(spark, data_dir, "fire_rasters").withColumn("vals", scrambled)
    strips.write.parquet(input_path(output_dir, "fire_rasters"))
    return output_dir


def log_error(estimates, observed):
    return np.abs(np.log(estimates / observed)).dropna()


def test_bootstrap_means_match_large_reference_bootstrap(spark, sample):
    years = run_sql(sample, "SELECT yr FROM fire_years")["yr"].to_pylist()
    monthly = run_sql(
        sample, "SELECT *, year(month_start) AS yr FROM country_monthly_dry_matter"
    ).to_pandas()
    yearly = (
        monthly.pivot_table("dm_kg", "country", "yr", "sum")
        .reindex(columns=years)
        .fillna(0)
    )
    rows = bootstrap_fire_means(spark, sample).collect()
    assert sorted(row["country"] for row in rows) == list(yearly.index)
    for row in rows:
        series = yearly.loc[row["country"]].to_numpy()
        means = (
            np.random.default_rng(8).choice(series, (100_000, len(years))).mean(axis=1)
        )
        bounds = np.quantile(means, [0.01, 0.1, 0.9, 0.99]) * (
            1 + np.array([-1, 1, -1, 1]) * 1e-9
        )
        assert (row["n_years"], row["mean_kg"]) == (
            len(years),
            pytest.approx(series.mean()),
        )
        assert row["error_kg"] == pytest.approx(
            series.std() / len(years) ** 0.5, rel=0.15
        )
        assert (
            bounds[0] <= row["low_kg"] <= bounds[1]
            and bounds[2] <= row["high_kg"] <= bounds[3]
        )


def test_constant_series_has_zero_standard_error(spark):
    monthly = make_df(
        spark,
        "country string, yr int, dm_kg double",
        [("a", year, 0.1) for year in range(7)],
    )
    assert collect_sorted(
        bootstrap_means(monthly, range(7)), "error_kg", "low_kg", "high_kg"
    ) == [(0, 0.1, 0.1)]


def test_linear_model_recovers_coefficients_and_round_trips(spark, output):
    features = {"intercept": F.lit(1), "x": F.col("id")}
    label = 3 - 0.5 * F.col("id")
    LinearModel.fit(spark.range(30_000), features, label, ridge=1e-9).save(
        spark, output
    )
    assert LinearModel.load(spark, output).coefficients == {"intercept": 3, "x": -0.5}
    assert LinearModel.fit(spark.range(0), features, label, ridge=1).coefficients == {
        "intercept": 0,
        "x": 0,
    }


def test_regime_clusters_are_compact_and_deterministic(spark, data_dir):
    cells = run_sql(
        data_dir, "SELECT *, month(month_start) AS month FROM burning_cells"
    ).to_pandas()
    sums = (
        cells.pivot_table("dm", ["iy", "ix"], "month", "sum")
        .reindex(columns=range(1, 13))
        .fillna(0)
    )
    profiles = sums.div(sums.sum(axis=1), axis=0)
    result = cluster_fire_regimes(spark, data_dir).toArrow()
    actual = result.to_pandas().set_index(["iy", "ix"]).sort_index()
    assert list(actual["peak_month"].items()) == list(sums.idxmax(axis=1).items())
    assert set(actual["regime"]) == set(range(6))

    centroids = profiles.groupby(actual["regime"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(actual["distance"]) == pytest.approx(
        distances[np.arange(len(actual)), actual["regime"]]
    )
    assert (distances.argmin(axis=1) == actual["regime"]).mean() >= 0.95
    assert (actual["distance"] ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(cluster_fire_regimes(spark, data_dir).toArrow(), result)


@pytest.mark.parametrize("n_distinct", [1, 6])
def test_rare_profiles_get_own_cluster_when_few_are_distinct(spark, output, n_distinct):
    profile_ids = [0] * 200 + list(range(n_distinct))
    rows = [
        (0, ix, 1, [1 - 0.1**profile_id, 0.1**profile_id, *[0.0] * 10])
        for ix, profile_id in enumerate(profile_ids)
    ]
    clustered = cluster_profiles(
        make_df(spark, "iy int, ix int, peak_month int, profile array<double>", rows),
        output,
    )
    assert clustered.agg(
        F.count_distinct("regime"), F.max("distance") < 1e-12
    ).first() == (n_distinct, True)
    assert read_table(spark, output).count() == n_distinct


def test_burned_fraction_beats_constant_ratio_baseline(spark, data_dir):
    labelled_sql = """SELECT b.month_start, iy, ix, if(value > 0, value, NULL) AS observed, dm, b.yr FROM burning_cells b
                  LEFT JOIN (SELECT * FROM raster_cells WHERE dataset LIKE 'burned%')
                  USING (file_path, month_start, iy, ix)"""
    actual = estimate_burned_fraction(spark, data_dir).toArrow()
    expected = run_sql(data_dir, f"{labelled_sql} WHERE b.yr >= 2014")
    assert_same_rows(
        actual.drop_columns("estimated"), expected.drop_columns(["dm", "yr"])
    )

    training = run_sql(data_dir, f"{labelled_sql} WHERE b.yr <= 2013").to_pandas()
    cells = actual.to_pandas().merge(expected.to_pandas())
    baseline = cells["dm"] * (training["observed"] / training["dm"]).median()
    assert cells["estimated"].between(0, 1, inclusive="right").all()
    errors = [
        log_error(estimates, cells["observed"]).mean()
        for estimates in (cells["estimated"], baseline)
    ]
    assert errors[0] <= 0.7 * errors[1]


def test_dominant_fire_type_predictions_meet_accuracy_threshold(spark, data_dir):
    expected_sql = """SELECT month_start, iy, ix,
                         if(count(share) = 6 AND max(share) > 0,
                            first(fire_type ORDER BY share DESC, fire_type), NULL) AS observed
                  FROM cells_with_shares WHERE var_name = 'DM' AND value > 0
                  GROUP BY ALL HAVING observed IS NULL OR year(month_start) >= 2021"""
    actual = predict_fire_type(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("predicted"), run_sql(data_dir, expected_sql))
    assert set(actual["predicted"].to_pylist()) <= set(FIRE_TYPES)
    labelled = actual.to_pandas().dropna()
    assert (labelled["predicted"] == labelled["observed"]).mean() >= 0.8


def test_unseen_cell_prediction_falls_back_to_block_or_season(spark):
    schema = "month int, iy int, ix int, dm double, observed string"
    model = FireTypeModel.fit(
        make_df(
            spark, schema, [(1, 0, 0, 1.0, "PEAT")] * 9 + [(7, 99, 99, 1.0, "TEMF")]
        )
    )
    new_cells = make_df(spark, schema, [(7, 1, 1, 1.0), (7, 500, 500, 1.0)])
    assert collect_sorted(model.predict(new_cells), "iy", "predicted") == [
        (1, "PEAT"),
        (500, "TEMF"),
    ]


@pytest.mark.parametrize(
    "job, datasets, first_year",
    [
        (estimate_burned_fraction, "burned_area", 2014),
        (predict_fire_type, "/DM_", 2021),
    ],
)
def test_held_out_labels_do_not_leak_into_estimates(
    spark, sample, output, job, datasets, first_year
):
    original = job(spark, sample)
    altered = job(
        spark, copy_with_scrambled_rasters(spark, sample, output, datasets, first_year)
    )
    assert collect_sorted(original) != collect_sorted(altered)
    assert collect_sorted(original.drop("observed")) == collect_sorted(
        altered.drop("observed")
    )


def test_forecasts_beat_last_known_value_baseline(spark, data_dir):
    expected_sql = """WITH used AS (SELECT DISTINCT series_id, yr, amount FROM inventory_values
                                WHERE amount > 0 AND NOT isnan(amount))
                  SELECT series_id, yr, last_known, amount AS observed
                  FROM (SELECT series_id, arg_max(amount, used.yr) AS last_known, unnest([2019, 2020, 2021]) AS yr
                        FROM used WHERE used.yr <= 2018 GROUP BY series_id HAVING count(*) >= 5)
                  LEFT JOIN used USING (series_id, yr)"""
    actual = forecast_inventory(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("forecast"), run_sql(data_dir, expected_sql))
    rows = actual.to_pandas()
    assert (np.isfinite(rows["forecast"]) & (rows["forecast"] > 0)).all()
    errors = [
        log_error(rows[name], rows["observed"]).median()
        for name in ("forecast", "last_known")
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_forecasts_ignore_gaps_unit_errors_and_future_values(spark):
    def make_amount(series, year):
        unit_error = 1000 if (series, year) in {(1, 2018), (2, 2012), (3, 2020)} else 1
        return (
            None if (series, year) == (4, 2018) else 1.1 ** (year - 2000) * unit_error
        )

    rows = [
        (series, year, make_amount(series, year))
        for series in range(5)
        for year in range(2000, 2022)
        if year != 2009
    ]
    forecasts = collect_sorted(
        forecast_series(make_df(spark, "series_id long, yr int, amount double", rows)),
        "yr",
        "forecast",
    )
    years = sorted([2019, 2020, 2021] * 5)
    assert forecasts == [
        (year, pytest.approx(1.1 ** (year - 2000), rel=1e-3)) for year in years
    ]


def test_suggestions_recover_most_known_targets(spark, data_dir):
    expected_sql = """SELECT sector, if(count(report_sector) = 1, min(report_sector), NULL) AS mapped_to
                  FROM (SELECT DISTINCT sector FROM inventory_values WHERE sector IS NOT NULL)
                  LEFT JOIN sector_pairs USING (sector) GROUP BY sector"""
    actual = suggest_sector_mapping(spark, data_dir).toArrow()
    assert_same_rows(
        actual.select(["sector", "mapped_to"]), run_sql(data_dir, expected_sql)
    )
    sectors = actual.to_pandas()
    mapped = sectors.dropna(subset="mapped_to")
    assert (
        sectors["suggested"].isin(mapped["mapped_to"]).all()
        and sectors["confidence"].between(0, 1).all()
    )
    assert (mapped["suggested"] == mapped["mapped_to"]).mean() >= 0.7


def test_sector_suggestion_ignores_its_own_mapping(spark):
    values = make_df(
        spark,
        "sector string, em string",
        [("A1_Cars", "CO"), ("A2_Vans", None), ("", "CO"), (None, "CO")],
    )

    def get_suggestions(*pairs):
        mapping = make_df(spark, "sector string, report_sector string", pairs)
        return {
            row["sector"]: row[2:] for row in suggest_targets(values, mapping).collect()
        }

    assert get_suggestions(("A1_Cars", "Road")) == {
        "A1_Cars": (None, 0),
        "A2_Vans": ("Road", 1),
        "": ("Road", 1),
    }
    other_pairs = [("A2_Vans", "Road"), ("", "Other")]
    assert (
        get_suggestions(*other_pairs)["A1_Cars"]
        == get_suggestions(*other_pairs, ("A1_Cars", "Other"))["A1_Cars"]
    )
