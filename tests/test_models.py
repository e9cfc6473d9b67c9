"""Test the models against dense NumPy solutions, injected effects and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from skyledger.models import climate_types, forecasts, homogenization, outlier_scores
from skyledger.models.imputation import estimate_from_neighbours, estimate_missing_means
from skyledger.models.network_index import fit_network_index
from skyledger.models.seasons import fit_seasonal_model
from skyledger.schemas import MEASURES, READING_KEY, TEMPERATURES
from skyledger.sources.tables import Tables
from tests.builders import city, day, frame, reading, record, collect_rows


@pytest.fixture
def sample(spark, data_root):
    return Tables(spark, str(data_root / "sf0.01")).readings


@pytest.fixture(params=["sample", "awkward"])
def readings(request, spark, data_root, awkward_dir):
    data_dir = awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")
    return Tables(spark, data_dir).readings


def to_pandas_floats(readings) -> pd.DataFrame:
    return readings.toPandas().astype(dict.fromkeys(MEASURES, float))


def test_seasonal_model_matches_dense_least_squares(readings):
    expected = []
    for city_id, city_pdf in (
        to_pandas_floats(readings).dropna(subset="temp_mean_c").groupby("city_id")
    ):
        if len(city_pdf) >= 730:
            t = (
                np.array([(dt - date(2020, 1, 1)).days for dt in city_pdf.reading_date])
                / 365.25
            )
            design = np.c_[
                np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)
            ]
            (a, b, c, d), (rss,), *_ = np.linalg.lstsq(
                design, city_pdf.temp_mean_c, rcond=None
            )
            expected.append(
                (city_id, len(t), a, 10 * b, np.hypot(c, d), np.sqrt(rss / len(t)))
            )
    assert expected
    assert_allclose(collect_rows(fit_seasonal_model(readings)), expected, rtol=1e-9)


def test_seasonal_model_handles_constant_series_and_rank_deficient_design(spark):
    constant = [reading(1, day(n), 21.3) for n in range(730)]
    leap_cycles = [
        reading(2, day(n // 2 * 1461 + n % 2 * 90), n % 7) for n in range(730)
    ]
    fits = fit_seasonal_model(frame(spark, "readings", constant + leap_cycles))
    assert collect_rows(fits) == [
        (1, 730, pytest.approx(21.3), 0, 0, 0),
        (2, 730, *[None] * 4),
    ]


def test_imputed_means_match_dense_least_squares(readings):
    pdf = (
        to_pandas_floats(readings)
        .dropna(subset=TEMPERATURES[:2])
        .sort_values(READING_KEY)
    )
    design = np.c_[np.ones(len(pdf)), pdf.temp_max_c, pdf.temp_min_c]
    has_mean = pdf.temp_mean_c.notna().to_numpy()
    weights = np.linalg.lstsq(design[has_mean], pdf.temp_mean_c[has_mean], rcond=None)[
        0
    ]
    estimates = [row[-1] for row in collect_rows(estimate_missing_means(readings))]
    assert estimates
    assert_allclose(estimates, design[~has_mean] @ weights, atol=1e-9)


@pytest.mark.parametrize("n_training", [0, 40])
def test_imputation_falls_back_to_midpoint_without_unique_fit(spark, n_training):
    collinear = [
        reading(1, day(n), n % 3, 20.1 + n / 10, 10 + n / 10) for n in range(n_training)
    ]
    df = frame(spark, "readings", [*collinear, reading(2, day(0), None, 30.1, 20.0)])
    assert collect_rows(estimate_missing_means(df), "estimated_mean_c") == [(25.05,)]


def test_network_index_matches_direct_offset_solution(readings):
    grid = to_pandas_floats(readings).pivot(
        index="reading_date", columns="city_id", values="temp_mean_c"
    )
    grid = grid.dropna(how="all").dropna(how="all", axis="columns")
    present = grid.notna().to_numpy(float)
    values = grid.fillna(0).to_numpy()
    weights = present / present.sum(axis=1, keepdims=True)
    # In the minimum-norm solution, the offsets of each connected component sum to zero.
    offsets = np.linalg.lstsq(
        np.diag(present.sum(axis=0)) - present.T @ weights,
        values.sum(axis=0) - weights.T @ values.sum(axis=1),
        rcond=1e-10,
    )[0]
    dates, counts, index = zip(*collect_rows(fit_network_index(readings)))
    assert (list(dates), list(counts)) == (list(grid.index), list(present.sum(axis=1)))
    assert_allclose(index, (weights * (values - offsets)).sum(axis=1), atol=1e-7)


def test_network_index_chains_overlapping_cities_and_centres_offsets_per_component(
    spark,
):
    chain = [
        reading(c, day(n), 20 + n + (c - 2))
        for c in range(5)
        for n in (2 * c, 2 * c + 2)
    ]
    disjoint = [
        reading(8, day(1), 10.0),
        reading(8, day(3), 12.0),
        reading(9, day(3), 16.0),
    ]
    index = fit_network_index(
        frame(spark, "readings", [*chain, *disjoint, reading(7, day(30), -5.0)])
    )
    expected = {day(n): 20 + n for n in range(0, 11, 2)} | {
        day(1): 12,
        day(3): 14,
        day(30): -5,
    }
    assert dict(collect_rows(index, "reading_date", "index_c")) == pytest.approx(
        expected
    )


def test_temperature_forecasts_beat_persistence_baseline_on_held_out_days(sample):
    metrics = forecasts.forecast_temperatures(sample).selectExpr(
        "count(forecast_c) = count(*) AND count(*) > 2000",
        "avg(abs(forecast_c - actual_c)) / avg(abs(previous_c - actual_c))",
    )
    has_all_forecasts, mae_ratio = metrics.first()
    assert has_all_forecasts
    assert mae_ratio < 0.95


def test_rain_probabilities_beat_base_rate_on_held_out_days(sample):
    pdf = forecasts.predict_rain(sample).toPandas()
    assert pdf.wet_probability.between(0, 1).all()
    assert ((pdf.wet_probability - pdf.is_wet) ** 2).mean() < 0.85 * pdf.is_wet.var(
        ddof=0
    )


@pytest.mark.parametrize(
    "model", [forecasts.forecast_temperatures, forecasts.predict_rain]
)
def test_forecasts_do_not_leak_same_day_or_future_data(sample, model):
    cutoff = F.lit(date(2025, 11, 15))
    is_future = F.col("reading_date") >= cutoff
    perturbed = sample.withColumns(
        {name: F.col(name) + 9 * is_future.cast("int") for name in MEASURES}
    )

    def collect_forecasts(readings):
        result = model(readings).where(F.col("reading_date") <= cutoff)
        return collect_rows(result, *READING_KEY, result.columns[-1])

    assert collect_forecasts(perturbed) == collect_forecasts(sample)


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    observed = [reading(1, day(n), 20.0 + n, rain=5.0) for n in (0, 1, 3, 5, 6)]
    df = frame(spark, "readings", [*observed, reading(1, day(4), None, rain=None)])
    temperatures = forecasts.forecast_temperatures(df)
    assert collect_rows(temperatures, "reading_date", "forecast_c") == [
        (day(1), 20.0),
        (day(6), 25.0),
    ]
    rain_probs = forecasts.predict_rain(df)
    assert collect_rows(rain_probs, "reading_date", "wet_probability") == [
        (day(1), 0.6),
        (day(6), 0.75),
    ]


def test_climate_clusters_are_compact_converged_and_numbered_by_lowest_id(sample):
    result = climate_types.assign_clusters(
        climate_types.compute_climate_features(sample)
    )
    cities = result.toPandas().set_index("city_id").sort_index()
    features = cities[climate_types.FEATURES]

    by_city = (
        to_pandas_floats(sample)
        .dropna()
        .eval("spread = temp_max_c - temp_min_c")
        .groupby("city_id")
    )
    means = by_city.temp_mean_c
    expected = np.c_[
        means.mean(),
        means.std(ddof=0),
        by_city.spread.mean(),
        by_city.rainfall_mm.mean(),
    ]
    assert_allclose(features, expected[by_city.size() >= 30], atol=1e-9)

    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(cities.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(cities.cluster.unique()) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == cities.cluster).all()
    assert squared_distances.min(axis=1).sum() < 0.7 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("means", "n_clusters"), [([9, 5, 9, 7, 5], 3), ([20] * 60 + [1, 2, 3, 4, 500], 5)]
)
def test_clustering_handles_few_distinct_climates(spark, means, n_clusters):
    rows = [
        reading(i, day(n), mean) for i, mean in enumerate(means) for n in range(30 + i)
    ]
    features = climate_types.compute_climate_features(frame(spark, "readings", rows))
    clusters = [
        c
        for _, c in collect_rows(
            climate_types.assign_clusters(features), "city_id", "cluster"
        )
    ]
    assert list(dict.fromkeys(clusters)) == list(range(n_clusters))
    assert len(set(zip(means, clusters))) == len(set(means))


def test_injected_shifts_are_detected_and_removed_without_adjusting_neighbours(spark):
    rng = np.random.default_rng(2)
    days = np.arange(1000)
    weather = (
        20 + 8 * np.sin(days / 58) + rng.normal(0, 2, len(days)) + 3 * (days > 500)
    )
    ground_truth = weather + rng.normal(0, 0.5, (6, len(days))) + np.arange(6)[:, None]
    measured = ground_truth.copy()
    measured[0] -= 2.0 * (days < 300) - 1.5 * (days < 720)
    # Spikes, a temporary bias and stronger seasonality must not be detected as level shifts.
    measured[1, ::97] += 12
    measured[2, 400:425] += 6
    measured[3] += 1.5 * np.sin(days / 58)
    rows = [
        reading(i, day(n), measured[i, n]) for i in range(6) for n in days[40 * i :]
    ]
    readings = frame(spark, "readings", rows)
    cities = frame(spark, "cities", [city(i, None, 3 + i / 10, 101) for i in range(6)])

    shifts = homogenization.find_shifts(readings, cities)
    (id_1, date_1, size_1), (id_2, date_2, size_2) = collect_rows(
        shifts.drop("n_neighbours")
    )
    assert (id_1, id_2) == (0, 0)
    assert abs((date_1 - day(300)).days) <= 2 and abs((date_2 - day(720)).days) <= 2
    assert_allclose([size_1, size_2], [2.0, -1.5], atol=0.25)

    adjusted = (
        homogenization.remove_shifts(readings, shifts)
        .toPandas()
        .sort_values(READING_KEY)
    )
    assert len(adjusted) == len(rows)
    assert (adjusted.query("city_id > 0").adjustment_c == 0).all()
    errors = (
        adjusted.query("city_id == 0").adjusted_temp_mean_c.astype(float)
        - ground_truth[0]
    )
    assert errors.abs().mean() < 0.2


def test_farther_neighbours_are_used_when_nearest_have_no_overlapping_dates(spark):
    gap, outage = 50, 60
    target = [
        reading(0, day(n), 20 + 3 * (n >= 200))
        for n in range(400)
        if n not in (gap, outage)
    ]
    non_overlapping = [reading(i, day(-999)) for i in range(1, 41)]
    farther = [
        reading(i, day(n), 25.0)
        for i in (41, 42, 43)
        for n in range(400)
        if n != outage
    ]
    latitudes = [i / 100 for i in range(41)] + [0.7, 0.8, 40]
    cities = frame(
        spark, "cities", [city(i, None, lat) for i, lat in enumerate(latitudes)]
    )
    readings = frame(spark, "readings", target + non_overlapping + farther)

    filled = estimate_from_neighbours(readings, cities).where("city_id = 0")
    assert collect_rows(filled, "reading_date", "n_neighbours", "status") == [
        (day(gap), 2, "filled"),
        (day(outage), 0, "unfilled"),
    ]
    first_days = homogenization.homogenize(readings, cities).where(
        F.col("reading_date") == day(0)
    )
    assert collect_rows(first_days, "city_id", "adjustment_c", "status") == [
        (0, 3.0, "adjusted"),
        (41, 0.0, "unchanged"),
        (42, 0.0, "unchanged"),
        (43, 0.0, "unexamined"),
    ]


def test_detects_most_shifts_injected_into_sample_data(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    shift_date = date(2025, 3, 15)
    in_window = tables.readings.where(
        F.abs(F.datediff("reading_date", F.lit(shift_date))) < 150
    )
    target_cities = (
        in_window.groupBy("city_id").count().where("count > 280 AND city_id % 8 = 0")
    )
    injected = {row.city_id for row in target_cities.collect()}
    is_shifted = F.col("city_id").isin(injected) & (F.col("reading_date") >= shift_date)
    shifted = F.col("temp_mean_c") + F.when(is_shifted, 3).otherwise(0)
    shifts = homogenization.find_shifts(
        tables.readings.withColumn("temp_mean_c", shifted), tables.cities
    )
    detected = {
        s.city_id
        for s in shifts.collect()
        if abs((s.shift_date - shift_date).days) <= 7
    }
    assert len(detected & injected) >= 0.8 * len(injected) > 10
    assert len(detected - injected) <= 0.1 * len(injected)


def test_outlier_detection_depends_on_city_and_season(spark):
    rng = np.random.default_rng(4)
    january = date(2026, 1, 15)
    july = date(2026, 7, 15)
    history = [
        reading(
            i, day(n, date(2023, 1, 15)), mean, mean + 4, mean - 4, rng.exponential(2)
        )
        for n in range(730)
        for i, baseline in ((1, 28), (2, 5 - 15 * np.cos(2 * np.pi * n / 365)))
        for mean in [rng.normal(baseline, 1)]
    ]
    cases = [
        ("Alder", january, 28.0, 32.0, 1.0, None),
        ("Birch", january, -10.0, -6.0, 1.0, None),
        ("Birch", july, 20.0, 24.0, 1.0, None),
        ("Birch", july, -10.0, -6.0, 1.0, "mean_temp"),
        ("Alder", july, 28.0, 39.0, 1.0, "max_above_mean"),
        ("Alder", july, 28.0, 32.0, 900.0, "rainfall"),
        ("New", july, 20.0, 24.0, 1.0, None),
        ("New", july, 200.0, 204.0, 1.0, "mean_temp"),
    ]
    records = [
        record(seq, reading_date, mean, high, mean - 4, rain, name)
        for seq, (name, reading_date, mean, high, rain, _) in enumerate(cases)
    ]
    scores = outlier_scores.score_records(
        frame(spark, "raw_records", records * 2),
        frame(spark, "cities", [city(1, "Alder"), city(2, "Birch"), city(3, "New")]),
        outlier_scores.fit_baselines(frame(spark, "readings", history)),
    )
    flagged = scores.selectExpr(
        "ingest_seq", "if(is_outlier, oddest_aspect, NULL) AS aspect"
    )
    assert collect_rows(flagged) == [(seq, case[-1]) for seq, case in enumerate(cases)]
