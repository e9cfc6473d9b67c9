"""Boundary tests for reports, with hand-computed cases on both sides of each threshold."""

import math
from datetime import date, timedelta

import pytest

from skyledger.analytics import climate, completeness, quality, responses, runs, trends
from skyledger.models.return_levels import fit_return_levels
from skyledger.models.smoothing import smooth
from skyledger.operators.validation import flag_outliers
from skyledger.session import setting
from tests.builders import (
    NOW,
    body,
    city,
    day,
    frame,
    reading,
    record,
    response,
    collect_rows,
)


@pytest.fixture
def series(spark):
    """Return a factory that builds city 1 readings from one measure's values by day offset."""

    def build_readings(measure: str, values: dict, start: date = day(0)):
        rows = [
            reading(1, day(n, start), **{measure: value}) for n, value in values.items()
        ]
        return frame(spark, "readings", rows)

    return build_readings


@pytest.fixture
def alder(spark):
    return frame(spark, "cities", [city(1, "Alder")])


def test_run_is_stuck_only_after_more_than_one_hour(spark):
    ages = [timedelta(hours=1), timedelta(hours=1, microseconds=1)]
    run_log = [
        (n, NOW - age, None, "running", None, None) for n, age in enumerate(ages)
    ]
    stuck_runs = runs.find_stuck_runs(frame(spark, "load_runs", run_log), NOW)
    assert collect_rows(stuck_runs, "run_id", "age_seconds") == [(1, 3600)]


def test_imputes_gaps_of_at_most_seven_days(series):
    imputed = completeness.impute_daily_temperatures(
        series("mean", {0: 10.0, 8: 18.0, 17: 0.0})
    )
    means = [mean for _, mean in collect_rows(imputed, "reading_date", "temp_mean_c")]
    assert means == [*range(10, 19), *[None] * 8, 0]


def test_gaps_and_coverage_extend_to_latest_date_across_cities(spark, alder):
    rows = [
        reading(1, day(0)),
        reading(1, day(1), None),
        reading(1, day(3)),
        reading(2, day(4)),
    ]
    readings = frame(spark, "readings", rows)
    assert collect_rows(completeness.find_gaps(readings)) == [
        (1, day(2), day(2), 1, False),
        (1, day(4), day(4), 1, True),
    ]
    coverage = completeness.compute_coverage(readings, alder)
    assert collect_rows(coverage, "n_complete", "days_behind", "coverage") == [
        (2, 1, 0.4)
    ]


def test_gap_request_spans_at_most_sixty_days(series, alder):
    means = {n: None if n in (1, 60, 61) else 20.0 for n in range(63)}
    plan = completeness.plan_gap_requests(series("mean", means), alder)
    assert collect_rows(plan, "start_date", "end_date", "n_needed") == [
        (day(1), day(60), 2),
        (day(61), day(61), 1),
    ]


def test_flatline_requires_five_consecutive_equal_values(series):
    flatlines = completeness.find_flatlines(
        series("mean", {n: float(n < 4) for n in range(9)})
    )
    assert collect_rows(flatlines, "start_date", "n_days") == [(day(4), 5)]


def test_heat_wave_requires_three_days_strictly_above_percentile(series):
    highs = {n: 31.0 if n in (3, 4, 10, 11, 12) else 30.0 for n in range(50)}
    heat_waves = climate.find_heat_waves(series("high", highs))
    assert collect_rows(heat_waves, "start_date", "n_days", "excess_c") == [
        (day(10), 3, 3.0)
    ]


def test_rain_reports_use_one_mm_wet_day_threshold_and_calendar_periods(series, alder):
    rain = series(
        "rain", {0: 0.9, 1: 1.0, 2: 19.9, 4: 20.0, 6: 0.0}, date(2025, 12, 30)
    )
    spells = climate.find_rain_spells(rain).filter("kind = 'wet'")
    assert collect_rows(spells, "n_days", "is_longest") == [(1, False), (2, True)]
    periods = dict(
        collect_rows(climate.summarize_periods(rain, alder), "period", "n_wet_days")
    )
    assert periods == {"2025-12": 1, "2025": 1, "2026-01": 2, "2026": 2, "all": 3}
    indices = climate.count_extremes(rain).filter("year = 2026")
    assert collect_rows(indices, "n_very_heavy_rain_days", "wettest_5_days_mm") == [
        (1, 41.8)
    ]


def test_outlier_requires_score_above_five_and_at_least_twenty_values(series):
    means = dict(enumerate([19.0, 21.0] * 8 + [15.0, 25.1, 20.0, 20.0]))
    for n_values, expected in ((20, [(25.1,)]), (19, [])):
        scored = climate.score_anomalies(
            series("mean", {n: means[n] for n in range(n_values)})
        )
        assert collect_rows(scored.filter("is_outlier"), "temp_mean_c") == expected


def test_last_panel_is_padded_with_nulls(spark):
    cities = frame(spark, "cities", [city(n) for n in range(1, 6)])
    readings = frame(spark, "readings", [reading(n, day(0), n) for n in (4, 5)])
    assert collect_rows(
        trends.pivot_panels(readings, cities), "panel", "city_4", "avg_1", "avg_4"
    ) == [
        (0, "City 4", None, 4.0),
        (1, None, 5.0, None),
    ]


def test_flags_names_over_fifty_characters_rounding_overflow_and_duplicate_keys(
    spark, alder
):
    city_config = frame(
        spark, "city_config", [(n, "x" * n, 0.0, 0.0) for n in (50, 51)]
    )
    records = [
        record(1, day(0), high=999.94),
        record(2, day(1), high=999.95),
        record(3, day(0)),
    ]
    violations = quality.find_violations(
        city_config, frame(spark, "raw_records", records), alder
    )
    assert collect_rows(violations, "row_id", "rule") == [
        (2, "measure_overflow"),
        (3, "key_repeated"),
        (51, "name_too_long"),
    ]


def test_smoothing_keeps_state_across_batches_and_resets_per_city(spark):
    means = [(1, 0, 10.0), (1, 1, 20.0), (1, 5, 10.0), (2, 0, 5.0), (2, 1, 5.0)]
    readings = frame(
        spark, "readings", [reading(i, day(n), mean) for i, n, mean in means]
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        smoothed = collect_rows(smooth(readings))
    assert [row[2] for row in smoothed] == pytest.approx([10, 13, 12.31, 5, 5])
    assert [row[3] for row in smoothed] == pytest.approx([10, 13.3, 12.511, 5, 5])


def test_return_levels_require_three_years_with_at_least_300_days_each(spark):
    years = [(1, 300), (2, 300), (3, 300), (4, 299)]
    rows = [
        reading(city_id, day(n, date(2020 + year, 1, 1)), rain=10.0 * year)
        for city_id in (1, 2)
        for year, n_days in years[city_id - 1 :]
        for n in range(n_days)
    ]
    fits = fit_return_levels(frame(spark, "readings", rows))
    expected_scale = pytest.approx(10 * math.sqrt(6) / math.pi)
    assert collect_rows(fits, "city_id", "n_years", "scale_mm") == [
        (1, 3, expected_scale)
    ]


def test_request_is_retried_only_if_no_attempt_succeeded(spark):
    attempts = [
        response(1, body({}), status=399),
        response(2, None, status=None),
        *[response(3, body({}), status=400, when=day(1))] * 2,
    ]
    plan = responses.find_unfulfilled_requests(frame(spark, "api_payloads", attempts))
    assert collect_rows(plan, "start_date", "n_attempts") == [(day(1), 1)]


def test_outlier_messages_use_shortest_float_representation(spark):
    records = [
        record(n, day(0), high=high) for n, high in enumerate([40.04, 2e23, 1.25e15])
    ]
    messages = collect_rows(
        flag_outliers(frame(spark, "raw_records", records)), "ingest_seq", "message"
    )
    assert [text.split()[-1] for _, text in messages] == [
        "(40.04)",
        "(2.0E23)",
        "(1.25E15)",
    ]
