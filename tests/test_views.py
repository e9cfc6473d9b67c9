"""Tests for the four analytics SQL views and their chart exports against hand-computed values."""

import pyarrow.parquet as pq
import pytest

from skyledger.analytics import rankings, trends
from skyledger.analytics.views import publish_views
from skyledger.plans.charts import export_charts
from tests.builders import city, day, reading, collect_rows, write_tables

CITY_NAMES = {1: "Willow", 2: "St. Elm", 3: "Pine", 4: "Fir", 5: "Unread"}

# City ID, day offset, max temp, mean temp, rain; then expected moving average, previous mean, change.
SERIES = [
    (4, 0, None, None, None, None, None, None),
    (3, 0, 30.0, 27.0, 5.0, 27.0, None, None),
    (3, 1, None, None, None, 27.0, 27.0, None),
    (3, 2, 29.0, 26.0, 0.0, 26.5, None, None),
    (2, 0, 34.0, 28.0, 30.0, 28.0, None, None),
    (1, 0, 31.0, 27.0, 0.0, 27.0, None, None),
    (1, 1, 33.0, 27.1, 2.5, 27.1, 27.0, 0.1),
    (1, 2, 31.5, 27.1, 10.0, 27.1, 27.1, 0.0),
    (1, 3, 30.0, 26.4, 10.0, 26.9, 27.1, -0.7),
    (1, 4, 33.0, 28.0, 0.0, 27.1, 26.4, 1.6),
    (1, 5, 32.0, 27.5, 1.5, 27.2, 28.0, -0.5),
    (1, 6, 31.0, 26.9, 0.0, 27.1, 27.5, -0.6),
    (1, 8, 32.5, 29.0, 6.0, 27.4, 26.9, 2.1),
]


@pytest.fixture
def folder(spark, tmp_path):
    readings = [
        reading(i, day(n), mean, high, rain=rain)
        for i, n, high, mean, rain, *_ in SERIES
    ]
    cities = [city(city_id, name) for city_id, name in CITY_NAMES.items()]
    tables_dir = write_tables(tmp_path / "tables", cities=cities, readings=readings)
    publish_views(spark, tables_dir)
    return tables_dir


def test_time_series_views_use_row_based_windows_and_are_sorted(spark, folder):
    assert collect_rows(spark.table("v_moving_avg_temp"), ordered=True) == [
        (CITY_NAMES[i], day(n), mean, moving_avg)
        for i, n, _, mean, _, moving_avg, _, _ in SERIES
    ]
    assert collect_rows(spark.table("v_day_over_day_change"), ordered=True) == [
        (CITY_NAMES[i], day(n), mean, prev_mean, change)
        for i, n, _, mean, _, _, prev_mean, change in SERIES
    ]


def test_rainfall_ranking_puts_nulls_first_and_skips_ranks_after_ties(spark, folder):
    expected = [
        ("Fir", None, None, 1),
        ("St. Elm", 30.0, 30.0, 2),
        ("Willow", 30.0, 3.8, 2),
        ("Pine", 5.0, 2.5, 4),
    ]
    assert (
        collect_rows(spark.table("v_city_rainfall_ranking"), ordered=True) == expected
    )
    reversed_df = rankings.city_rainfall_ranking(spark, folder, reverse=True)
    assert collect_rows(reversed_df, ordered=True) == expected[::-1]


def test_extremes_break_ties_by_earliest_date(spark, folder):
    assert collect_rows(spark.table("v_extremes_per_city"), ordered=True) == [
        ("Fir", None, None, None, None),
        ("Pine", 30.0, day(0), 5.0, day(0)),
        ("St. Elm", 34.0, day(0), 30.0, day(0)),
        ("Willow", 33.0, day(1), 10.0, day(2)),
    ]


def test_zero_change_is_classified_as_cooling(spark, folder):
    directions = collect_rows(
        trends.change_direction(spark, folder, "Willow"), "direction"
    )
    assert directions == [("cooling",)] * 4 + [("warming",)] * 3


def test_selected_cities_are_pivoted_to_columns(spark, folder):
    pivoted_df = trends.pivot_cities(
        spark.table("v_moving_avg_temp"), ["St. Elm", "Pine"]
    )
    assert pivoted_df.columns == ["reading_date", "St. Elm", "Pine"]
    assert collect_rows(pivoted_df, ordered=True) == [
        (day(0), 28.0, 27.0),
        (day(1), None, 27.0),
        (day(2), None, 26.5),
    ]


def test_chart_export_is_in_plot_order_and_overwrites_previous_export(
    spark, folder, tmp_path
):
    def read_city_names(chart: str) -> list[str]:
        return pq.read_table(tmp_path / "charts" / chart)["city_name"].to_pylist()

    export_charts(spark, folder, str(tmp_path / "charts"))
    assert read_city_names("day_over_day_change") == ["Willow"] * 7

    export_charts(spark, folder, str(tmp_path / "charts"), "St. Elm")
    assert read_city_names("day_over_day_change") == []
    assert (
        read_city_names("moving_avg_temp")
        == ["Pine"] * 3 + ["St. Elm"] + ["Willow"] * 8
    )
    assert read_city_names("rainfall_ranking") == ["St. Elm", "Willow", "Pine"]
    assert read_city_names("extremes_per_city") == sorted(
        ["Pine", "St. Elm", "Willow"] * 2
    )
