"""Test data quality rules, rounding and date handling against hand-computed cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.functions.dates import load_window, real_date
from skyledger.functions.numbers import round_to_decimal, exact_mean, overflows
from skyledger.operators.copies import deduplicate_by_seq
from skyledger.operators.validation import flag_outliers, validate
from skyledger.schemas import RAINFALL, TEMPERATURE
from tests.builders import day, frame, record, collect_rows

# (max temperature, min temperature, mean temperature, rainfall, rejection reason, warning kind)
CASES = [
    (30.7, 23.1, 27.2, 2.7, None, None),
    (None, None, 27.0, -1.0, "missing value for temp_max_c", None),
    (45.0, None, 27.0, 0.0, "missing value for temp_min_c", None),
    (30.0, 23.0, float("nan"), 0.0, "missing value for temp_mean_c", None),
    (30.0, 23.0, 27.0, float("inf"), "missing value for rainfall_mm", None),
    (25.0, 26.0, 25.5, -1.0, "temp_min_c (26.0) > temp_max_c (25.0)", None),
    (30.0, 23.0, 27.0, -0.04, "negative rainfall_mm (-0.04)", None),
    (30.01, 30.04, 30.0, 0.0, "temp_min_c (30.04) > temp_max_c (30.01)", None),
    (25.0, 25.0, 25.0, -0.0, None, None),
    (40.0, 23.0, 99.0, 0.0, None, None),
    (15.0, 5.0, 10.0, 0.0, None, None),
    (40.04, 23.0, 27.25, 0.0, None, "high"),
    (14.9, 10.0, 12.0, 0.0, None, "low"),
]


@pytest.fixture
def cases(spark):
    rows = [
        record(seq, day(0), mean, high, low, rain)
        for seq, (high, low, mean, rain, _, _) in enumerate(CASES)
    ]
    return frame(spark, "raw_records", rows)


def test_validate_reports_first_failed_rule_using_unrounded_values(cases):
    expected = [
        (seq, reason is None, reason) for seq, (*_, reason, _) in enumerate(CASES)
    ]
    assert collect_rows(validate(cases), "ingest_seq", "is_valid", "reason") == expected


def test_only_valid_records_outside_thresholds_are_flagged(cases):
    expected = [(seq, kind) for seq, (*_, kind) in enumerate(CASES) if kind]
    assert collect_rows(flag_outliers(cases), "ingest_seq", "kind") == expected
    assert collect_rows(flag_outliers(cases, low=0, high=40), "message") == [
        ("WARNING: Alder 2026-07-01: unusually high temp_max_c (40.04)",)
    ]


def test_doubles_round_as_decimal_literals_and_overflow_only_when_out_of_range(spark):
    rounded = {
        -999.95: None,
        -0.05: -0.1,
        27.15: 27.2,
        27.25: 27.3,
        999.9499999999999: 999.9,
    }
    df = spark.range(1).select(F.explode(F.lit(list(rounded))).alias("x"))
    result = df.select(
        "x", round_to_decimal("x", TEMPERATURE), overflows({"x": TEMPERATURE})
    )
    assert collect_rows(result.toDF("x", "y", "over")) == [
        (x, y, y is None) for x, y in rounded.items()
    ]


def test_exact_mean_avoids_double_rounding(spark):
    rain = spark.range(10_001).selectExpr(
        "CAST(if(id < 5000, 0.1, 0) AS decimal(6, 1)) AS mm"
    )
    assert collect_rows(rain.select(exact_mean("mm", RAINFALL).alias("mean"))) == [
        (0.0,)
    ]


def test_real_date_accepts_only_valid_iso_dates(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09\n",
        "",
    ]
    df = spark.range(1).select(F.explode(F.lit(valid + invalid)).alias("text"))
    assert collect_rows(df.filter(real_date(F.col("text")).isNotNull())) == [
        (text,) for text in valid
    ]


def test_deduplication_preserves_negative_zero(spark):
    duplicates = frame(spark, "raw_records", [record(1, day(0), mean=-0.0)] * 3)
    assert (
        str(collect_rows(deduplicate_by_seq(duplicates), "temp_mean_c")) == "[(-0.0,)]"
    )


def test_load_window_ends_yesterday():
    assert load_window(date(2026, 7, 9)) == (date(2026, 7, 8), date(2026, 7, 8))
    assert load_window(date(2026, 7, 9), 60) == (date(2026, 5, 10), date(2026, 7, 8))
    with pytest.raises(ValueError, match="at least one day"):
        load_window(date(2026, 7, 9), 0)
