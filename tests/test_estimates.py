"""Compare sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest

from skyledger.analytics import estimates
from skyledger.schemas import MEASURES
from skyledger.sources.tables import Tables
from tests.builders import collect_rows


@pytest.fixture(params=["sample", "awkward"])
def tables(request, spark, data_root, awkward_dir):
    return Tables(
        spark, awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")
    )


def test_quantile_rank_error_is_within_tolerance(tables):
    readings = tables.readings.toPandas()
    readings["month"] = [
        reading_date.replace(day=1) for reading_date in readings.reading_date
    ]
    groups = (
        readings.melt("month", MEASURES).dropna().groupby(["month", "variable"]).value
    )
    actual = collect_rows(estimates.estimate_quantiles(tables.readings.repartition(7)))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in groups
    ]
    for month, measure, _, *quantiles in actual:
        values = groups.get_group((month, measure)).to_numpy(float)
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            assert np.mean(values < estimate) <= probability + 0.002
            assert np.mean(values <= estimate) >= probability - 0.002


def test_distinct_counts_are_within_five_percent(tables):
    records = tables.raw_records.toPandas().dropna(subset=["city_name", "reading_date"])
    period_records = pd.concat(
        records.assign(period=records.fetched_at.dt.strftime(pattern))
        for pattern in ("%Y-%m-%d", "%Y-%m", "all")
    )
    assert collect_rows(estimates.estimate_coverage(tables.raw_records)) == [
        (
            period,
            len(rows),
            pytest.approx(rows.city_name.nunique(), rel=0.05),
            pytest.approx(
                len(rows.drop_duplicates(["city_name", "reading_date"])), rel=0.05
            ),
        )
        for period, rows in period_records.groupby("period")
    ]


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 400 = 0 THEN 'at the limit' WHEN id % 520 = 1 THEN 'below it'
                   WHEN id % 4 = 2 THEN 'flood' ELSE string(id) END"""
    records = spark.range(400_000, numPartitions=5).selectExpr(
        f"{name_expr} AS city_name"
    )
    assert collect_rows(estimates.estimate_frequent_names(records)) == [
        ("at the limit", pytest.approx(1000, abs=88), 400_000),
        ("flood", pytest.approx(100_000, abs=88), 400_000),
    ]
