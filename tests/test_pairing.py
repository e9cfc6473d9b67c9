"""Test time series alignment between neighbouring cities and the data it shuffles."""

import re

import pytest

from skyledger.models import homogenization
from skyledger.operators import pairing
from skyledger.sources.scratch import materialize
from tests.builders import city, day, frame, reading, collect_rows


@pytest.mark.parametrize("tile_cities", [1, 2, 100])
def test_common_days_are_independent_of_tile_size(spark, tile_cities):
    city_days = {
        0: range(0, 1200, 3),
        1: range(400, 1100, 2),
        2: range(5),
        3: range(1190, 1200),
        4: [],
    }
    temp_tenths = {
        (n, d): d % 90 - 30 * n for n, days in city_days.items() for d in days
    }
    rows = [reading(n, day(d), mean / 10) for (n, d), mean in temp_tenths.items()]
    cities = frame(spark, "cities", [city(n, longitude=n // 2) for n in city_days])
    id_pairs = [(0, 1), (1, 0), (0, 2), (3, 0), (2, 3), (1, 4), (4, 0)]
    pairs = spark.createDataFrame(id_pairs, "city_id bigint, neighbour_id bigint")
    actual = pairing.common_days(
        pairing.with_tiles(pairs, cities, tile_cities),
        pairing.pack_series(frame(spark, "readings", rows)),
    )
    assert collect_rows(
        actual, *pairs.columns, "reading_date", "own", "other"
    ) == sorted(
        (
            city_id,
            neighbour_id,
            day(d),
            temp_tenths[city_id, d],
            temp_tenths[neighbour_id, d],
        )
        for city_id, neighbour_id in id_pairs
        for d in city_days[city_id]
        if d in city_days[neighbour_id]
    )


def test_find_shifts_does_not_shuffle_per_pair_series_or_differences(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        reading(n, day(d), 20 + 3 * (n == 0 and d > 149))
        for n in range(4)
        for d in range(300)
    ]
    cities = frame(session, "cities", [city(n, longitude=n / 100) for n in range(4)])
    plans = []

    def explain_and_materialize(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(homogenization, "materialize", explain_and_materialize)
    shifts = homogenization.find_shifts(frame(session, "readings", rows), cities)
    assert collect_rows(explain_and_materialize(shifts)) == [(0, day(150), 3.0, 3)]
    neighbour_plan, step_detection_plan, shift_date_plan = plans
    assert "days#" not in neighbour_plan
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", step_detection_plan + shift_date_plan
    )
    series_inputs = [columns for columns in shuffle_inputs if "days#" in columns]
    assert series_inputs and not any(
        "neighbour_id#" in columns for columns in series_inputs
    )
    assert not any(
        re.search("month#|reading_date#", columns) for columns in shuffle_inputs
    )
