"""Compare spatial reports with brute-force results for dense, co-located and isolated cities."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.analytics import geography
from skyledger.functions.globe import to_cartesian_points
from skyledger.operators.clusters import with_cluster
from skyledger.operators.neighbour_medians import neighbour_medians
from skyledger.operators.neighbourhoods import find_neighbourhoods
from skyledger.sources.tables import Tables
from skyledger.sql import load_statement
from tests.builders import city, day, frame, reading, collect_rows, write_tables
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(11)

    def make_cluster(
        count: int, latitude: float, longitude: float, span: float
    ) -> list[tuple]:
        return [
            (
                latitude + rng.random() * span,
                (longitude + rng.random() * span + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    coordinates = [
        *make_cluster(150, 10, 20, 0),
        *make_cluster(120, 10.2, 20, 0.001),
        *make_cluster(250, -0.4, 179.6, 0.8),
        *make_cluster(60, 40, 0, 0.02),
        *make_cluster(
            60, 40.243, 0, 0.02
        ),  # Linked to the previous cluster only at its boundary
        *make_cluster(
            60, 40.49, 0, 0.02
        ),  # Just beyond linking distance of the previous cluster
        *[(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)],
        *[(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)],
    ]
    rng.shuffle(coordinates)
    readings = [
        reading(i, day(n), rng.gauss(20, 3), rain=rng.choice([0, 0, 20, 31.5]))
        for i in range(len(coordinates))
        for n in (0, 1, 3)
    ]
    cities = [city(i, None, *lat_lon) for i, lat_lon in enumerate(coordinates)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), cities=cities, readings=readings
    )


@pytest.mark.parametrize(
    "name", ["nearest_cities", "neighbour_outliers", "city_regions", "rain_systems"]
)
def test_report_matches_brute_force(spark, crowded_dir, name):
    result = getattr(geography, name)(spark, crowded_dir)
    assert_matches_sql(result, load_statement("analytics", name), crowded_dir)


def test_blocks_cover_each_neighbour_exactly_once(spark, crowded_dir):
    neighbourhoods = find_neighbourhoods(
        Tables(spark, crowded_dir).cities, 50, small_cell=4
    )
    expected_sql = f"""
        SELECT city_id, neighbour_id
        FROM ({load_statement("operators", "city_distances")})
        WHERE distance_km <= 50 AND city_id < neighbour_id"""
    assert_matches_sql(neighbourhoods.city_pairs(), expected_sql, crowded_dir)


def test_medians_are_independent_of_group_and_chunk_size(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    neighbourhoods = find_neighbourhoods(tables.cities, 50)
    small_groups = neighbour_medians(
        tables.readings, neighbourhoods, cities_per_group=2
    )
    small_chunks = neighbour_medians(
        tables.readings, neighbourhoods, cities_per_group=2, counts_per_chunk=9
    )
    expected = collect_rows(neighbour_medians(tables.readings, neighbourhoods))
    assert collect_rows(small_groups) == expected
    assert collect_rows(small_chunks) == expected


def test_dense_cluster_avoids_pairwise_expansion(spark):
    cities = [
        city(i, None, 10 + i // 50 / 1000, 20 + i % 50 / 1000) for i in range(2500)
    ]
    neighbourhoods = find_neighbourhoods(frame(spark, "cities", cities), 50)
    assert neighbourhoods.in_range.count() <= 8 * len(cities)


def test_chain_around_equator_forms_one_cluster(spark):
    cities = [city(i, None, 0, i / 5 - 180) for i in range(1800)] + [
        city(-1, None, 0.3, 0)
    ]
    points = to_cartesian_points(frame(spark, "cities", cities)).withColumn(
        "day", F.lit(0)
    )
    assert collect_rows(
        with_cluster(points, 25).groupBy("cluster").count(), "count"
    ) == [(1,), (1800,)]


def test_finds_nearest_city_at_antipode(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, cities=[city(1, None, 30, 10), city(2, None, -30, -170)]
    )
    half_circumference_km = pytest.approx(20015.086796)
    assert collect_rows(geography.nearest_cities(spark, data_dir)) == [
        (1, 1, 2, half_circumference_km),
        (2, 1, 1, half_circumference_km),
    ]
