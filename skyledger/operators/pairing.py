"""Select neighbours by data availability and align each city pair's temperatures by date."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import globe
from skyledger.functions.numbers import tenths
from skyledger.operators.nearest import (
    WHOLE_METRES,
    nearest_neighbours,
    neighbours_within,
)
from skyledger.operators.ranking import with_row_index
from skyledger.session import spread
from skyledger.sources.scratch import materialize, materialize_all

MONTH_NUMBER = "year(reading_date) * 12 + month(reading_date)"
DAY_BIT = "shiftleft(1, day(reading_date) - 1)"

_CHUNK_DAYS = 512
_TILE_CITIES = 32
_WIDE_TILE_CITIES = 128
_PAIRS_PER_TASK = 20_000
_EXPANSION_FACTOR = 4


def find_nearest_matches(
    queries: DataFrame,
    cities: DataFrame,
    match_fn: Callable[[DataFrame, DataFrame], DataFrame],
    k: int,
    max_km: float,
) -> DataFrame:
    """Return each query's matches from the ``k`` nearest matching cities within ``max_km``.

    A query is a ``city_id`` plus any other keys, such as a date. ``match_fn(pairs, queries)``
    returns a row for each query and each pair ``city_id, neighbour_id, distance_km`` that
    satisfies it. The search starts with a few nearest neighbours, then expands the radius up to
    ``max_km``, only for queries that still have fewer than ``k`` matches.

    The number of candidate pairs grows with city density, so ``match_fn`` should use only the
    calendar bitmaps. Compare the time series afterwards, for the selected pairs.
    """
    key_cols = queries.columns
    initial_k = _EXPANSION_FACTOR * k
    distance_window = Window.partitionBy(key_cols).orderBy(
        F.expr(WHOLE_METRES), "neighbour_id"
    )
    queries, pairs = materialize_all(
        queries, nearest_neighbours(cities, initial_k).drop("place")
    )
    search_radii = pairs.groupBy("city_id").agg(
        F.expr(f"if(count(*) < {initial_k}, {max_km}D, max(distance_km)) AS radius_km")
    )
    pairs = pairs.join(queries, "city_id", "left_semi")
    result_dfs = []
    while True:
        matches = match_fn(pairs.filter(F.col("distance_km") <= max_km), queries)
        matches = matches.withColumn("nth", F.row_number().over(distance_window))
        matches = materialize(matches.filter(f"nth <= {k}"))
        expandable_radii = search_radii.filter(F.col("radius_km") < max_km)
        incomplete_queries = queries.join(
            matches.filter(f"nth = {k}"), key_cols, "left_anti"
        )
        queries = materialize(
            incomplete_queries.join(expandable_radii, "city_id", "left_semi")
        )
        result_dfs.append(
            matches.join(queries, key_cols, "left_anti").drop("nth", "distance_km")
        )
        if queries.isEmpty():
            return reduce(DataFrame.unionByName, result_dfs)
        next_radius_sql = (
            f"least({_EXPANSION_FACTOR} * radius_km + 1, {max_km}D) AS radius_km"
        )
        pending_radii = expandable_radii.join(queries, "city_id", "left_semi")
        search_radii = materialize(pending_radii.selectExpr("city_id", next_radius_sql))
        pairs = neighbours_within(cities, search_radii)


def pack_calendars(readings: DataFrame) -> DataFrame:
    """Build each city's ``calendar``: a map of absolute month to a bitmap of days with a mean."""
    return materialize(
        readings.filter("temp_mean_c IS NOT NULL AND reading_date IS NOT NULL")
        .groupBy("city_id", F.expr(f"{MONTH_NUMBER} AS month"))
        .agg(F.expr(f"bit_or({DAY_BIT}) AS days"))
        .groupBy("city_id")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(month, days)))) AS calendar"
            )
        )
    )


def with_calendars(pairs: DataFrame, calendars: DataFrame) -> DataFrame:
    """Add the city's ``calendar`` and the neighbour's ``other_calendar`` to each pair.

    The result is partitioned by city, so it can be joined to the queries without another shuffle.
    """
    neighbour_calendars = calendars.toDF("neighbour_id", "other_calendar")
    return spread(pairs.join(neighbour_calendars, "neighbour_id"), "city_id").join(
        calendars, "city_id"
    )


def n_common_days(month: str) -> str:
    """Return SQL that counts the days of a month present in both calendars of a pair."""
    intersection_sql = (
        f"try_element_at(calendar, {month}) & try_element_at(other_calendar, {month})"
    )
    return f"nvl(bit_count({intersection_sql}), 0)"


def with_tiles(
    pairs: DataFrame, cities: DataFrame, cities_per_tile: int = _WIDE_TILE_CITIES
) -> DataFrame:
    """Add the city's ``tile`` to each pair. Tiles group nearby cities sharing most neighbours."""
    points = globe.to_cartesian_points(cities).dropDuplicates(["city_id"])
    return materialize(pairs.join(_assign_tiles(points, cities_per_tile), "city_id"))


def common_days(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Return a row per pair ``city_id, neighbour_id`` and date where both have a mean temperature.

    The means are returned as ``own`` and ``other``, in tenths of a degree. ``pairs`` must come
    from ``with_tiles``. Each packed series is shuffled once per tile that needs it, regardless of
    how many pairs use it. The result is partitioned by ``tile``, so aggregations and windows whose
    key includes it need no shuffle.
    """
    n_tasks = pairs.count() // _PAIRS_PER_TASK
    required_cities = pairs.selectExpr(
        "tile", "explode(array(city_id, neighbour_id)) AS city_id"
    ).distinct()
    tile_series = _collect_series_by_tile(
        spread(series.join(required_cities, "city_id"), "tile", min_tasks=n_tasks)
    )
    # Use a generator so the map lookups run once per chunk instead of once per exploded day.
    lookups_sql = (
        "struct(try_element_at(series, city_id), try_element_at(series, neighbour_id))"
    )
    paired_series = (
        spread(pairs, "tile", min_tasks=n_tasks)
        .join(tile_series.hint("merge"), "tile")
        .selectExpr(
            *pairs.columns,
            "first_day",
            f"inline(array({lookups_sql})) AS (days, other_days)",
        )
    )
    return _unpack(paired_series.filter("other_days IS NOT NULL"), pairs.columns)


def common_days_by_tiles(
    pairs: DataFrame, series: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute ``common_days`` for cities that may each appear in a very large number of pairs.

    ``points`` provides each city's ``site``, used to group nearby cities into tiles. A series is
    then shuffled once per tile pair instead of once per city pair, at a similar cost per tile pair.
    """
    city_tiles = materialize(_assign_tiles(points, _TILE_CITIES))
    tile_series = _collect_series_by_tile(series.join(city_tiles, "city_id"))
    tile_pairs = (
        pairs.join(city_tiles, "city_id")
        .join(city_tiles.toDF("neighbour_id", "other_tile"), "neighbour_id")
        .groupBy("tile", "other_tile")
        .agg(F.collect_list(F.struct(*pairs.columns)).alias("pairs"))
    )
    paired_series = (
        spread(tile_pairs, "other_tile", "tile")
        .join(tile_series, "tile")
        .join(
            tile_series.toDF("other_tile", "first_day", "other_series"),
            ["other_tile", "first_day"],
        )
        .selectExpr("first_day", "series", "other_series", "inline(pairs)")
        .withColumn("days", F.try_element_at("series", "city_id"))
        .withColumn("other_days", F.try_element_at("other_series", "neighbour_id"))
    )
    return _unpack(paired_series, pairs.columns)


def _assign_tiles(points: DataFrame, cities_per_tile: int) -> DataFrame:
    sort_keys = points.selectExpr("city_id", "struct(site, city_id) AS place")
    indexed = with_row_index(sort_keys, "place", "nth")
    return indexed.selectExpr("city_id", f"nth DIV {cities_per_tile} AS tile")


def _collect_series_by_tile(series: DataFrame) -> DataFrame:
    """Collect a ``series`` map, keyed by city, for each ``tile`` and chunk of days."""
    return series.groupBy("tile", "first_day").agg(
        F.expr("map_from_entries(collect_list(struct(city_id, days))) AS series")
    )


def _unpack(paired_series: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    return (
        paired_series.selectExpr(
            *passthrough_cols,
            "first_day",
            "other_days",
            "posexplode(days) AS (slot, own)",
        )
        .selectExpr(
            *passthrough_cols,
            "date_from_unix_date(first_day + slot) AS reading_date",
            "bigint(own)",
            "bigint(get(other_days, slot)) AS other",
        )
        .filter("own IS NOT NULL AND other IS NOT NULL")
    )


def pack_series(readings: DataFrame) -> DataFrame:
    """Pack means into a ``days`` array per city and chunk, indexed by offset from ``first_day``."""
    # Encode each day as one integer (slot in the high bits), which sorts much faster than a struct.
    slot = "(day >> 16)"
    prev_slot = "nvl(get(days, i - 1) >> 16, -1)"
    padded = f"array_append(array_repeat(int(NULL), {slot} - {prev_slot} - 1), day << 16 >> 16)"
    return materialize(
        readings.filter("temp_mean_c IS NOT NULL")
        .select(
            "city_id",
            F.expr(f"pmod(unix_date(reading_date), {_CHUNK_DAYS}) AS slot"),
            F.expr("unix_date(reading_date) - slot AS first_day"),
            tenths("temp_mean_c").cast("int").alias("tenths"),
        )
        .groupBy("city_id", "first_day")
        .agg(
            F.expr("sort_array(collect_list((slot << 16) | (tenths & 65535))) AS days")
        )
        .selectExpr(
            "city_id",
            "first_day",
            f"flatten(transform(days, (day, i) -> {padded})) days",
        )
    )
