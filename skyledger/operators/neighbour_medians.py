"""Compute the exact median of neighbouring cities' mean temperatures for each city and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import tenths
from skyledger.operators.kernels import middle_values
from skyledger.operators.neighbourhoods import Neighbourhoods
from skyledger.operators.ranking import with_range_buckets
from skyledger.sources.scratch import materialize, materialize_all

CITIES_PER_GROUP = 256
COUNTS_PER_CHUNK = 2_000_000
_MAX_DAYS_PER_CHUNK = 64


def neighbour_medians(
    readings: DataFrame,
    neighbourhoods: Neighbourhoods,
    cities_per_group: int = CITIES_PER_GROUP,
    counts_per_chunk: int = COUNTS_PER_CHUNK,
) -> DataFrame:
    """Return each non-null mean temperature with ``n_neighbours`` and the neighbours' median.

    Readings with no neighbouring value on the same date are dropped.

    Values are pre-aggregated into a histogram per block and date, reducing a dense area to one row
    per distinct temperature. Nearby cities are assigned to small groups, and each group receives
    the histograms in its range once, in chunks of days. City pairs are never materialized.
    Denser groups get fewer days per chunk, which limits a chunk to about ``counts_per_chunk``
    histogram rows unless a single day exceeds that.
    """
    temperatures = readings.filter("temp_mean_c IS NOT NULL").select(
        "city_id",
        F.expr("unix_date(reading_date) AS day"),
        tenths("temp_mean_c").alias("value"),
    )
    city_groups = _assign_groups(neighbourhoods.placed, cities_per_group)
    blocks_in_range = city_groups.join(neighbourhoods.in_range, "site")
    membership, block_groups = materialize_all(
        neighbourhoods.placed.join(neighbourhoods.members, "site").select(
            "city_id", "block"
        ),
        blocks_in_range.select("block", "group").distinct(),
    )
    chunk_lengths = materialize(
        _chunk_lengths(membership, block_groups, counts_per_chunk)
    )

    def assign_chunks(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
        joined = df.join(groups.join(chunk_lengths, "group"), join_key)
        return joined.withColumn("chunk", F.expr("day DIV n_days")).drop("n_days")

    histograms = (
        temperatures.join(membership, "city_id")
        .groupBy("block", "day", "value")
        .count()
    )
    query_rows = assign_chunks(temperatures, city_groups.drop("site"), "city_id")
    kernel_input = query_rows.unionByName(
        assign_chunks(histograms, block_groups, "block"), allowMissingColumns=True
    )
    return (
        blocks_in_range.join(
            query_rows.select("city_id", "chunk").distinct(), "city_id"
        )
        .select("group", "chunk", "city_id", "block")
        .toDF("seeing_group", "seeing_chunk", "seeing_city", "seen_block")
        .groupBy("seeing_group", "seeing_chunk")
        .cogroup(kernel_input.groupBy("group", "chunk"))
        .applyInArrow(
            middle_values, "city_id long, day int, value long, n long, middles long"
        )
        .filter("n > 0")
        .selectExpr(
            "city_id",
            "date_from_unix_date(day) AS reading_date",
            "CAST(value * 0.1 AS decimal(4, 1)) AS temp_mean_c",
            "n AS n_neighbours",
            "CAST(middles * 0.05 AS decimal(5, 2)) AS neighbour_median_c",
        )
    )


def _chunk_lengths(
    membership: DataFrame, block_groups: DataFrame, counts_per_chunk: int
) -> DataFrame:
    """Compute the chunk length ``n_days`` for each ``group``.

    A block contributes at most one histogram row per city per day.
    """
    n_days_sql = f"greatest(least({counts_per_chunk} DIV sum(count), {_MAX_DAYS_PER_CHUNK}), 1) AS n_days"
    block_sizes = membership.groupBy("block").count()
    return (
        block_groups.join(block_sizes, "block").groupBy("group").agg(F.expr(n_days_sql))
    )


def _assign_groups(points: DataFrame, group_size: int) -> DataFrame:
    """Assign each city a ``group`` of at most ``group_size`` cities, by ``site`` in Z-order."""
    row_number = F.row_number().over(
        Window.partitionBy("band").orderBy("site", "city_id")
    )
    return (
        with_range_buckets(points.select("city_id", "site"), "site", "city_id")
        .withColumn("nth", row_number)
        .selectExpr(
            "city_id",
            "site",
            f"shiftleft(bigint(band), 32) + nth DIV {group_size} AS group",
        )
    )
