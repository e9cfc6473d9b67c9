"""Add wind speed as a fifth measure, backfilled from responses that already include it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.dates import real_date
from skyledger.functions.numbers import round_to_decimal
from skyledger.operators.copies import latest_per_key
from skyledger.operators.loading import DELIVERY_KEY, RESPONSE_ORDER
from skyledger.operators.responses import HTTP_OK, with_daily
from skyledger.schemas import READING_KEY
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables

WIND_SPEED = DecimalType(4, 1)


def extract_wind_speeds(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest valid ``speed`` in the responses for each stored city and date.

    A response is used even if its other measures are invalid, and a malformed array element
    affects only its own day.
    """
    is_number = "schema_of_variant(value) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    # Skip parsing bodies with neither the field name nor a Unicode escape that could encode it.
    body = F.col("body")
    candidates = responses.filter(HTTP_OK).filter(
        body.contains("wind_speed_max") | body.contains("\\u00")
    )
    daily_speeds = (
        with_daily(candidates, "struct<time: variant, wind_speed_max: variant>")
        .filter("fault IS NULL AND daily.wind_speed_max IS NOT NULL")
        .selectExpr(
            "payload_seq",
            "city_name",
            "try_cast(daily.time AS array<string>) AS days",
            "try_cast(daily.wind_speed_max AS array<variant>) AS speeds",
        )
        .selectExpr("*", "posexplode(speeds) AS (pos, value)")
        .withColumns(
            {
                "reading_date": real_date(F.expr("get(days, pos)")),
                "speed": F.expr(f"if({is_number}, try_cast(value AS double), NULL)"),
            }
        )
        .filter("speed >= 0")
        .withColumn("speed", round_to_decimal("speed", WIND_SPEED))
        .dropna(subset=["reading_date", "speed"])
    )
    latest = latest_per_key(daily_speeds, DELIVERY_KEY, RESPONSE_ORDER, ["speed"])
    return latest.join(cities, "city_name").select(*READING_KEY, "speed")


def add_wind(store: Store, responses: DataFrame) -> None:
    """Add the ``wind_max_kmh`` column to the readings and backfill it for existing rows.

    Only partitions with wind values are rewritten. Readers of the existing columns are unaffected.
    """
    store.readings.add_column("wind_max_kmh", WIND_SPEED)
    store.readings.merge(
        extract_wind_speeds(responses, store.cities.read()),
        lambda stored, speeds: stored.join(speeds, READING_KEY, "left").withColumn(
            "wind_max_kmh", F.coalesce("speed", "wind_max_kmh")
        ),
    )


def add_wind_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the wind column, backfill it from the landed responses and return all readings."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    add_wind(store, Tables(spark, data_dir).api_payloads)
    return store.readings.read()
