"""Build rows, DataFrames and table directories for tests. All names and values are synthetic."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas

SCHEMAS = {
    "cities": schemas.CITIES,
    "readings": schemas.READINGS,
    "load_runs": schemas.LOAD_RUNS,
    "city_config": schemas.CITY_CONFIG,
    **schemas.FEEDS,
}

EARLIER = datetime(2026, 1, 1, tzinfo=UTC)
NOW = datetime(2026, 7, 9, 6, tzinfo=UTC)


def day(offset: int, start: date = date(2026, 7, 1)) -> date:
    return start + timedelta(days=int(offset))


def to_decimal(value: float | None, scale: int = 1) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.{scale}f}")


def city(city_id, name=None, latitude=0.0, longitude=0.0) -> tuple:
    return (
        city_id,
        name or f"City {city_id}",
        to_decimal(latitude, 6),
        to_decimal(longitude, 6),
        EARLIER,
    )


def reading(city_id, when, mean=27.0, high=32.0, low=23.0, rain=0.0) -> tuple:
    return (
        city_id,
        when,
        to_decimal(high),
        to_decimal(low),
        to_decimal(mean),
        to_decimal(rain),
        EARLIER,
    )


def record(
    seq, when, mean=27.0, high=32.0, low=23.0, rain=0.0, name="Alder", run=1
) -> tuple:
    return seq, run, name, when and str(when), high, low, mean, rain, EARLIER


def body(means_by_date: dict, high: float = 32.0, **extra_fields: list) -> str:
    """Build a valid JSON response body with the given mean temperature for each date."""
    daily = {
        "time": [str(reading_date) for reading_date in means_by_date],
        "temperature_2m_max": [high] * len(means_by_date),
        "temperature_2m_min": [23.0] * len(means_by_date),
        "temperature_2m_mean": list(means_by_date.values()),
        "precipitation_sum": [0.0] * len(means_by_date),
    }
    return json.dumps({"daily": daily | extra_fields})


def response(
    seq, payload, name="Alder", run=1, kind="daily", status=200, when=day(0)
) -> tuple:
    return seq, run, kind, name, when, when, EARLIER, status, payload


def event(seq, run, status, minute=0, rows_loaded=None, error=None) -> tuple:
    return seq, run, EARLIER + timedelta(minutes=minute), status, rows_loaded, error


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named table."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def append_rows(folder: Path, name: str, rows: list[tuple]) -> str:
    """Append rows to the named table as one Parquet file, and return the table's path."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(table_dir)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``folder``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def collect_rows(df: DataFrame, *columns: str, ordered: bool = False) -> list[tuple]:
    """Collect rows as sorted tuples, with decimals as floats. Set ``ordered`` to keep row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return (
        rows
        if ordered
        else sorted(rows, key=lambda row: [(v is not None, v) for v in row])
    )
