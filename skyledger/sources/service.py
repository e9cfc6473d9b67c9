"""Weather API requests and the transports that execute them.

A transport takes a DataFrame of requests and returns it with ``http_status`` and ``body`` added.
Both are null for a request that received no response.
"""

from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
import requests as http
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.dates import SERVICE_TIMEZONE, iso_date, load_window
from skyledger.functions.numbers import is_finite
from skyledger.operators.copies import latest_per_key
from skyledger.schemas import API_PAYLOADS, MEASURES, SERVICE_FIELDS
from skyledger.sources.scratch import materialize

Transport = Callable[[DataFrame], DataFrame]

TIMEOUT_SECONDS = 30
BACKFILL_DAYS = 60
REQUEST_KEY = ["city_name", "start_date", "end_date"]

# Maximum number of response bodies that a task buffers before yielding a batch.
_BODIES_PER_BATCH = 64

# Maps each API query parameter to the request column that supplies its value.
_PARAMETERS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "start_date": "start_date",
    "end_date": "end_date",
    "daily": "daily_fields",
    "timezone": "timezone",
}


def with_request(locations: DataFrame, run_date: date | None, days: int) -> DataFrame:
    """Build a request per location for the ``days`` complete days before the run date."""
    start, end = load_window(run_date, days)
    return as_requests(
        locations.withColumns({"start_date": F.lit(start), "end_date": F.lit(end)})
    )


def as_requests(locations: DataFrame) -> DataFrame:
    """Build requests from locations that each have a ``start_date`` and an ``end_date``."""
    return locations.withColumns(
        {
            "start_date": iso_date("start_date"),
            "end_date": iso_date("end_date"),
            "daily_fields": F.lit(",".join(SERVICE_FIELDS.values())),
            "timezone": F.lit(SERVICE_TIMEZONE),
        }
    )


def http_transport(
    url: str,
    max_connections: int = 8,
    timeout: float = TIMEOUT_SECONDS,
    open_session: Callable[[], http.Session] = http.Session,
) -> Transport:
    """Send each request once, without retries, over at most ``max_connections`` connections."""

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _BODIES_PER_BATCH)
            for batch in batches
            for start in range(0, batch.num_rows, _BODIES_PER_BATCH)
        )
        with open_session() as session:

            def send_request(params: dict) -> tuple[int | None, str | None]:
                try:
                    response = session.get(url, params=params, timeout=timeout)
                except http.RequestException:
                    return None, None
                return response.status_code, response.text

            for batch in slices:
                queries = batch.select(list(_PARAMETERS.values())).rename_columns(
                    list(_PARAMETERS)
                )
                responses = [send_request(params) for params in queries.to_pylist()]
                statuses = pa.array([status for status, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], pa.string())
                yield batch.append_column("http_status", statuses).append_column(
                    "body", bodies
                )

    def transport(requests: DataFrame) -> DataFrame:
        output_schema = StructType(
            [*requests.schema, API_PAYLOADS["http_status"], API_PAYLOADS["body"]]
        )
        return requests.repartition(max_connections, *REQUEST_KEY).mapInArrow(
            fetch_batches, output_schema
        )

    return transport


def replay_transport(recorded: DataFrame) -> Transport:
    """Replay the latest recorded response for each city and date range, or simulate a timeout."""
    date_cols = ["start_date", "end_date"]

    def transport(requests: DataFrame) -> DataFrame:
        matching = recorded.withColumns(
            {name: iso_date(name) for name in date_cols}
        ).join(
            materialize(requests.select(date_cols).distinct()), date_cols, "left_semi"
        )
        responses = latest_per_key(
            matching, REQUEST_KEY, ["payload_seq"], ["http_status", "body"]
        )
        return requests.join(responses, REQUEST_KEY, "left")

    return transport


def records_transport(records: DataFrame) -> Transport:
    """Build responses from the latest raw record, valid or not, of each requested day that has one.

    JSON does not support NaN or infinity, so those values are serialized as null.
    """
    day_key = ["city_name", "reading_date"]
    explode_dates = (
        "explode(CAST(sequence(date(start_date), date(end_date)) AS array<string>))"
    )
    api_cols = {
        field: F.when(is_finite(name), F.col(name))
        for name, field in SERVICE_FIELDS.items()
    }
    api_cols = {"time": F.col("reading_date"), **api_cols}
    day_struct = F.when(
        F.isnotnull("ingest_seq"),
        F.struct(*[api_cols[field].alias(field) for field in api_cols]),
    )
    daily = F.struct(*[F.col("days")[field].alias(field) for field in api_cols]).alias(
        "daily"
    )

    def transport(requests: DataFrame) -> DataFrame:
        latest = latest_per_key(
            records, day_key, ["ingest_seq"], ["ingest_seq", *MEASURES]
        )
        return (
            requests.withColumn("reading_date", F.expr(explode_dates))
            .join(latest, day_key, "left")
            .groupBy(requests.columns)
            .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
            .withColumns(
                {"http_status": F.lit(200), "body": F.to_json(F.struct(daily))}
            )
            .drop("days")
        )

    return transport
