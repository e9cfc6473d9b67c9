"""Declared schemas of the stored tables and the landed feeds."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEMPERATURE = DecimalType(4, 1)
TEMPERATURE_CHANGE = DecimalType(5, 1)
RAINFALL = DecimalType(6, 1)
TOTAL = DecimalType(16, 1)
COORDINATE = DecimalType(9, 6)
MAX_NAME_LENGTH = 50
MAX_STATUS_LENGTH = 20

MEASURE_TYPES = {
    "temp_max_c": TEMPERATURE,
    "temp_min_c": TEMPERATURE,
    "temp_mean_c": TEMPERATURE,
    "rainfall_mm": RAINFALL,
}
MEASURES = list(MEASURE_TYPES)
TEMPERATURES = ["temp_max_c", "temp_min_c", "temp_mean_c"]
COORDINATES = ["latitude", "longitude"]
READING_KEY = ["city_id", "reading_date"]

# Maps each measure to its field name in the weather API.
SERVICE_FIELDS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "temp_mean_c": "temperature_2m_mean",
    "rainfall_mm": "precipitation_sum",
}


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


CITIES = schema_of(
    city_id=LongType(),
    city_name=StringType(),
    latitude=COORDINATE,
    longitude=COORDINATE,
    created_at=TimestampType(),
)

READINGS = schema_of(
    city_id=LongType(),
    reading_date=DateType(),
    **MEASURE_TYPES,
    loaded_at=TimestampType(),
)

LOAD_RUNS = schema_of(
    run_id=LongType(),
    started_at=TimestampType(),
    finished_at=TimestampType(),
    status=StringType(),
    rows_loaded=LongType(),
    error_message=StringType(),
)

CITY_CONFIG = schema_of(
    list_pos=LongType(),
    city_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

API_PAYLOADS = schema_of(
    payload_seq=LongType(),
    run_id=LongType(),
    run_kind=StringType(),
    city_name=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

RAW_RECORDS = schema_of(
    ingest_seq=LongType(),
    run_id=LongType(),
    city_name=StringType(),
    reading_date=StringType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    fetched_at=TimestampType(),
)

# The extract stage adds lineage columns and the error, if any, that blocks the run from loading.
EXTRACTED_RECORDS = StructType(
    [
        *RAW_RECORDS,
        *schema_of(payload_seq=LongType(), pos=IntegerType(), run_fault=StringType()),
    ]
)

RUN_EVENTS = schema_of(
    event_seq=LongType(),
    run_id=LongType(),
    event_at=TimestampType(),
    status=StringType(),
    rows_loaded=LongType(),
    error_message=StringType(),
)

FEEDS = {
    "api_payloads": API_PAYLOADS,
    "raw_records": RAW_RECORDS,
    "run_events": RUN_EVENTS,
}

# Columns required to identify, group and order the rows of each feed.
NOT_NULL_COLUMNS = {
    "api_payloads": [
        "payload_seq",
        "run_id",
        "run_kind",
        "start_date",
        "end_date",
        "fetched_at",
    ],
    "raw_records": ["ingest_seq", "run_id", "fetched_at"],
    "run_events": ["event_seq", "run_id", "event_at", "status"],
}
