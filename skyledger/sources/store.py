"""The data store: tables for cities, readings, load runs, and rejected or quarantined data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from skyledger import schemas
from skyledger.schemas import schema_of
from skyledger.sources.keyed_table import KeyedTable, partition_by_id_block, by_year
from skyledger.sources.layout import COARSE_LAYOUT, Layout
from skyledger.sources.scratch import new_folder
from skyledger.sources.series_table import SeriesTable
from skyledger.sources.tables import Tables, table_path

_RECORD_KEY = ["payload_seq", "pos"]
_RECORD = schema_of(
    payload_seq=LongType(),
    pos=IntegerType(),
    run_id=LongType(),
    city_name=StringType(),
    reading_date=StringType(),
    **dict.fromkeys(schemas.MEASURES, DoubleType()),
)
_REASON = schema_of(reason=StringType())
_BATCH = schema_of(
    batch_id=LongType(),
    finished_at=TimestampType(),
    n_responses=LongType(),
    n_quarantined=LongType(),
    rows_loaded=LongType(),
    rows_rejected=LongType(),
)


class Store:
    """Single-writer access to the tables under ``root``. Readers use ``Tables`` instead.

    ``layout`` applies only to a new store. ``initial`` maps table names to the DataFrames used to
    seed them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = Layout(),
        **initial: DataFrame
    ) -> None:
        self.spark = spark
        self.root = root
        self.layout = layout = layout.unless_fixed(spark, root)

        def open_table(
            name: str, key_cols: list[str], partitions: dict, *schema_parts: StructType
        ) -> KeyedTable:
            schema = StructType([field for part in schema_parts for field in part])
            path = table_path(root, name)
            initial_df = initial.get(name)
            marker = layout.marker(root)
            return KeyedTable(
                spark, path, schema, key_cols, partitions, initial_df, marker
            ).recover()

        # Files are sorted by key, so putting the date first lets date filters skip row groups.
        date_city_key = ["reading_date", "city_id"]
        payload_partitions = partition_by_id_block("payload_seq")

        self.cities = open_table(
            "cities", ["city_id"], partition_by_id_block("city_id"), schemas.CITIES
        )
        self.readings = open_table(
            "readings", date_city_key, layout.partitions(), schemas.READINGS
        )
        self.load_runs = open_table(
            "load_runs",
            ["run_id"],
            partition_by_id_block("run_id"),
            schemas.LOAD_RUNS,
            schema_of(rows_rejected=LongType()),
        )
        self.refused_runs = open_table(
            "refused_runs",
            ["run_id"],
            partition_by_id_block("run_id"),
            schema_of(
                run_id=LongType(),
                refused_at=TimestampType(),
                error_message=StringType(),
            ),
        )
        self.load_batches = open_table(
            "load_batches", ["batch_id"], partition_by_id_block("batch_id"), _BATCH
        )
        averages_table = open_table(
            "moving_averages",
            date_city_key,
            layout.partitions(),
            schemas.READINGS[:2],
            schema_of(
                temp_mean_c=schemas.TEMPERATURE, temp_7day_avg_c=schemas.TEMPERATURE
            ),
        )
        self.moving_averages = SeriesTable.of(averages_table, layout)
        self.withdrawn_runs = open_table(
            "withdrawn_runs",
            ["run_id"],
            partition_by_id_block("run_id"),
            schema_of(run_id=LongType(), withdrawn_at=TimestampType()),
        )
        self.merged_cities = open_table(
            "merged_cities",
            ["city_id"],
            partition_by_id_block("city_id"),
            schemas.CITIES[:2],
            schema_of(surviving_city_id=LongType()),
        )
        self.rejected_records = open_table(
            "rejected_records", _RECORD_KEY, payload_partitions, _RECORD, _REASON
        )
        self.outlier_warnings = open_table(
            "outlier_warnings",
            _RECORD_KEY,
            payload_partitions,
            _RECORD,
            schema_of(kind=StringType(), message=StringType()),
        )
        self.quarantined_responses = open_table(
            "quarantined_responses",
            ["payload_seq"],
            payload_partitions,
            schemas.API_PAYLOADS,
            _REASON,
        )
        self.quarantined_readings = open_table(
            "quarantined_readings",
            date_city_key,
            by_year("reading", "reading_date"),
            schemas.READINGS,
            _REASON,
        )
        self.quarantined_cities = open_table(
            "quarantined_cities",
            ["city_id"],
            partition_by_id_block("city_id"),
            schemas.CITIES,
            _REASON,
        )
        self.quarantined_runs = open_table(
            "quarantined_runs",
            ["run_id"],
            partition_by_id_block("run_id"),
            schemas.LOAD_RUNS,
            _REASON,
        )
        self.quarantined_entries = open_table(
            "quarantined_entries",
            ["list_pos"],
            partition_by_id_block("list_pos"),
            schemas.CITY_CONFIG,
            _REASON,
        )


def create_working_copy(spark: SparkSession, data_dir: str, *table_names: str) -> Store:
    """Create a store in scratch space, seeded with the named tables from a read-only directory.

    Tables are copied on first write, so historical data is not written twice.
    """
    tables = Tables(spark, data_dir)
    initial = {name: getattr(tables, name) for name in table_names}
    return Store(spark, new_folder(spark, "store"), COARSE_LAYOUT, **initial)
