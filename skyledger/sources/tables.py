"""Read tables stored as ``<name>.parquet``, each either a single file or a directory of files."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources import files
from skyledger.sources.layout import Layout


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def is_landing_schema(schema: StructType) -> bool:
    """Return whether this is the schema of landed responses, whose files are at varying depths."""
    return schema == schemas.API_PAYLOADS


def read_declared(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read a Parquet table with the declared schema, ignoring any extra columns."""
    paths = [path] if isinstance(path, str) else path
    df = spark.read.schema(schema).parquet(
        *paths, recursiveFileLookup=is_landing_schema(schema)
    )
    return df.selectExpr(*schema.names)


def append_new(
    df: DataFrame,
    path: str,
    key_cols: list[str],
    partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append rows whose key is not yet in the Parquet table, and return the full table.

    ``partitions`` maps a small number of ``name=value`` directories to the SQL predicates that
    select their rows. Writing them one at a time avoids sorting all rows by partition.
    """
    reader = df.sparkSession.read.schema(df.schema)
    new_df = df
    if files.list_folder(df.sparkSession, path):
        new_df = df.join(reader.parquet(path), key_cols, "left_anti").select(df.columns)
    for partition_dir, condition in (partitions or {"": "true"}).items():
        new_df.filter(condition).write.parquet(f"{path}/{partition_dir}", mode="append")
    return reader.parquet(path).select(df.columns)


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained city list from Parquet, or a ``.csv`` file with a header."""
    if not path.endswith(".csv"):
        return read_declared(spark, path, schemas.CITY_CONFIG)
    return spark.read.csv(
        path,
        schemas.CITY_CONFIG,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )


@dataclass(frozen=True)
class Tables:
    """Read-only access to a directory of tables, such as a store."""

    spark: SparkSession
    folder: str

    @property
    def cities(self) -> DataFrame:
        return self._without_fillers(self._read("cities", schemas.CITIES))

    @property
    def readings(self) -> DataFrame:
        return self._without_fillers(self._read("readings", schemas.READINGS))

    @property
    def load_runs(self) -> DataFrame:
        return self._read("load_runs", schemas.LOAD_RUNS)

    @property
    def city_config(self) -> DataFrame:
        return self._read("city_config", schemas.CITY_CONFIG)

    @property
    def api_payloads(self) -> DataFrame:
        return self._read("api_payloads", schemas.API_PAYLOADS)

    @property
    def raw_records(self) -> DataFrame:
        return self._read("raw_records", schemas.RAW_RECORDS)

    @property
    def run_events(self) -> DataFrame:
        return self._read("run_events", schemas.RUN_EVENTS)

    def readings_between(self, start: date, end: date) -> DataFrame:
        """Return the readings from ``start`` to ``end``, inclusive.

        In a store, partition pruning skips files for other periods. In any layout, the filter is
        pushed down to the Parquet reader, which skips row groups outside the range.
        """
        df = self.spark.read.schema(schemas.READINGS).parquet(
            table_path(self.folder, "readings")
        )
        if "reading_year" in df.columns:
            df = df.filter(F.col("reading_year").between(start.year, end.year))
        if "reading_month" in df.columns:
            df = df.filter(F.col("reading_month").between(start.replace(day=1), end))
        return df.filter(F.col("reading_date").between(start, end)).select(
            schemas.READINGS.names
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_declared(self.spark, table_path(self.folder, name), schema)

    def _without_fillers(self, df: DataFrame) -> DataFrame:
        """Drop the all-null placeholder rows that a store writes to emptied partitions."""
        is_store = Layout.recorded(self.spark, self.folder) is not None
        return df.filter("city_id IS NOT NULL") if is_store else df
