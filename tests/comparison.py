"""Compare a query's result with the result of its SQL statement in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement over a folder of tables."""
    with duckdb.connect() as database:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                database.read_parquet(str(files)).create_view(name)
        return database.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Same columns, types and rows in any order. Only doubles may differ, by rounding error."""
    actual = _normalize_schema(result.toArrow())
    expected = _normalize_schema(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\ninstead of\n{expected.schema}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Drop what the engines may label differently: nullability and the name of the time zone."""
    utc = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc if pa.types.is_timestamp(f.type) else f.type) for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = table.sort_by([(field.name, "ascending") for field in exact_first])
    return list(zip(*[column.to_pylist() for column in ordered.columns]))


def _values_match(got: object, wanted: object) -> bool:
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return got == wanted
    both_nan = math.isnan(got) and math.isnan(wanted)
    return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
