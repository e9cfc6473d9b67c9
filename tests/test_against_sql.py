"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from functools import partial
from importlib.resources import files

import pytest

from skyledger.catalog import discover_queries
from skyledger.session import run_concurrently
from skyledger.sql import load_statement
from tests.comparison import assert_matches_sql, run_sql

QUERIES = {
    (package, name): query
    for package in ("plans", "analytics", "models", "streaming")
    for name, query in discover_queries(package).items()
}
QUERIES_WITH_SQL = [
    (package, name)
    for package, name in QUERIES
    if (files(f"skyledger.{package}") / "sql" / f"{name}.sql").is_file()
]

# Query results must not depend on these settings.
ALTERNATE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, data_root, awkward_dir, empty_dir, package, name
):
    def check_query(data_dir: str, spark_conf: dict) -> None:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result = QUERIES[package, name](session, data_dir)
        assert_matches_sql(result, load_statement(package, name), data_dir)

    run_concurrently(
        spark,
        partial(check_query, str(data_root / "sf0.001"), ALTERNATE_SPARK_CONF),
        partial(check_query, awkward_dir, {}),
        partial(check_query, empty_dir, {}),
    )


def test_every_sql_statement_returns_rows_on_edge_case_tables(awkward_dir):
    assert [
        key
        for key in QUERIES_WITH_SQL
        if not run_sql(load_statement(*key), awkward_dir).num_rows
    ] == []


@pytest.mark.parametrize(
    ("package", "name"), [key for key in QUERIES if key not in QUERIES_WITH_SQL]
)
def test_query_without_sql_runs_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, package, name
):
    result, empty = run_concurrently(
        spark,
        lambda: QUERIES[package, name](spark, awkward_dir).toArrow(),
        lambda: QUERIES[package, name](spark, empty_dir).toArrow(),
    )
    assert result.num_rows > 0 == empty.num_rows
    assert (result.schema.names, result.schema.types) == (
        empty.schema.names,
        empty.schema.types,
    )
