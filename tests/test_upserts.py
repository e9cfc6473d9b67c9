"""Tests for upsert key matching and the shuffle and join cost of a load."""

import re
from dataclasses import replace

from pyspark.sql import DataFrameWriter

from skyledger.plans import stages
from tests.builders import (
    body,
    city,
    day,
    frame,
    reading,
    response,
    collect_rows,
    write_tables,
)


def test_upsert_shuffles_existing_rows_once(spark, store, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = replace(store.readings, spark=session)
    table.upsert(frame(session, "readings", [reading(1, day(n)) for n in (0, 1)]))

    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    updates_df = frame(session, "readings", [reading(1, day(n), 20.0) for n in (1, 2)])
    monkeypatch.setattr(type(updates_df), "write", property(explain_and_get_writer))
    table.upsert(updates_df)
    assert re.findall(r"\b(Sort|Exchange) ", capsys.readouterr().out) == [
        "Sort",
        "Exchange",
    ]
    stored_rows = collect_rows(table.read(), "reading_date", "temp_mean_c")
    assert stored_rows == [(day(0), 27.0), (day(1), 20.0), (day(2), 20.0)]


def test_upsert_replaces_all_matching_rows_and_never_matches_null_keys(spark, store):
    history = [reading(n, day(0)) for n in (None, 1, 1, 2, 2)]
    table = replace(store.readings, initial=frame(spark, "readings", history))
    table.upsert(
        frame(spark, "readings", [reading(n, day(0), 20.0) for n in (None, 1)])
    )
    stored_rows = collect_rows(table.read(), "city_id", "temp_mean_c")
    assert stored_rows == [(None, 20.0), (None, 27.0), (1, 20.0), (2, 27.0), (2, 27.0)]


def test_staged_load_joins_lineage_only_for_upserted_readings(
    spark, tmp_path, monkeypatch
):
    tables_dir = write_tables(
        tmp_path,
        cities=[city(1, "Alder")],
        readings=[reading(1, day(n)) for n in range(50)],
        api_payloads=[response(7, body({day(49): 27.0, day(50): 20.0}))],
    )
    dataframe_cls = type(spark.range(0))
    joined_dfs = []
    original_join = dataframe_cls.join

    def join_spy(df, *args, **kwargs):
        joined_dfs.append(df)
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    lineage_rows = collect_rows(
        stages.staged_load(spark, tables_dir), "reading_date", "temp_mean_c", "pos"
    )
    assert lineage_rows == [(day(49), 27.0, 0), (day(50), 20.0, 1)]
    assert joined_dfs[-1].count() == 2
