"""End-to-end CLI tests covering the store lifecycle."""

from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.schemas import MEASURES
from skyledger.sources.tables import Tables
from tests.builders import body, day, event, append_rows, record, response, collect_rows

EXAMPLE_CITIES = str(Path(__file__).parent.parent / "examples" / "cities.csv")


@pytest.fixture
def root(spark, tmp_path):
    root = tmp_path / "store"
    assert main(["create", str(root)]) == 0
    assert main(["seed", str(root), EXAMPLE_CITIES]) == 0
    return root


def test_builds_reports_and_charts_from_landed_responses(spark, root, tmp_path, capsys):
    history = response(
        1, body({day(-2): 25.0, day(-1): 26.0}), "Seremban", kind="backfill"
    )
    append_rows(
        root,
        "api_payloads",
        [history, response(2, body({day(0): 30.0}), "Seremban", run=2)],
    )
    for command in ("backfill", "store-averages", "daily", "incremental", "add-wind"):
        assert main([command, str(root)]) == 0

    assert (
        main(
            ["report", str(root), "moving_avg_temp", "--output", str(tmp_path / "out")]
        )
        == 0
    )
    for averages_path in (tmp_path / "out", root / "moving_averages.parquet"):
        actual = collect_rows(spark.read.parquet(str(averages_path)), "temp_7day_avg_c")
        assert actual == [(25.0,), (25.5,), (27.0,)]

    assert main(["charts", str(root), str(tmp_path / "charts")]) == 0
    changes = spark.read.parquet(str(tmp_path / "charts" / "day_over_day_change"))
    assert collect_rows(changes, "value") == [(1.0,), (4.0,)]

    assert main(["sql", str(root), "SELECT city_name FROM v_extremes_per_city"]) == 0
    assert "Seremban" in capsys.readouterr().out


def test_stages_run_in_sequence_and_upsert_requires_ingest_seq(spark, root, tmp_path):
    responses = [
        response(1, body({day(0): 25.0, day(1): None}), "Penang"),
        response(2, body({day(0): 26.0}), "Penang", run=2),
    ]
    append_rows(root, "api_payloads", responses)
    assert main(["correct", str(root), EXAMPLE_CITIES]) == 0
    for stage in ("extract", "extract", "clean", "clean"):
        assert main([stage, str(root)]) == 0
    valid_path = str(root / "clean_records.parquet" / "side=valid")
    assert Tables(spark, str(root)).raw_records.count() == 3
    assert spark.read.parquet(valid_path).count() == 2
    assert main(["upsert", str(root), "--feed", valid_path]) == 0

    spark.read.parquet(valid_path).drop("ingest_seq").write.parquet(
        str(tmp_path / "unordered")
    )
    assert main(["upsert", str(root), "--feed", str(tmp_path / "unordered")]) == 1
    assert collect_rows(Tables(spark, str(root)).readings, *MEASURES) == [
        (32.0, 23.0, 26.0, 0.0)
    ]


def test_resumes_crashed_daily_run_from_landed_response(spark, root):
    append_rows(
        root, "api_payloads", [response(1, body({day(0): 25.0}), "Penang", run=7)]
    )
    append_rows(root, "run_events", [event(1, 7, "running")])
    assert main(["merge-events", str(root)]) == main(["resume", str(root)]) == 0
    assert collect_rows(Tables(spark, str(root)).readings, "temp_mean_c") == [(25.0,)]
    assert collect_rows(Tables(spark, str(root)).load_runs, "status") == [("success",)]


def test_rejected_run_returns_nonzero_exit_code(root, capsys):
    append_rows(root, "raw_records", [record(1, day(0), name="Oak")])
    assert main(["upsert", str(root)]) == 1
    assert "unknown city: Oak" in capsys.readouterr().out


def test_resumed_run_appears_in_follow_summary(root, capsys):
    append_rows(root, "raw_records", [record(1, day(0), name="Penang")])
    append_rows(root, "run_events", [event(1, 1, "running")])
    assert main(["merge-events", str(root)]) == 0
    assert main(["resume", str(root)]) == 0
    assert "2026-07-01" in capsys.readouterr().out
    assert main(["follow", str(root), "summary"]) == 0
    assert "Penang" in capsys.readouterr().out
