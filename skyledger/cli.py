"""CLI with one subcommand per job. Exits with status 1 if a run fails or an input is rejected."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.analytics.views import register_views, publish_views
from skyledger.catalog import Query, discover_queries
from skyledger.operators.constraints import ConstraintViolation, validate_feed
from skyledger.plans import (
    backfill,
    charts,
    cities,
    daily,
    recovery,
    run_log,
    setup,
    stages,
    wind,
)
from skyledger.plans.fetch import RUN_SIZE
from skyledger.plans.loads import LoadReport
from skyledger.plans.merging import merge_colocated_cities
from skyledger.plans.moving_averages import store_moving_averages
from skyledger.plans.repair import run_repair
from skyledger.plans.rollback import revert_runs
from skyledger.session import build_session
from skyledger.sources import files
from skyledger.sources.layout import GRAINS, Layout
from skyledger.sources.service import BACKFILL_DAYS, http_transport
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables, read_city_list, read_declared, table_path
from skyledger.streaming import incremental, live_alerts, live_quality, live_trends
from skyledger.streaming.landing import FILES_PER_BATCH, read_landing_stream
from skyledger.streaming.live_folder import LiveFolder

# Maps each streaming job name to its source feed and entry point.
_LIVE_JOBS = {
    "trends": ("raw_records", live_trends.follow_trends),
    "summary": ("raw_records", live_trends.follow_summary),
    "quality-counts": ("raw_records", live_quality.follow_outcome_counts),
    "outlier-alerts": ("raw_records", live_quality.follow_outlier_alerts),
    "run-alerts": ("run_events", live_alerts.follow_run_alerts),
    "outages": ("api_payloads", live_alerts.follow_outages),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected by the arguments and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    try:
        result = args.job(args.open(build_session(), args.store), args)
    except ConstraintViolation as violation:
        logging.getLogger("skyledger").error("nothing was written: %s", violation)
        return 1
    if isinstance(result, LoadReport) and result.n_failed_runs:
        result.failed_runs.orderBy("run_id").show(truncate=100)
        return 1
    if isinstance(result, DataFrame):
        _write_or_show(result, args.output)
    return 0


def _discover_reports() -> dict[str, Query]:
    return discover_queries("analytics") | discover_queries("models")


def _create(store: Store, args: argparse.Namespace) -> None:
    """Create the store's tables and views, and optionally import historical data."""
    store = Store(store.spark, store.root, Layout(args.grain, args.city_buckets))
    setup.create_tables(store)
    for feed in schemas.FEEDS:
        if not files.list_folder(store.spark, path := table_path(store.root, feed)):
            files.make_folder(store.spark, path)
    publish_views(store.spark, store.root)
    if args.history:
        setup.import_history(store, Tables(store.spark, args.history))


def _seed(store: Store, args: argparse.Namespace) -> None:
    """Insert new cities from a city list into the cities table."""
    cities.add_listed_cities(store, read_city_list(store.spark, args.city_list))


def _correct(store: Store, args: argparse.Namespace) -> DataFrame:
    """Update the coordinates of existing cities from a city list."""
    return cities.correct_coordinates(
        store, read_city_list(store.spark, args.city_list)
    )


def _daily(store: Store, args: argparse.Namespace) -> LoadReport:
    """Fetch and load yesterday's data with audit logging; without a URL, load landed daily runs."""
    landing_path = _feed_path(args, "api_payloads")
    if not args.service_url:
        return daily.run_daily_load(store, landing_path, run_date=args.run_date)
    transport = http_transport(args.service_url, args.connections)
    return daily.fetch_and_load_yesterday(
        store,
        landing_path,
        transport,
        run_date=args.run_date,
        cities_per_run=args.run_size,
    )


def _backfill(store: Store, args: argparse.Namespace) -> LoadReport:
    """Fetch and load historical data; without a URL, load landed backfill runs."""
    landing_path = _feed_path(args, "api_payloads")
    if not args.service_url:
        return backfill.run_backfill(store, landing_path)
    transport = http_transport(args.service_url, args.connections)
    return backfill.fetch_and_load_history(
        store,
        landing_path,
        transport,
        args.days,
        run_date=args.run_date,
        cities_per_run=args.run_size,
    )


def _incremental(store: Store, args: argparse.Namespace) -> None:
    """Load the responses that have landed since the last checkpoint."""
    responses = _read_feed_stream(store, args, "api_payloads")
    incremental.run_incremental_load(
        store, responses, f"{store.root}/live/incremental/checkpoint"
    )


def _fetch(store: Store, args: argparse.Namespace) -> LoadReport:
    """Fetch and load a table of requests, as produced by retry_plan or gap_backfill_plan."""
    transport = http_transport(args.service_url, args.connections)
    requests = store.spark.read.parquet(args.requests)
    return backfill.fetch_and_load_requests(
        store,
        _feed_path(args, "api_payloads"),
        transport,
        requests,
        run_size=args.run_size,
    )


def _repair(store: Store, args: argparse.Namespace) -> DataFrame:
    """Fetch and load every missing or incomplete day, and report the outcome for each."""
    transport = http_transport(args.service_url, args.connections)
    return run_repair(store, transport, _feed_path(args, "api_payloads"))


def _extract(store: Tables, args: argparse.Namespace) -> None:
    """Flatten landed responses into the raw_records table, and record invalid responses."""
    stages.run_extract(
        _read_feed(store, args, "api_payloads"), args.into or store.folder
    )


def _clean(store: Tables, args: argparse.Namespace) -> None:
    """Split raw records into valid and rejected records in the clean_records table."""
    output_path = table_path(args.into or store.folder, "clean_records")
    stages.run_clean(_read_feed(store, args, "raw_records"), output_path)


def _upsert(store: Store, args: argparse.Namespace) -> LoadReport:
    """Validate raw records and upsert them into the readings table."""
    return stages.run_upsert(store, _read_feed(store, args, "raw_records"))


def _merge_events(store: Store, args: argparse.Namespace) -> None:
    """Merge run events into the run log."""
    events = _read_feed(store, args, "run_events")
    validate_feed(events, "run_events")
    run_log.merge_events(store, events)


def _resume(store: Store, args: argparse.Namespace) -> DataFrame:
    """Reload the landed responses or raw records of interrupted runs, and finalize those runs."""
    records = _read_feed(store, args, "raw_records")
    validate_feed(records, "raw_records")
    landing_path = args.landing or table_path(store.root, "api_payloads")
    if files.list_folder(store.spark, landing_path):
        recovery.resume_daily_runs(store, landing_path)
    return recovery.resume_runs(store, records)


def _replay(store: Store, args: argparse.Namespace) -> DataFrame:
    """Insert new cities from a city list, and replay runs rejected for those missing cities."""
    city_list = read_city_list(store.spark, args.city_list)
    return recovery.replay_rejected_runs(
        store, _read_feed(store, args, "raw_records"), city_list
    )


def _roll_back(store: Store, args: argparse.Namespace) -> DataFrame:
    """Roll back the writes of the given runs, using the raw records."""
    run_ids = store.spark.createDataFrame(
        [(run_id,) for run_id in args.run_ids], "run_id bigint"
    )
    history_paths = [table_path(args.history, "readings")] if args.history else []
    history = read_declared(store.spark, history_paths, schemas.READINGS)
    return revert_runs(store, run_ids, _read_feed(store, args, "raw_records"), history)


def _merge_cities(store: Store, args: argparse.Namespace) -> DataFrame:
    """Merge cities with identical coordinates, and list all cities merged so far."""
    merge_colocated_cities(store)
    return store.merged_cities.read()


def _add_wind(store: Store, args: argparse.Namespace) -> None:
    """Add wind speed to the readings from the landed responses that include it."""
    wind.add_wind(store, _read_feed(store, args, "api_payloads"))


def _store_averages(store: Store, args: argparse.Namespace) -> None:
    """Materialize the moving averages as a table that subsequent loads keep up to date."""
    store_moving_averages(store, store.readings.read())


def _follow(store: Tables, args: argparse.Namespace) -> DataFrame:
    """Stream newly landed files into a live table under STORE/live."""
    feed, streaming_job = _LIVE_JOBS[args.name]
    inputs = [_read_feed_stream(store, args, feed)]
    if args.name in ("trends", "summary"):
        inputs.append(store.cities)
    return streaming_job(
        *inputs, LiveFolder(store.spark, f"{store.folder}/live/{args.name}")
    )


def _charts(store: Tables, args: argparse.Namespace) -> None:
    """Export the data for the four trend charts, one folder per chart."""
    charts.export_charts(store.spark, store.folder, args.folder, args.city)


def _report(store: Tables, args: argparse.Namespace) -> DataFrame:
    """Run a report or a model on the store."""
    return _discover_reports()[args.name](store.spark, store.folder)


def _sql(store: Tables, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the four analysis views."""
    register_views(store.spark, store.folder)
    return store.spark.sql(args.query)


def _feed_path(args: argparse.Namespace, name: str) -> str:
    return args.feed or table_path(args.store, name)


def _read_feed(store: Store | Tables, args: argparse.Namespace, name: str) -> DataFrame:
    schema = schemas.EXTRACTED_RECORDS if name == "raw_records" else schemas.FEEDS[name]
    return read_declared(store.spark, _feed_path(args, name), schema)


def _read_feed_stream(
    store: Store | Tables, args: argparse.Namespace, name: str
) -> DataFrame:
    path = _feed_path(args, name)
    return read_landing_stream(
        store.spark, path, schemas.FEEDS[name], args.files_per_batch
    )


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=100)


def _parser() -> argparse.ArgumentParser:
    argument_specs = {
        "city_list": {
            "help": "Parquet or .csv with list_pos, city_name, latitude, longitude"
        },
        "folder": {"help": "where to write the subfolders of the result"},
        "query": {"help": "such as: SELECT * FROM v_moving_avg_temp"},
        "requests": {
            "help": "Parquet with city_name, latitude, longitude, start_date, end_date"
        },
        "service_url": {"help": "address of the weather service's daily archive"},
        "run_ids": {"type": int, "nargs": "+", "help": "the runs to withdraw"},
        "--grain": {
            "choices": list(GRAINS),
            "default": Layout.grain,
            "help": "period per folder",
        },
        "--city-buckets": {
            "type": int,
            "default": Layout.city_buckets,
            "help": "folders a period",
        },
        "--into": {"help": "folder of tables to write to, if not the store"},
        "--landing": {
            "help": "folder of landed responses, if not the one inside the store"
        },
        "--history": {"help": "folder with the tables cities, readings and load_runs"},
        "--feed": {
            "help": "the feed's Parquet folder, if not the one inside the store"
        },
        "--files-per-batch": {
            "type": int,
            "default": FILES_PER_BATCH,
            "help": "micro-batch size",
        },
        "--service-url": {"help": "address of the weather service's daily archive"},
        "--connections": {"type": int, "default": 8, "help": "most requests at a time"},
        "--run-size": {
            "type": int,
            "default": RUN_SIZE,
            "help": "requests that fail together",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "help": "the day after the last to load",
        },
        "--days": {"type": int, "default": BACKFILL_DAYS, "help": "days to fetch"},
        "--city": {
            "help": "city of the day-over-day chart; by default the first stored"
        },
        "--output": {
            "help": "new Parquet folder for the result; else its first rows are shown"
        },
    }
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *argument_names: str, read_only: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, open=Tables if read_only else Store)
        subparser.add_argument("store", help="the store's folder")
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
        return subparser

    fetch_options = [
        "--feed",
        "--service-url",
        "--connections",
        "--run-size",
        "--run-date",
    ]
    add_command("create", _create, "--history", "--grain", "--city-buckets")
    add_command("seed", _seed, "city_list")
    add_command("correct", _correct, "city_list", "--output")
    add_command("daily", _daily, *fetch_options)
    add_command("backfill", _backfill, *fetch_options, "--days")
    add_command(
        "fetch",
        _fetch,
        "service_url",
        "requests",
        "--feed",
        "--connections",
        "--run-size",
    )
    add_command("repair", _repair, "service_url", "--feed", "--connections", "--output")
    add_command("incremental", _incremental, "--feed", "--files-per-batch")
    add_command("extract", _extract, "--feed", "--into", read_only=True)
    add_command("clean", _clean, "--feed", "--into", read_only=True)
    add_command("upsert", _upsert, "--feed")
    add_command("merge-events", _merge_events, "--feed")
    add_command("resume", _resume, "--feed", "--landing", "--output")
    add_command("replay", _replay, "city_list", "--feed", "--output")
    add_command("roll-back", _roll_back, "run_ids", "--feed", "--history", "--output")
    add_command("merge-cities", _merge_cities, "--output")
    add_command("add-wind", _add_wind, "--feed")
    add_command("store-averages", _store_averages)
    follow_parser = add_command(
        "follow", _follow, "--feed", "--files-per-batch", "--output", read_only=True
    )
    follow_parser.add_argument("name", choices=list(_LIVE_JOBS))
    add_command("charts", _charts, "folder", "--city", read_only=True)
    report_parser = add_command("report", _report, "--output", read_only=True)
    report_parser.add_argument(
        "name", choices=sorted(_discover_reports()), metavar="name", help="%(choices)s"
    )
    add_command("sql", _sql, "query", "--output", read_only=True)
    return parser
