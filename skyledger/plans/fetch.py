"""The fetch stage: plan requests, send them and land each response once."""

import logging
import math
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    FIXED_CLOCK,
    audit_timestamp,
    load_window,
    utc_date,
)
from skyledger.functions.numbers import is_finite
from skyledger.operators.ranking import with_row_index
from skyledger.operators.responses import HTTP_OK
from skyledger.schemas import API_PAYLOADS, COORDINATES
from skyledger.sources import files
from skyledger.sources.landed import land_responses, read_landed
from skyledger.sources.scratch import materialize, new_folder
from skyledger.sources.service import (
    BACKFILL_DAYS,
    REQUEST_KEY,
    Transport,
    as_requests,
    replay_transport,
    with_request,
)
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables, read_declared

# Runs load all-or-nothing, so small runs limit how many cities a single timeout affects.
RUN_SIZE = 100

# Number of runs sent and landed per batch, which bounds the requests to resend after a failure.
RUNS_PER_UNIT = 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchResult:
    """The landed responses and request counts of one fetch."""

    responses: DataFrame
    n_requests: int
    n_failed: int

    @property
    def ok(self) -> bool:
        """Whether all requests succeeded. Any failed request fails the whole extract."""
        return self.n_failed == 0


def plan_requests(
    city_list: DataFrame, run_date: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return the daily and backfill requests for valid list entries, and the skipped entries."""
    is_valid_entry = F.isnotnull("city_name") & is_finite("latitude", "longitude")

    def build_requests(run_kind: str, days: int) -> DataFrame:
        cities = city_list.filter(is_valid_entry).select(
            "list_pos",
            F.lit(run_kind).alias("run_kind"),
            "city_name",
            "latitude",
            "longitude",
        )
        return with_request(cities, run_date, days)

    requests = build_requests("daily", 1).union(
        build_requests("backfill", BACKFILL_DAYS)
    )
    return requests, city_list.filter(~is_valid_entry)


def new_run_ids(
    store: Store, landing: str, n_requests: int, run_size: int | None
) -> range:
    """Return enough unused run ids for ``n_requests``, or one id if the run size is unlimited."""
    used_ids = store.load_runs.read().select("run_id")
    used_ids = used_ids.union(_read_all_landed(store.spark, landing).select("run_id"))
    next_id = used_ids.selectExpr("coalesce(max(run_id), 0) + 1").first()[0]
    return range(
        next_id, next_id + (math.ceil(n_requests / run_size) if run_size else 1)
    )


def new_run_ids_for_all_cities(
    store: Store, landing: str, run_size: int | None
) -> range:
    """Return enough unused run ids for one request per stored city."""
    n_cities = store.cities.read().count()
    if not n_cities:
        raise ValueError("no cities to fetch; seed the store first")
    return new_run_ids(store, landing, n_cities, run_size)


def fetch_runs(
    cities: DataFrame,
    transport: Transport,
    landing: str,
    run_ids: range,
    run_date: date | None = None,
    run_kind: str = "daily",
    days: int = 1,
    now: datetime | None = None,
) -> FetchResult:
    """Fetch the days before the run date for every city and append the responses to ``landing``.

    Cities are distributed evenly across the runs, and failed responses are landed too. Downstream
    stages read the landing folder. A retry of these runs skips the cities they already landed.
    """
    spark = cities.sparkSession
    files.make_folder(spark, landing)
    day = load_window(run_date)[1] if run_kind == "daily" else None

    def read_responses() -> DataFrame:
        in_run_range = F.col("run_id").between(run_ids[0], run_ids[-1])
        return read_landed(spark, landing, run_kind, day).filter(in_run_range)

    pending = cities.select("city_name", *COORDINATES).join(
        read_responses(), "city_name", "left_anti"
    )
    _send_and_land(
        with_request(pending, run_date, days),
        transport,
        landing,
        run_ids,
        run_kind,
        now,
    )
    return _report_fetch(read_responses())


def fetch_requests(
    store: Store,
    requests: DataFrame,
    transport: Transport,
    landing: str,
    run_kind: str,
    now: datetime | None = None,
    run_size: int | None = RUN_SIZE,
) -> FetchResult:
    """Fetch and land requests given by ``city_name``, coordinates, ``start_date`` and ``end_date``.

    Rows with a null in any of these columns are dropped. Requests already landed for this run kind
    on the same UTC day are skipped, so a restart sends only the rest. The result includes both the
    new and the previously landed responses.
    """
    now = now or datetime.now(UTC)
    today = now.astimezone(UTC).date()
    files.make_folder(store.spark, landing)
    typed = requests.withColumns(
        {name: F.col(name).cast("date") for name in REQUEST_KEY[1:]}
    )
    unique_requests = materialize(
        typed.select(*REQUEST_KEY, *COORDINATES).dropna().distinct()
    )

    def read_responses() -> DataFrame:
        responses = read_landed(store.spark, landing, run_kind, today)
        return responses.filter(utc_date("fetched_at") == today)

    pending = materialize(
        unique_requests.join(read_responses(), REQUEST_KEY, "left_anti")
    )
    run_ids = new_run_ids(store, landing, pending.count(), run_size)
    _send_and_land(as_requests(pending), transport, landing, run_ids, run_kind, now)
    return _report_fetch(
        read_responses().join(unique_requests, REQUEST_KEY, "left_semi")
    )


def _send_and_land(
    requests: DataFrame,
    transport: Transport,
    landing: str,
    run_ids: range,
    run_kind: str,
    now: datetime | None,
) -> None:
    """Assign requests to runs round-robin, then send them and land the responses in batches."""
    landed = _read_all_landed(requests.sparkSession, landing)
    last_seq = landed.selectExpr("coalesce(max(payload_seq), 0)").first()[0]
    with_sort_key = requests.withColumn("request", F.struct(*REQUEST_KEY, *COORDINATES))
    assigned = with_row_index(with_sort_key, "request", "nth").select(
        *requests.columns,
        (F.col("nth") + (last_seq + 1)).alias("payload_seq"),
        (F.col("nth") % max(len(run_ids), 1) + run_ids.start).alias("run_id"),
        F.lit(run_kind).alias("run_kind"),
    )
    assigned = materialize(assigned.sortWithinPartitions("run_id"))
    for start_id in run_ids[::RUNS_PER_UNIT]:
        batch = assigned.filter(
            F.col("run_id").between(start_id, start_id + RUNS_PER_UNIT - 1)
        )
        land_responses(
            transport(batch).withColumn("fetched_at", audit_timestamp(now)), landing
        )


def _report_fetch(responses: DataFrame) -> FetchResult:
    result = FetchResult(
        responses, *responses.selectExpr("count(*)", f"count_if(NOT {HTTP_OK})").first()
    )
    if not result.ok:
        logger.error(
            "extract failed: %d of %d requests not ok",
            result.n_failed,
            result.n_requests,
        )
    return result


def _read_all_landed(spark: SparkSession, landing: str) -> DataFrame:
    files.make_folder(spark, landing)
    return read_declared(spark, landing, API_PAYLOADS)


def request_plan(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 7, 9)
) -> DataFrame:
    """Return the requests that the daily and backfill jobs would send for the city list."""
    requests, skipped = plan_requests(Tables(spark, data_dir).city_config, run_date)
    n_skipped, first_pos = skipped.selectExpr("count(*)", "min(list_pos)").first()
    if n_skipped:
        logger.warning(
            "no request for %d entries without a name or coordinates, the first at position %d",
            n_skipped,
            first_pos,
        )
    return requests


def fetch_payloads(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2026, 1, 20),
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch, land and return each city's response for the day before the run date.

    The default transport replays recorded responses.
    """
    tables = Tables(spark, data_dir)
    transport = transport or replay_transport(tables.api_payloads)
    landing = new_folder(spark, "landing")
    result = fetch_runs(
        tables.cities, transport, landing, range(1, 2), run_date, now=FIXED_CLOCK
    )
    return result.responses.selectExpr(
        "city_name",
        "end_date AS request_date",
        "http_status",
        "body",
        f"{HTTP_OK} AS ok",
    )
