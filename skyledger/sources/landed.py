"""The landing zone, which stores raw responses so that later stages need not refetch them.

Fetched responses are partitioned as ``kind=<run kind>/day=<day>``. The day is the requested date
for a daily run, and otherwise the UTC fetch date. Every file contains all columns, so files that
other producers write directly to the landing directory are read as well.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.schemas import API_PAYLOADS
from skyledger.sources import files
from skyledger.sources.tables import read_declared


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to the landing zone."""
    typed = responses.select(
        [F.col(field.name).cast(field.dataType) for field in API_PAYLOADS]
    )
    day = F.when(F.col("run_kind") == "daily", F.col("end_date")).otherwise(
        utc_date("fetched_at")
    )
    output_df = typed.withColumns({"kind": F.col("run_kind"), "day": day})
    output_df.write.partitionBy("kind", "day").parquet(landing_dir, mode="append")


def read_landed(
    spark: SparkSession, landing_dir: str, run_kind: str, day: date | None = None
) -> DataFrame:
    """Read the responses for one run kind, pruning the partitions of other kinds or days."""
    paths = [landing_dir]
    names = files.list_folder(spark, landing_dir)
    if any(name.startswith("kind=") for name in names):
        paths = [
            f"{landing_dir}/{name}"
            for name in names
            if not name.startswith(("kind=", "_", "."))
        ]
        partition_path = f"{landing_dir}/kind={run_kind}" + (
            f"/day={day}" if day else ""
        )
        paths += [partition_path] if files.list_folder(spark, partition_path) else []
    return read_declared(spark, paths, API_PAYLOADS).filter(
        F.col("run_kind") == run_kind
    )


def filter_by_runs(responses: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Filter responses to the given runs, pushing down the ID range so that the scan skips files."""
    min_run_id, max_run_id = run_ids.selectExpr("min(run_id)", "max(run_id)").first()
    in_range = responses.filter(F.col("run_id").between(min_run_id, max_run_id))
    return in_range.join(run_ids, "run_id", "left_semi")
