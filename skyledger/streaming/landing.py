"""Read a landing directory as a stream and process the available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.scratch import scratch_scope
from skyledger.sources.tables import is_landing_schema

# Split a large backlog into micro-batches so that a restart reprocesses at most one of them.
FILES_PER_BATCH = 10_000


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if its path is a glob pattern.
    parent, slash, name = landing_path.rstrip("/").rpartition("/")
    df = reader.parquet(
        f"{parent}{slash}{{{name}}}", recursiveFileLookup=is_landing_schema(schema)
    )
    return df.selectExpr(*schema.names)


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of data since the last checkpoint, then return.

    An interrupted batch is replayed with the same batch ID. Each batch's scratch tables are
    cleaned up as soon as it finishes.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    writer.foreachBatch(process_with_cleanup).start().awaitTermination()
