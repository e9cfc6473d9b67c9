"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import run_concurrently
from skyledger.sources.files import make_temporary_folder, temporary_folder

# Maps each shared directory that this process has used to the process's own subdirectory.
_app_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _own_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")
    if shared_dir not in _app_folders:
        _app_folders[shared_dir] = make_temporary_folder(spark, shared_dir)
    return _app_folders[shared_dir]


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing scope, or else the application, ends.

    The path is under ``spark.checkpoint.dir``. If no checkpoint directory is set, it falls back to
    the SQL warehouse directory, which all executors also share.
    """
    return f"{_scope_folder.get() or _own_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block on exit, as long-running streams require."""
    with temporary_folder(spark, _own_folder(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates lineage and gives the optimizer the actual size. In a join, the result is then
    broadcast only if small and otherwise reshuffled, which lets adaptive query execution split
    skewed keys; it cannot when one side comes directly from an aggregate on the join key.

    Parquet is buffered and decoded in batches of hundreds or thousands of rows regardless of row
    size, but a batch never spans row groups. ``rows_per_group`` thus bounds memory for large rows.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "rows")
    write_options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )
