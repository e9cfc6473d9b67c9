"""Upserts into partitioned Parquet by dynamic partition overwrite."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skyledger.sources import files
from skyledger.sources.scratch import materialize

_ADDED_COLUMNS = "_added_columns"
_ID_BLOCK_BITS = 22
_ID_BLOCKS = 64
_IS_NEW = "_is_new"
_ROWS_PER_TASK = 1_000_000


def by_year(name: str, day: str) -> dict[str, str]:
    """Partition by the year of a SQL date expression."""
    return {f"{name}_year": f"year({day})"}


def by_month(name: str, day: str) -> dict[str, str]:
    """Partition by the year and then the month of a SQL date expression."""
    return {**by_year(name, day), f"{name}_month": f"trunc({day}, 'month')"}


def partition_by_week(name: str, timestamp_expr: str) -> dict[str, str]:
    """Partition by the number of whole weeks from the Unix epoch to a SQL timestamp expression."""
    return {f"{name}_week": f"int(floor(unix_seconds({timestamp_expr}) / (7 * 86400)))"}


def partition_by_id_block(column: str) -> dict[str, str]:
    """Partition by ID block, which co-locates recent IDs and bounds the partition count."""
    return {
        "id_block": f"int(pmod(shiftright({column}, {_ID_BLOCK_BITS}), {_ID_BLOCKS}))"
    }


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per key.

    ``partitions`` maps each partition column, outermost first, to a SQL expression whose value
    never changes for a key. A write overwrites only the affected partitions. Spark stages the
    new files and commits them once every task has succeeded, so a failed write leaves the old
    rows readable.

    Until the first write, reads return the ``initial`` rows, if given; that write persists them.
    It also creates the ``marker`` directory, which the table's owner uses to record the layout.
    """

    spark: SparkSession
    path: str
    declared: StructType
    key: Sequence[str]
    partitions: Mapping[str, str]
    initial: DataFrame | None = None
    marker: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any added with ``add_column``."""
        added_cols = files.list_folder(self.spark, f"{self.path}/{_ADDED_COLUMNS}")
        if not added_cols:
            return self.declared
        return StructType([*self.declared, *StructType.fromDDL(", ".join(added_cols))])

    def create(self) -> None:
        """Create the table if missing, with an empty file so that readers can infer its schema."""
        self._mark()
        if not files.list_folder(self.spark, self.path):
            self._no_rows().write.parquet(self.path, mode="append")

    def add_column(self, name: str, dtype: DataType) -> None:
        """Add a nullable column without rewriting files. It reads as null for existing rows."""
        files.make_folder(
            self.spark, f"{self.path}/{_ADDED_COLUMNS}/{name} {dtype.simpleString()}"
        )

    def recover(self) -> Self:
        """Restore any partition lost because the previous writer was killed mid-commit.

        Spark deletes the old directory before moving the new one in, so the rows may exist only in
        its staging directory. Call this before writing, and never while another writer is active.
        """
        partition_glob = "/".join(f"{name}=*" for name in self.partitions)
        for staging_dir in files.glob_newest_first(
            self.spark, f"{self.path}/.spark-staging-*"
        ):
            if "_temporary" in files.list_folder(self.spark, staging_dir):
                continue  # Killed before the commit began, so the staged files are incomplete.
            for staged in files.glob_newest_first(
                self.spark, f"{staging_dir}/{partition_glob}"
            ):
                files.move_if_absent(
                    self.spark, staged, self.path + staged.removeprefix(staging_dir)
                )
        return self

    def has_files(self) -> bool:
        """Return whether any partition has been written."""
        return any("=" in name for name in files.list_folder(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return the current rows. The result is stale after a write, so read again."""
        if self.has_files():
            return self._scan().drop(*self.partitions)
        if self.initial is None:
            return self._no_rows()
        return self._no_rows().unionByName(self.initial, allowMissingColumns=True)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Return the stored rows in the partitions that writing ``df`` would overwrite."""
        if not self.has_files():
            return self.read()
        partition_expr = " || '/' || ".join(
            f"string({name})" for name in self.partitions
        )
        affected_partitions = (
            self._placed(df).selectExpr(partition_expr).distinct().collect()
        )
        in_list = ", ".join(f"'{value}'" for (value,) in affected_partitions) or "NULL"
        return (
            self._scan()
            .filter(f"({partition_expr}) IN ({in_list})")
            .drop(*self.partitions)
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, which must be unique by key. Omitted columns keep their stored values."""

        def union_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
            filled = self._completed(updates, stored)
            if self._is_blank():
                return stored.unionByName(filled)
            flagged = (
                updates if filled is updates else materialize(filled)
            ).withColumn(_IS_NEW, F.lit(True))
            return stored.withColumn(_IS_NEW, F.lit(False)).unionByName(flagged)

        self.merge(df, union_updates)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        key_cols = list(self.key)
        self.merge(
            df,
            lambda stored, incoming: stored.unionByName(
                incoming.join(stored, key_cols, "left_anti"), allowMissingColumns=True
            ),
        )

    def delete(self, df: DataFrame, replacements: DataFrame | None = None) -> None:
        """Delete the keys in ``df``, upserting any ``replacements`` for them in the same write.

        Spark overwrites only partitions that receive a row, so an emptied partition gets an
        all-null placeholder row, which readers filter out.
        """
        keys = materialize(df.select(*self.key))
        stored = self.read_beside(keys)
        remaining = stored.join(keys, list(self.key), "left_anti")
        if replacements is not None:
            replaced = stored.join(keys, list(self.key), "left_semi")
            remaining = remaining.unionByName(self._completed(replacements, replaced))
        remaining = materialize(self._placed(remaining))
        partition_cols = list(self.partitions)
        emptied = (
            self._placed(keys)
            .select(partition_cols)
            .subtract(remaining.select(partition_cols).distinct())
        )
        self._write(remaining.unionByName(emptied, allowMissingColumns=True))

    def fold(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``df``, unique by key, with the stored rows and ``aggregate`` to one row per key.

        Returns the updated contents of the affected partitions.
        """
        if self._is_blank():
            self.replace_partitions(df)
            return self.read()
        df = materialize(df)
        self.replace_partitions(aggregate(self.read_beside(df).unionByName(df)))
        return self.read_beside(df)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``combine(stored, df)``."""
        if self._is_blank():
            stored = self.read()
        else:
            df = materialize(df)
            stored = self.read_beside(df)
        self.replace_partitions(combine(stored, df))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite each affected partition with its rows from ``df``.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        Rows that an upsert has flagged as new supersede stored rows with the same key.
        """
        self._write(self._placed(df))

    def _completed(self, updates: DataFrame, stored: DataFrame) -> DataFrame:
        """Fill in the columns missing from ``updates`` with their stored values."""
        key_cols = list(self.key)
        missing_cols = [name for name in stored.columns if name not in updates.columns]
        return (
            updates.join(stored.select(*key_cols, *missing_cols), key_cols, "left")
            if missing_cols
            else updates
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Select the table columns present in ``df`` and append the partition columns."""
        columns = [name for name in (*self.schema.names, _IS_NEW) if name in df.columns]
        return df.select(
            *columns,
            *[F.expr(expr).alias(name) for name, expr in self.partitions.items()],
        )

    def _without_displaced(self, df: DataFrame) -> DataFrame:
        """Range-partition rows in file sort order and drop those superseded by a new row.

        A join would shuffle the stored rows once to match keys and again for the write. One range
        shuffle serves both, and adaptive query execution coalesces the ranges when they are small.
        """
        sort_cols = [*self.partitions, *self.key]
        n_tasks = df.count() // _ROWS_PER_TASK
        is_large = n_tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = df.repartitionByRange(
            *([n_tasks] if is_large else []), *sort_cols
        )
        has_null_key = " OR ".join(f"{name} IS NULL" for name in self.key)
        return (
            repartitioned.withColumn(
                "_has_new", F.max(_IS_NEW).over(Window.partitionBy(sort_cols))
            )
            .filter(f"{_IS_NEW} OR NOT _has_new OR {has_null_key}")
            .drop(_IS_NEW, "_has_new")
        )

    def _write(self, df: DataFrame) -> None:
        self._mark()
        if _IS_NEW in df.columns:
            repartitioned = self._without_displaced(df)
        else:
            repartitioned = df.hint("rebalance", *self.partitions)
        (
            repartitioned.sortWithinPartitions(*self.partitions, *self.key)
            .write.partitionBy(*self.partitions)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite")
        )

    def _scan(self) -> DataFrame:
        has_key = " OR ".join(f"{name} IS NOT NULL" for name in self.key)
        return self.spark.read.schema(self.schema).parquet(self.path).filter(has_key)

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")

    def _mark(self) -> None:
        if self.marker:
            files.make_folder(self.spark, self.marker)

    def _is_blank(self) -> bool:
        return self.initial is None and not self.has_files()
