"""The directory that holds a streaming job's checkpoint and tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.layout import COARSE_LAYOUT, Layout
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import table_path
from skyledger.streaming.landing import process_available_batches


@dataclass(frozen=True)
class LiveFolder:
    """A job's state directory. Rerunning with the same directory resumes from its checkpoint."""

    spark: SparkSession
    root: str
    layout_if_new: Layout = Layout()

    @classmethod
    def fresh(cls, spark: SparkSession) -> "LiveFolder":
        """Create a directory in scratch space for a job with no prior state."""
        return cls(spark, new_folder(spark, "live"), COARSE_LAYOUT)

    @property
    def layout(self) -> Layout:
        """The partition layout of this directory's time series tables."""
        return self.layout_if_new.unless_fixed(self.spark, self.root)

    def table(
        self, name: str, columns: str, key: Sequence[str], partitions: Mapping[str, str]
    ) -> KeyedTable:
        """Open the named table in this directory. ``columns`` is its schema as a DDL string."""
        path = table_path(self.root, name)
        schema = StructType.fromDDL(columns)
        marker = self.layout.marker(self.root)
        return KeyedTable(
            self.spark, path, schema, key, partitions, marker=marker
        ).recover()

    def follow(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch that has arrived since the last run."""
        process_available_batches(
            stream, f"{self.root}/checkpoint", lambda batch, _: process_batch(batch)
        )
