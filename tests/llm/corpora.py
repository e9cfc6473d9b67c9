"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "address block component copies doc_key fingerprint key label least n_words p rate row seed"
    " shard_3 slot_3 words x"
).split()


def words_of(text: str | None) -> list[str]:
    """Split text into words using a regex equivalent of the operators' tokenizer."""
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def generate_text(
    seed: int, n_words: int, prefix: str = "w", vocabulary: int = 5000
) -> str:
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(n_words))


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame of up to three partitions, adding columns that collide with internal ones."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types.items())
    )
    extra_columns = {
        name: F.lit(name) for name in COLLIDING_COLUMN_NAMES if name not in column_types
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows covering null, empty, wordless and long text, a null id, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "One",
        "Ünï ÇODE ünï çode 😀 x",
        generate_text(-1, 70_000),
    ]
    duplicate_row = (first_id + 20, generate_text(-2, 40, "r"))
    id_edge_cases = [
        (None, generate_text(-3, 40, "n")),
        duplicate_row,
        duplicate_row,
        (first_id + 20, generate_text(-4, 40, "o")),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
