import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.store import Store
from tests import builders
from tests.awkward import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create an on-disk store seeded with only the cities Alder (id 1) and Birch (id 2)."""
    store = Store(spark, str(tmp_path / "store"))
    cities = [builders.city(1, "Alder"), builders.city(2, "Birch")]
    store.cities.insert_missing(builders.frame(spark, "cities", cities))
    return store
