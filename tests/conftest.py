import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from logstrata.operators import enrich, graphs, joins, sequences, similarity
from logstrata.session import build_session, overridden
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession that uses a daylight saving time zone and retries failed tasks once."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            # The remaining settings only reduce startup overhead for thousands of tiny jobs.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_tables_path(name: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(folder, name)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the sample dataset path: four weeks of web shop logs and a thousand documents."""
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def busy_shop_dir() -> str:
    """Return the dataset path for the same shop with ten times the traffic."""
    return _sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark, monkeypatch) -> Iterator[None]:
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(sequences, "SLICE_ROWS", 40)
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 3)
    monkeypatch.setattr(similarity, "TILE", 8)
    monkeypatch.setattr(enrich, "MOST_INLINE_RULES", 1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
