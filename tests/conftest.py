import os

import pytest

from tests import odd_tables
from tierline.queries.inputs import load_examples
from tierline.session import get_spark_session
from tierline.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = get_spark_session("tierline-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of hand-written tables covering edge cases."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing an empty version of every table."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def examples(spark, small_dir):
    """Preprocessed listings with about 3300 training rows."""
    return load_examples(spark, small_dir)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table training path, which must never use MLlib's random forests."""
    monkeypatch.setattr("tierline.models.examples._LARGE_ROWS", 0)
    monkeypatch.delattr("tierline.models.boosting.LeanForest")
    monkeypatch.delattr("tierline.models.multiclass.RandomForestClassifier")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
