import os
import tempfile

import pytest
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="clickwise-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clickwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def hashings(monkeypatch) -> list[int]:
    """The widths at which tables of impressions were hashed, one entry for each time."""
    widths, hash_rows = [], FeatureHasher._transform
    monkeypatch.setattr(FeatureHasher, "_transform", lambda self, rows: widths.append(self.getNumFeatures()) or hash_rows(self, rows))
    return widths


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
