"""Shared fixtures for the Spark session and the test data folders."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime.files import Location
from riskloom.runtime.local import local_frame
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """A factory that builds a DataFrame from rows and a DDL schema."""
    return partial(local_frame, spark)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Tables with 240 labelled applications."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Tables with 2,400 labelled applications, enough to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Tables with 24,000 labelled applications."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The tiny tables with many more nulls, NaNs, zeros, duplicates and edge-case strings."""
    target = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(tiny_dir), target)
    return str(target)


@pytest.fixture(scope="session")
def no_history_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The tiny dataset's labelled applications, with every other table empty."""
    target = tmp_path_factory.mktemp("no_history")
    write_empty_tables(Path(tiny_dir), target)
    name = "application_train.parquet"
    (target / name).write_bytes((Path(tiny_dir) / name).read_bytes())
    return str(target)
