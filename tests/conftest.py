"""Shared test fixtures."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import SparkSession

from cardmart.inputs import Inputs
from cardmart.session import STARTUP_SETTINGS, apply_defaults
from cardmart.sources.database import Database
from cardmart.sources.warehouse import Warehouse
from tests import feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return apply_defaults(session)


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a copy of the smallest test dataset with edge-case records, fuzzed values and a hot card key added."""
    return feeds.write_fuzzed_folder(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def inputs_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Sequence[dict]], Inputs]:
    """Return a factory that builds pipeline inputs from records, using the small catalogs and synonyms."""
    return lambda records: Inputs.from_folder(
        spark, feeds.write_data_folder(tmp_path_factory.mktemp("inputs"), records)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database.in_process(spark, f"test{uuid.uuid4().hex}")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
