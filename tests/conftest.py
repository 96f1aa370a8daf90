"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from certloom.operators.blocks import BLOCK_ROWS_CONF_KEY
from certloom.operators.joins import BROADCAST_ROWS_SETTING
from certloom.operators.tuning import session_settings
from certloom.session import build_session
from certloom.sinks import folders
from certloom.sinks.folders import OutputFolder
from certloom.sources.tables import SCHEMAS
from tests.builders import write_tables
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    """Create the shared session. Its time zone is deliberately far from UTC, as results must not depend on it."""
    session = build_session(
        "certloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small dataset plus handwritten edge-case rows."""
    tables = {}
    for name in SCHEMAS:
        base_rows = [
            tuple(row.values())
            for row in pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        ]
        tables[name] = base_rows + EDGE_CASE_ROWS.get(name, [])
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def tables(tmp_path):
    """Provide a function that writes tables to a per-test directory and returns its path."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "job output")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths: four-row blocks, no broadcast joins and no partition coalescing."""
    settings = {
        BLOCK_ROWS_CONF_KEY: "4",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def crashing(monkeypatch):
    """Provide a context manager that injects and expects a crash between writing and publishing a given load."""

    @contextmanager
    def crash_before_publish(folder: OutputFolder, load_number: int):
        original_create_marker = folders.create_marker

        def create_marker_or_crash(spark, path):
            if path.startswith(f"{folder.path}/_published/{load_number:010d}"):
                raise InterruptedError("stopped on purpose")
            original_create_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(folders, "create_marker", create_marker_or_crash)
            yield

    return crash_before_publish
