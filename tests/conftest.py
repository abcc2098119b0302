"""Fixtures for a local Spark session and the datasets used by the query tests."""

import os
from pathlib import Path

import pytest

from clonetally.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables

BUILT_DATASETS = {"built": write_edge_case_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="built,sf0.001,odd,empty",
        help="comma-separated data for the query tests: built, empty, or folders under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Every sort and aggregation allocates a memory page up front, and the default size far exceeds these tables.
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a function that resolves a dataset name to its directory."""
    generated_dirs = {}
    for name, write_tables in BUILT_DATASETS.items():
        generated_dirs[name] = tmp_path_factory.mktemp(name)
        write_tables(generated_dirs[name])

    def resolve_dataset_dir(name):
        if name not in generated_dirs and "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds the tables of {name}",
                pytrace=False,
            )
        return str(generated_dirs.get(name) or Path(os.environ["TEST_DATA_DIR"]) / name)

    return resolve_dataset_dir
