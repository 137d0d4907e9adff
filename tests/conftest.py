import os
from pathlib import Path

import pytest
from deedmark.plans.modelling.evaluation import final_evaluation
from deedmark.session import session_builder
from tests.odd_rows import make_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("deedmark tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to sample tables with about 4,000 training rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), [])
    )


def pytest_collection_modifyitems(items):
    """Run tests that use `full_size_evaluation` last, so its model training does not block other tests."""
    items.sort(key=lambda item: "full_size_evaluation" in item.fixturenames)


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "out")
