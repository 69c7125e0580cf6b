import os

import pytest

from mailflow.session import build_session

TABLES = ["classifier_log", "validations", "tickets", "process_log", "customer_segments", "review_weights",
          "kpi_topics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """A folder of tables: 'sf0.01' and the like under TEST_DATA_DIR, or 'odd' beside it."""
    root = data_root()
    path = os.path.join(root, name)
    if os.path.isdir(path):
        return path
    return os.path.join(os.path.dirname(root.rstrip("/")), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="mailflow-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")
