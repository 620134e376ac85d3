import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from folio.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "folio-tests", 8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("0.001")

