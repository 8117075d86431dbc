"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample
folders (and ``odd``, a small copy with NULLs and repeated keys) is taken
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from vaultline.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sample data folders", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "vaultline-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
