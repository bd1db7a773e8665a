"""Shared fixtures: one local Spark session and the folder of landed test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from linkpulse.session import CHECKPOINT_CONF, build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the landed test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="linkpulse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_CONF, None):
        folder = tempfile.mkdtemp(prefix="linkpulse-tests-")
        session.conf.set(CHECKPOINT_CONF, folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of landed tables by name: ``tables("sf0.01")``."""
    root = data_dir()
    return lambda name: os.path.join(root, name)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
