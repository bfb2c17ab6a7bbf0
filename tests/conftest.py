"""Shared fixtures: one local Spark session and the table folders of TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from linkscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="linkscope-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new empty folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="linkscope-test-")
