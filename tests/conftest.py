"""Shared fixtures: one local Spark session and the sample-table folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the
``odd`` sample comes from the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def spark():
    from quire.session import build_session
    from quire.session import shared_dir
    session = build_session(
        "local[4]", app_name="quire-tests", shuffle_partitions=4,
        extra_conf={"spark.driver.memory": "4g",
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4"})
    # The session's spark.checkpoint.dir is used; a temporary one only when unset.
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="quire-test-run-")
