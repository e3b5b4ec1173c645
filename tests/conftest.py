"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and the small ``odd`` copy with nulls and repeats).
"""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder of test tables", pytrace=False)
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers must import the package; the JVM inherits this variable.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
    if REPO not in sys.path:
        sys.path.insert(0, REPO)
    from routewise.config import build_session

    session = build_session(
        "routewise-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


SCALES = os.environ.get("ROUTEWISE_TEST_SCALES", "sf0.001,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def tables(request) -> str:
    """A table folder: by default the smallest scale and the copy with odd rows
    (``ROUTEWISE_TEST_SCALES`` picks others, comma-separated)."""
    folder = os.path.join(data_dir(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")
