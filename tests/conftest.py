import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from leaguelake.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="leaguelake-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "leaguelake-tests",
        master="local[4]",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="6g",
        spark__ui__showConsoleProgress="false",
        spark__checkpoint__dir=str(scratch / "checkpoints"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
