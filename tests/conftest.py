import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from stocktake.session import build_session

    work = tempfile.mkdtemp(prefix="stocktake-tests-")
    s = build_session(
        "local[4]",
        "stocktake-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": work,
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd") if not os.path.isdir(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ) else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
