import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from markbook.session import build_session

    # Tests run on one machine, so a local folder stands in for shared storage.
    checkpoint = tempfile.mkdtemp(prefix="markbook-test-")
    s = build_session("local[4]", "markbook-tests", 8,
                      {"spark.checkpoint.dir": checkpoint,
                       "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tiny():
    from compare import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from compare import data_dir

    return data_dir("odd")
