import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from coverwise.session import build_session

    ckpt = tempfile.mkdtemp(prefix="coverwise-test-ckpt-")
    s = build_session("local[8]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root():
    """The small table folder with nulls, repeated rows and repeated keys when
    present next to the scale folders, else the smallest scale."""
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(base, "odd")
    return odd if os.path.isdir(odd) else os.path.join(base, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="coverwise-test-")
