import os
import tempfile

import pytest

from cohortcast.session import build_session, use_shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "cohortcast-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        use_shared_dir(session, tempfile.mkdtemp(prefix="cohortcast-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cohortcast-scratch-")
