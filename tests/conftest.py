import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from sensorgrid.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="sensorgrid-tests")
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_root(s)
    yield s
    s.stop()
