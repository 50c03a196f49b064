import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from quantweave.session import checkpoint_dir, get_session

    s = get_session("local[8]", 8, app="quantweave-tests")
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
