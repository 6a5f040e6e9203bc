import os
import tempfile

import pytest

from eventml.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", "eventml-tests", 4, {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="eventml-test-")})


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


#: Made up for these tests: null, empty, blank, repeated and very long texts, a null id, and columns that jobs also use.
ROWS = [(1, "the river runs under the old stone bridge near town", "en", "a", 1, 7), (2, None, None, None, None, None),
        (3, "", "en", "a", 0, 7), (3, "", "en", "a", 0, 7), (4, " \t\n ", "de", "b", 4, None), (None, "no id here", "en", "a", 10, 1),
        (5, "word " * 30_000, "en", "b", 150_000, 2),
        (6, "the river runs under the old stone bridge near town", "en", "c", 1, 7)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"


@pytest.fixture(scope="session")
def few(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
