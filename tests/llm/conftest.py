import os

import pytest

from gridcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=4, driver_memory="4g")


@pytest.fixture(scope="session")
def tables():
    """The smallest folder of document tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def docs(spark):
    """Made-up rows for tests: empty, null, repeated and long texts, copies, a null
    id, and columns whose names operators also use."""
    line = "The quick brown fox jumps over the lazy dog. Then it sleeps under a tree! Nobody saw it again? "
    other = "".join(f"Word{i % 97} follows word{i % 89} here. " for i in range(4000))
    rows = [(1, line * 3), (2, line * 3), (3, ""), (4, None), (5, " \n\t "), (6, "one"), (7, other), (None, "No id here."),
            (8, "çà et là " * 40), (9, line * 3 + "One more sentence."), (10, "x" * 700), (6, "one")]
    return spark.createDataFrame([(i, t, "en", "a", "b") for i, t in rows], "doc_id long, text string, lang string, n_words string, key string")
