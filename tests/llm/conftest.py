import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Spark's Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, place int, text_key string, doc string"


@pytest.fixture(scope="session")
def spark():
    from markbook.session import build_session

    s = build_session("local[4]", "markbook-tests", 8,
                      {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="markbook-test-"),
                       "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) rows; it also has columns that operators use inside."""
    def make(rows, partitions=3):
        full = [(i, t, "en", f"src{(i or 0) % 3}" if i != 4 else None, len(t or ""), 1, "x", "y") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: NULL, empty, blank, one word, ties, repeats and a long one."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    prose = " ".join(words[(i * i) % 12] + str(i % 97) for i in range(400))
    lines = "first line here\nsecond line here\nthird line here\nfourth line here"
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose), (6, prose), (7, prose + " tail"),
            (8, "Été naïve 👍 text"), (9, lines), (10, "own start\n" + lines + "\nown end"), (10, "same id"),
            (11, "repeated row"), (11, "repeated row"), (None, "no id"), (None, None),
            (12, "# $ % & " * 30), (13, prose * 40), (14, "\n".join(["a b"] * 9))]
