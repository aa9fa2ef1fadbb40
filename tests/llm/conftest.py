import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


def make_docs(spark, rows, extra=True):
    """Documents as (id, text) rows, with extra columns named like the operators' own."""
    schema = "doc_id long, text string" + (", id string, kept boolean, size string, digest string" if extra else "")
    return spark.createDataFrame([(*row, *(("x", None, "y", "z") if extra else ())) for row in rows], schema)
