from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def docs(spark):
    from corpus import COLUMNS, documents

    return spark.createDataFrame(documents(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    from corpus import COLUMNS

    return spark.createDataFrame([], COLUMNS)
