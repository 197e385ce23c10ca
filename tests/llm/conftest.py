import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def documents(request, spark, data_root):
    """The documents of one data folder, with their rows; a missing folder is skipped."""
    path = os.path.join(data_root, request.param, "documents.parquet")
    if not os.path.exists(path):
        pytest.skip("no such table")
    df = spark.read.parquet(path)
    return df, [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
