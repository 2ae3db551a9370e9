import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def documents(spark, tiny):
    """Real documents with odd rows put in: null, empty, symbols only, repeated and very long texts."""
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "lang").collect()]
    words = rows[0][1].split()
    odd = [None, "", " \t\n", "?!", "A", "a b", rows[3][1], rows[3][1] + " end", "x" * 5000, " ".join(words * 60), "É ß 新 聞 123 <|endoftext|>fin's"]
    return rows + [(10_000 + i, text, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="session")
def frame(spark, documents):
    """The documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(*r, 1, "x", 0.5, 7) for r in documents],
        "doc_id long, text string, lang string, key long, n_tokens string, score double, row long",
    ).repartition(5)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
