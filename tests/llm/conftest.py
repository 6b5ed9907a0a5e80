import pytest
from pyspark.sql import types as T

LONG, TEXT = T.LongType(), T.StringType()


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) pairs, with extra columns whose names clash with inner ones."""
    names = ["lang", "source", "id", "fp", "head", "key", "_row"]
    schema = T.StructType([T.StructField("doc_id", LONG), T.StructField("text", TEXT),
                           *(T.StructField(n, TEXT) for n in names)])

    def build(rows, source="host"):
        return spark.createDataFrame([(i, t, "en", source, *["x"] * 5) for i, t in rows], schema)

    return build


@pytest.fixture
def tokenizer():
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
