import pytest
from pyspark.sql import functions as F

# Made up for the tests: texts with the odd forms that documents take.
ODD_TEXTS = [None, "", "   \n", "one", "One TWO\x0bthree", "ΣΑΣ é ﬁ \x1c x", "a b c d e f g h " * 400, "same words here now", "same words here now"]


@pytest.fixture
def odd_docs(spark):
    """Documents with null, empty, short, long and repeated texts and columns with names that the operators use themselves."""
    rows = [(i, text, i * 7) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    return docs.withColumn("score", F.lit("x")).withColumn("key", F.lit(None).cast("string"))


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
