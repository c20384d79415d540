import pytest


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, without words, short, repeated and long, beside columns named like results."""
    texts = [None, "", " \n\t", "one", "Two words", "a b c d e f g h", "A b c  d e f\ng h", "x " * 30000, "é漢字 😀 <|im_end|> ▁▁", "the of and " * 40]
    rows = [(i, t, "en" if i % 2 else None, "kept", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, score double")
