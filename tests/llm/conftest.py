import os

import pytest

#: Small documents made up for the tests: NULL and empty texts, copies, ties, one long text, unusual spaces.
ODD_TEXTS = [None, "", " ", "one", "the cat sat on the mat", "the cat sat on the mat", "a  b\n\n c\t d ", "é" * 7,
             "x\x85y\x1cz  ", "the quick brown fox " * 900, "<|endoftext|> it's 12345   ok", "\n", "of and " * 9000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """doc_id, text, lang, source and columns whose names operators might use themselves."""
    rows = [(i * 7 - 3, t, None if i % 5 == 0 else "en", [None, "b", "a", ""][i % 4], i, "kept")
            for i, t in enumerate(ODD_TEXTS * 3)]
    schema = "doc_id long, text string, lang string, source string, size int, shard string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
