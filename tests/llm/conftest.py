import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Texts made up to be awkward: NULL, empty, white space only, control strings, several scripts, one very long word.
ODD_TEXTS = [None, "", " \n\t ", "a", "Two words", "  lead and  double ", "x\n\n y\r\nz", "naïve café 東京 12.5", "<|endoftext|> it's <|im_end|>\\", "ab" * 5000]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="session")
def documents(spark, medium):
    """The documents of the medium tables, with odd texts, a repeated row and a column named like one of the operators' own."""
    docs = spark.read.parquet(f"{medium}/documents.parquet").selectExpr("doc_id", "text", "lang as key")
    extra = [(-1 - i, t, "n") for i, t in enumerate(ODD_TEXTS)] + [(-4, "a", None)]
    return docs.unionByName(spark.createDataFrame(extra, docs.schema)).persist()


@pytest.fixture(scope="session")
def rows(documents):
    return [(r["doc_id"], r["text"]) for r in documents.collect()]


@pytest.fixture
def nothing(documents):
    return documents.limit(0)
