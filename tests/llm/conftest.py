"""Rows that the tests of the corpus operators share.  All texts are made up for the tests."""

import os

import pytest

BASE = "the quick brown fox jumps over the lazy dog and runs through the wide green field until the sun goes down".split()


def near_copies(n):
    """``n`` texts that each differ from ``BASE`` in one word."""
    return [" ".join(BASE[:k % 20] + [f"word{k}"] + BASE[k % 20 + 1:]) for k in range(n)]


@pytest.fixture(scope="session")
def odd_texts():
    return [
        None, "", " ", "\n\n", "word", "two words", "a b  c\td e", "a b c d e", "A B C D E",
        "12345 !?", "ÉCOLE été 😀 naïve x", "x" * 5000, "<|endoftext|> special", *([" ".join(BASE)] * 4),
        *near_copies(12), " ".join(f"long{k % 700}" for k in range(30_000)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with missing and repeated values and with columns that operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"site{i % 4}", i, "clash")
            for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, row string"
    ).withColumnRenamed("row", "body").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def repeated_docs(odd_docs, spark):
    """Rows without an id and a row that is there twice."""
    return odd_docs.limit(0).unionByName(spark.createDataFrame(
        [(None, "same text here", "en", "s", 1, "x"), (None, None, None, None, None, None),
         (7, "same text here", "en", "s", 1, "x"), (7, "same text here", "en", "s", 1, "x")], odd_docs.schema))
