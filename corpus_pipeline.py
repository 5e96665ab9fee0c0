"""Prepare a corpus for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan
from civicflow.session import work_dir
from civicflow.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text to read; one without a language gets the predicted one.

    Every text is put to the network; a language that a document came with stays.
    If no document has a language there is nothing to learn from, and none gets one.
    """
    readable = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(readable, language_id.learn(docs), carry=tuple(docs.columns))
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(language_id.UNKNOWN))).alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"row.{c}") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.mark_copies(docs, carry=docs.columns).where("kept").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group linked by a similarity of 75 % or more."""
    return jaccard_join.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by the secrets' kinds."""
    found = secret_scan.find_secrets(docs, carry=tuple(docs.columns))
    text = secret_scan.redact(F.col("row.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.when(F.size("spans") == 0, F.col("row.n_chars")).otherwise(F.length(text))}
    return found.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in as few sequences of 1,024 tokens as possible."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result and reading it again for the next."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), work_dir(spark, "corpus")
    for nth, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{nth}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
