"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import (
    byte_pairs, context_tree, exact_dedup, jaccard_join, language_id, line_dedup, packing, secret_scan, sketches,
    token_alignment, token_store, warc,
)
from civicflow.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC, normalise the archives and list the records read back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages"))


def lines_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    return line_dedup.remove_spread_lines(_table(spark, tables_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with a byte-level vocabulary; digests of both."""
    return byte_pairs.code_digests(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    found = exact_dedup.mark_copies(_table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return sketches.fingerprint_edits(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = language_id.fold(F.col("doc_id")) == 2
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out)))
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files and list what reading them back gives."""
    return token_store.store_tokens(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, their digest and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["name"].isin(secret_scan.BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["name"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *map(count, secret_scan.BASE),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 1,024 tokens as possible."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id it reaches through links of 75 % or more similarity."""
    return jaccard_join.linked_components(_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return token_alignment.score_alignments(
        _table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six of seven folds of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = context_tree.score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
