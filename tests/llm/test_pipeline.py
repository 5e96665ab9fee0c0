"""The corpus stages in a row.  The credential is made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, small_dir):
    docs, kept = spark.read.parquet(f"{small_dir}/documents.parquet"), None
    extra = spark.createDataFrame(
        [(10_001, None, "en", "s", 0), (10_002, "12 34", "en", "s", 5),
         (10_003, "the password = abcdefghijklmnop is here for all to see", "en", "s", 54)], docs.schema)
    docs = docs.unionByName(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 10_001 not in texts and 10_002 not in texts
    assert texts[10_003] == "the [assign] is here for all to see"
    assert corpus_pipeline.packed(spark, docs, small_dir).select("doc_id").distinct().count() == len(texts)


def test_missing_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 4 > 0, F.col("lang")))
    known = {r["doc_id"]: r["lang"] for r in some.collect()}
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.with_language(spark, some, small_dir).collect()}
    assert None in known.values() and None not in found.values()
    assert all(found[i] == lang for i, lang in known.items() if lang and i in found)
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.with_language(spark, none, small_dir)
    assert left.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0
    assert left.where("lang IS NOT NULL").isEmpty()


def test_every_text_is_identified(spark, small_dir, monkeypatch):
    docs, asked = spark.read.parquet(f"{small_dir}/documents.parquet"), []
    identify = corpus_pipeline.language_id.identify

    def counted(rows, *args, **kwargs):
        asked.append(rows.count())
        return identify(rows, *args, **kwargs)

    monkeypatch.setattr(corpus_pipeline.language_id, "identify", counted)
    known = docs.where("lang IS NOT NULL")
    left = corpus_pipeline.with_language(spark, known, small_dir)
    assert left.count() == sum(asked) == known.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_whole_run(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 0
