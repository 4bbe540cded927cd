"""The corpus pipeline, stage by stage. The added texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from lakeaudit.llm.common import read_table


def test_each_stage_works_on_what_the_one_before_kept(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == before and tokens.filter("not restored").isEmpty()


def test_copies_and_leaks_go_and_other_documents_stay(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    item = read_table(spark, sf001, "benchmark").filter(F.length("text") > 100).first()["text"]
    prose = docs.filter("n_chars between 2000 and 4000 and lang = 'en'").orderBy("doc_id").limit(1)
    text = prose.first()["text"]
    planted = [(10**6, f"{text} end"), (10**6 + 1, f"{text} End"), (10**6 + 2, f"{text} {item}")]
    more = spark.createDataFrame(planted, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars")
    )
    some = docs.limit(100).union(more)
    left = {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, some, sf001).collect()}
    assert 10**6 + 1 not in left
    clean = {r["doc_id"] for r in corpus_pipeline.drop_leaks(spark, more, sf001).collect()}
    assert clean == {10**6, 10**6 + 1}


def test_stages_take_odd_rows(spark, sf001, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf001).count() <= odd_docs.count()
        assert stage(spark, no_docs, sf001).isEmpty()
