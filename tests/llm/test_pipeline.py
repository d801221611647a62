"""The stages of the corpus pipeline on the sample tables with nulls and repeated rows."""

import os

import corpus_pipeline
from tillwise.llm.common import scan


def test_stages_hand_documents_on(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    docs = scan(spark, source, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, source))
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.pack(spark, docs, source)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_accept_an_empty_table(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    empty = scan(spark, source, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, source).count() == 0


def test_different_texts_of_one_id_are_judged_apart(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(90)) for w in ("tea", "cup"))
    rows = [(1, one), (1, other), (1, other), (2, one), (3, other), (None, one)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, other), (None, one)], key=str)
