"""The corpus pipeline over small tables; the texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(300)}" for _ in range(n))


def row(key, text):
    return key, text, "en", "a", len(text or "")


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """Labels and a benchmark for the documents below; a toxic text has the word ``zorch``."""
    rng = random.Random(2)
    item = sentence(rng, 40)
    train = [(i, sentence(rng, 30) + (" zorch zorch " if i % 2 else " ") + sentence(rng, 5)) for i in range(200)]
    folder = f"{scratch}/pipeline_tables"
    spark.createDataFrame([(i, 1, i % 2) for i, _ in train], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    own = sentence(rng, 120)
    rows = [row(i, t) for i, t in train] + [
        row(1000, own), row(1000, own), row(1001, own + " more"), row(1002, "x " + item), row(1003, None), row(1004, ""),
        row(1005, "plain words only"), row(1005, "plain words only"), row(None, "without an id")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.collect() if r.doc_id is None or r.doc_id >= 1000), key=str)


def test_each_stage_drops_what_it_is_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    others = [1003, 1004, 1005, 1005, None]
    calm = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert ids(calm) == [1000, 1000, 1001, 1002, *others]
    assert {r.doc_id % 2 for r in calm.where("doc_id < 200").collect()} == {0}
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, tables)) == [1000, 1002, 1003, 1004, 1005, None]
    assert ids(corpus_pipeline.cut_repeated_passages(spark, docs, tables)) == [1000, 1001, 1002, *others]
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, tables)) == [1000, 1000, 1001, *others]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == corpus_pipeline.COLUMNS


def test_a_run_keeps_a_repeated_document_once(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert ids(found) == [1000, 1003, 1004, 1005, None]
    assert found.where("doc_id < 200").count() == 100


def test_no_documents_pass_through_every_stage(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).isEmpty()


def test_a_cut_within_a_character_leaves_whole_characters(spark, sf001):
    shared = "".join(f"passage part {i}, " for i in range(20))
    # é and è begin with the same byte, which the repeated string takes along.
    rows = [(1, "first " + shared + "é end", "en", "a", 1), (2, "second " + shared + "è end", "en", "a", 1), (3, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf001).collect()}
    assert kept == {1: rows[0][1], 2: "second end", 3: None}
