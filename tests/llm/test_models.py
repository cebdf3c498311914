"""Held-out accuracy of the text models over the labelled documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm import quality_model
from fetchlens.llm.labels import held_out, training_sample
from fetchlens.llm.quality_model import document_quality
from fetchlens.llm.scoring import score_texts
from fetchlens.llm.toxicity import document_toxicity, toxicity_scores


@pytest.mark.parametrize("query, label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_models_rank_held_out_documents(spark, sf01, query, label):
    labels = spark.read.parquet(table_path(sf01, "labels")).select("doc_id", label)
    scored = query(spark, sf01)
    rows = scored.where("held_out").join(labels, "doc_id").where(f"{label} IS NOT NULL").toPandas()
    assert rows["score"].between(0, 1).all()
    ranks, positive = rows["score"].rank(), rows[label] == 1
    n, m = positive.sum(), (~positive).sum()
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * m) > 0.85


def test_without_labels_every_text_scores_the_same(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity_scores(docs, docs, labels, F.lit(False)).collect()
    assert len(scores) == len(texts) and len({r.score for r in scores}) == 1


def test_every_ngram_of_a_long_word_counts(monkeypatch):
    words = ["x" * 30 + "é日本" * 40, "ab", "é", "ab", "ab"]
    text = " ".join(words).encode()
    data, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])

    def slots_by_word():
        found = quality_model.Subwords(data, bounds)
        slots = [[] for _ in found.size]
        for slot, kind in found.slots():
            for s, k in zip(slot.tolist(), kind.tolist()):
                slots[k].append(s)
        assert [len(s) for s in slots] == found.size.tolist()
        return found, [sorted(s) for s in slots]

    found, slots = slots_by_word()
    ngrams = lambda w: [w[i : i + n] for n in (2, 3, 4) for i in range(len(w) - n + 1)]
    for word, kind in zip(words, found.kind.tolist()):
        assert len(slots[kind]) == 1 + len(ngrams(word))
        assert len(set(slots[kind])) == 1 + len(set(ngrams(word)))
    assert (found.kind == len(found.size) - 1).sum() == 1  # one pair of equal words
    monkeypatch.setattr(quality_model, "BLOCK", 7)
    assert slots_by_word()[1] == slots


def test_quality_of_odd_texts(spark, docs, texts):
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(60)], "doc_id long, quality int")
    model = quality_model.fit(training_sample(docs, labels, "quality", F.lit(False), 100), epochs=1)
    scores = {r.doc_id: r.score for r in score_texts(docs, model.log_odds).collect()}
    assert scores.keys() == texts.keys() and all(0 <= s <= 1 for s in scores.values())
    without_words = {scores[i] for i, t in texts.items() if not (t or "").strip()}
    assert len(without_words) == 1
    none = quality_model.fit(training_sample(docs, labels.where("false"), "quality", F.lit(False), 100))
    assert {r.score for r in score_texts(docs, none.log_odds).collect()} == {0.5}


def test_labels_kept_back_teach_nothing(spark, docs):
    fold = held_out("doc_id", 3, 1)
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(60)], "doc_id long, quality int")
    turned = labels.withColumn("quality", F.when(fold, 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = (training_sample(docs, table, "quality", fold, 100) for table in (labels, turned))
    assert 0 < len(a.texts) < 60
    assert a.texts == b.texts and a.offset == b.offset and (a.labels == b.labels).all()
