"""Prepare a text corpus for training: a sequence of stages over a table of documents.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps,
with the columns of the table.  The last one returns training sequences.  ``run``
stores the result of each stage and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.decontamination import find_passages, judge_contamination
from fetchlens.llm.packing import pack_documents
from fetchlens.llm.repeated_text import remove_repeats
from fetchlens.llm.similar_texts import group_similar
from fetchlens.llm.tables import stored
from fetchlens.llm.toxicity import THRESHOLD, toxicity_scores

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids of ``gone``.

    The ids are stored first.  So Spark knows their size when it plans the join: it
    sends a short list to all tasks and shuffles the texts only for a long one.
    """
    return docs.join(stored(gone.select("doc_id").distinct(), name), "doc_id", "left_anti").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model trained on all labelled ones takes for toxic.

    Null texts are judged as empty ones, and every copy of a repeated row alike.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scores = toxicity_scores(docs, docs, labels, F.lit(False), keep=[c for c in COLUMNS if c != "doc_id"])
    return scores.where(F.col("score") < THRESHOLD).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and a row that occurs several times once.

    Documents without words or without an id are copies of nothing.
    """
    groups = stored(group_similar(docs), "groups")
    rest = without(docs, groups.where("doc_id <> component_id"), "near-copies")
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(rest, repeated, "repeated-ids").unionByName(once.select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stood earlier; documents with nothing left go.

    Of a repeated row the first copy stays.  Null and empty texts lose nothing and stay.
    """
    marked = docs.withColumn("absent", F.col("text").isNull())
    found = remove_repeats(marked, keep=["lang", "source", "n_chars", "absent"], whole_characters=True)
    cut = F.size("removed") > 0
    left = found.withColumn("text", F.when(~F.col("absent"), F.col("kept").cast("string")))
    return (left.where(~cut | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items.

    Texts without words stay, and so do all documents if there are no items.
    """
    found = judge_contamination(find_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))))
    return without(docs, found.where("contaminated"), "contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 tokens; null texts are packed as empty ones."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
