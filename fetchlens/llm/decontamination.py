"""Find documents that contain passages of benchmark items.

A window is a run of 13 item words; an item of fewer words is one window.  A
window can only stand where all of its shingles stand, so it suffices to look
for one of them, and the rarest in the corpus gives the fewest places.  One pass
over the documents counts the items' shingles, a second one looks up the rarest
shingle of each window, drops places where the window would cross the text's
ends, and compares all of its words.

Items go to the workers in blocks of a fixed number of words.  Each block is one
more pass, so the size of what is sent never depends on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.tables import stored
from fetchlens.llm.text_arrays import ALPHANUMERIC, LOWER, ranges, sequence_hashes, span_hashes, text_slices, words

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 16 << 20


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lowered = LOWER[data]
    starts, ends, firsts = words(lowered, bounds, ALPHANUMERIC)
    return span_hashes(lowered, starts, ends), firsts


def _shingles(hashes: np.ndarray) -> list[np.ndarray]:
    """By position, the hash of the word alone and of the shingle that begins there (0 past the end)."""
    runs = np.zeros(len(hashes), np.uint64)
    whole = sequence_hashes(hashes, SHINGLE)
    runs[: len(whole)] = whole
    return [hashes, runs]


class Windows:
    """The windows of a block of items, filed under one shingle each."""

    def __init__(self, texts: pa.Array):
        self.hashes, self.item, self.size, self.start = [], [], [], []
        parts, offset = [], 0
        for first, data, bounds in text_slices(texts):
            hashes, firsts = _word_hashes(data, bounds)
            lengths = np.diff(firsts)
            number = np.where(lengths >= WINDOW, lengths - WINDOW + 1, np.minimum(lengths, 1))
            owner = np.repeat(np.arange(len(lengths)), number)
            self.start.append(offset + ranges(firsts[:-1], number))
            self.size.append(np.minimum(WINDOW, lengths)[owner])
            self.item.append(first + owner)
            parts.append(hashes)
            offset += len(hashes)
        join = lambda arrays, kind: np.concatenate([np.empty(0, kind), *arrays]).astype(kind)
        self.hashes, self.start = join(parts, np.uint64), join(self.start, np.int64)
        self.size, self.item = join(self.size, np.int64), join(self.item, np.int64)
        # Windows shorter than a shingle are filed under a word, the others under a shingle.
        self.shingles = _shingles(self.hashes)
        self.short = self.size < SHINGLE
        self.tokens = np.unique(np.concatenate(self.shingles))
        self.whole = np.array([_fold(self.hashes[a : a + n]) for a, n in zip(self.start, self.size)], np.uint64)

    def file(self, counts: np.ndarray) -> None:
        """File each window under its rarest shingle; the leftmost wins a tie."""
        rarity = [counts[np.searchsorted(self.tokens, s)] for s in self.shingles]
        self.token, self.lead = np.empty(len(self.start), np.uint64), np.empty(len(self.start), np.int64)
        for i, (a, n, short) in enumerate(zip(self.start.tolist(), self.size.tolist(), self.short.tolist())):
            places = n if short else n - SHINGLE + 1
            self.lead[i] = int(np.argmin(rarity[0 if short else 1][a : a + places]))
            self.token[i] = self.shingles[0 if short else 1][a + self.lead[i]]
        order = np.argsort(self.token, kind="stable")
        for name in ("start", "size", "item", "short", "whole", "token", "lead"):
            setattr(self, name, getattr(self, name)[order])

    def occurrences(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) for each place where a window stands in the texts."""
        found = []
        text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        for short, tokens in zip((True, False), _shingles(hashes)):
            low, high = np.searchsorted(self.token, tokens, "left"), np.searchsorted(self.token, tokens, "right")
            at = np.repeat(np.arange(len(tokens)), high - low)
            window = ranges(low, high - low)
            begin = at - self.lead[window]
            text = text_of[at]
            fits = (self.short[window] == short) & (begin >= firsts[text]) & (begin + self.size[window] <= firsts[text + 1])
            begin, window = begin[fits], window[fits]
            for size in np.unique(self.size[window]).tolist():
                own = self.size[window] == size
                same = _fold(hashes[begin[own][:, None] + np.arange(size)]) == self.whole[window[own]]
                found.append((begin[own][same], window[own][same]))
        return (np.concatenate([np.empty(0, np.int64), *(b for b, _ in found)]),
                np.concatenate([np.empty(0, np.int64), *(w for _, w in found)]))


def _fold(rows: np.ndarray) -> np.ndarray:
    """One hash for the word hashes along the last axis."""
    total = np.zeros(rows.shape[:-1], np.uint64)
    with np.errstate(over="ignore"):
        for i in range(rows.shape[-1]):
            total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + rows[..., i]
    return total


def _count_tokens(docs: DataFrame, tokens: np.ndarray) -> np.ndarray:
    """How often each token stands in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tokens), np.int64)
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                hashes, _ = _word_hashes(data, bounds)
                for own in _shingles(hashes):
                    at = np.searchsorted(tokens, own)
                    at[at == len(tokens)] = 0
                    total += np.bincount(at[tokens[at] == own], minlength=len(tokens))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["token", "n"])

    counts = np.zeros(len(tokens), np.int64)
    if len(tokens):
        rows = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
        found = rows.toPandas()  # a row per token of one block at most
        counts[found["token"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The items that have text, in tables of about ``block_bytes``, one at a time on the driver; one empty table if none has."""
    rows, size, first = [], 0, True
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    for row in items.toLocalIterator():
        rows.append(row)
        size += len(row.text)
        if size >= block_bytes:
            yield pa.table({"item_id": [r.item_id for r in rows], "text": [r.text for r in rows]})
            rows, size = [], 0
            first = False
    if rows or first:
        yield pa.table({"item_id": pa.array([r.item_id for r in rows], pa.string()), "text": pa.array([r.text for r in rows], pa.string())})


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document (``doc_id``): ``n_words``, the item ids found, and the word spans they cover.

    ``items`` is sorted as text and ``spans`` holds [first word, last word + 1).
    Texts without words, null texts and an empty benchmark give empty lists.
    Several items may share an id; it then appears once.  Rows that share a
    ``doc_id`` are judged one by one, and each gets a row.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, text_hash long, n_words long, items array<string>, spans array<struct<first:long,last:long>>"
    passes = []
    for table in item_blocks(benchmark, block_bytes):
        windows = Windows(table["text"].combine_chunks())
        windows.file(_count_tokens(docs, windows.tokens))
        # Stored, so that only one block at a time is held.
        passes.append(stored(docs.mapInArrow(_search(windows, np.array(table["item_id"].to_pylist(), object)), schema), "passages"))
    if len(passes) == 1:
        return passes[0].drop("text_hash")
    # Equal rows have equal findings, so each pass gives one of them and their number.
    found = reduce(DataFrame.unionAll, [
        p.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n_words", "items", "spans")])
        for p in passes])
    return (found.groupBy("doc_id", "text_hash").agg(
        F.first("copies").alias("copies"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("spans")).alias("spans"))
        .select("doc_id", "n_words", "items", "spans", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy"))


def _search(windows: Windows, names: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                hashes, firsts = _word_hashes(data, bounds)
                begin, window = windows.occurrences(hashes, firsts)
                n = len(bounds) - 1
                items, spans = [[] for _ in range(n)], [[] for _ in range(n)]
                text = np.searchsorted(firsts, begin, side="right") - 1
                order = np.lexsort((begin, text))
                for t, a, w in zip(text[order].tolist(), begin[order].tolist(), window[order].tolist()):
                    a -= int(firsts[t])
                    last = a + int(windows.size[w])
                    if spans[t] and a <= spans[t][-1]["last"]:
                        spans[t][-1]["last"] = max(last, spans[t][-1]["last"])
                    else:
                        spans[t].append({"first": a, "last": last})
                    items[t].append(int(windows.item[w]))
                texts_hashed = span_hashes(data, bounds[:-1], bounds[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(texts_hashed), pa.array(np.diff(firsts)),
                    pa.array([sorted({names[i] for i in own if names[i] is not None}) for own in items], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    names=["doc_id", "text_hash", "n_words", "items", "spans"])

    return search


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that is a twentieth or more."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return judge_contamination(find_passages(docs, benchmark))


def judge_contamination(found: DataFrame) -> DataFrame:
    """Count the words covered by any span and name the items; contaminated from one word in twenty."""
    # Spans of one pass are merged; those of several blocks may still overlap.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["to"], x["first"]))).alias("n"),
                              F.greatest(s["to"], x["last"]).alias("to")),
        lambda s: s["n"])
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
