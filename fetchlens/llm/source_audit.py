"""Show which sources of a language write unlike the others, and by which words.

Each source gives every frequent term of its language a share of its text,
smoothed so that missing terms have one too.  Two sources are as far apart as
their shares differ, summed over all terms.

Most sources lack most terms, so the sum starts as if neither source had any
and is then corrected.  Corrections come from a frequent-pattern tree: the
row of a term lists the sources that have it, in order, with their shares.
Sorted rows that begin alike share a path, each node with the number of its
terms, and a node meets each of its ancestors once for all these terms.

All shares are whole billionths, so sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.tables import stored
from fetchlens.llm.text_arrays import LOWER, ranges, span_hashes, text_slices, words

LETTERS = np.array([0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
LEAST_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
COUNTED_BYTES = 1 << 20  # texts whose terms a task counts together


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source, for each slice of texts."""
    for batch in batches:
        lang, source = (c.dictionary_encode() for c in batch.columns[:2])
        codes = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for first, data, bounds in text_slices(batch.column(2), COUNTED_BYTES):
            data = LOWER[data]
            starts, ends, firsts = words(data, bounds, LETTERS)
            _, place, term = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            n, doc = max(1, len(place)), np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
            in_doc, times = np.unique(doc * n + term, return_counts=True)
            key, at = np.unique(codes[first + in_doc // n] * n + in_doc % n, return_inverse=True)
            place, group = place[key % n], key // n
            length = ends[place] - starts[place]
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            text = pa.StringArray.from_buffers(len(place), pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts[place], length)]))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))), text,
                 pa.array(np.bincount(at, times, len(key)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(key)))],
                names=["lang", "source", "term", "n", "docs"])


def share(count: Column | int, size: Column) -> Column:
    """The smoothed share of a term in a text of ``size``, in billionths; exact for counts of any length."""
    count = F.lit(count) if isinstance(count, int) else count
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, size.cast("decimal(19,0)"))


def tree_corrections(length: np.ndarray, source: np.ndarray, value: np.ndarray, terms: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """What to add for every two sources to their distance without any terms.

    Row i of the sorted, distinct rows has the next ``length[i]`` of ``source`` and
    ``value`` and stands for ``terms[i]`` terms; ``missing`` has each source's
    share of a term that it lacks.  The entry (a, b) is to be added to (b, a).
    """
    result = np.zeros((len(missing), len(missing)), np.int64)
    start = np.cumsum(length) - length
    alike = np.arange(len(length)) > 0
    nodes = []
    for depth in range(int(length.max(initial=0))):
        here = length > depth
        at = np.where(here, start + depth, 0)
        # The node of a row is that of the row before if both have gone the same way so far.
        alike &= here & np.roll(here, 1) & (source[at] == source[np.roll(at, 1)]) & (value[at] == value[np.roll(at, 1)])
        new = np.flatnonzero(~alike)
        below = np.add.reduceat(terms, new)[here[new]]
        new = new[here[new]]
        own, x = source[at[new]], value[at[new]]
        nodes.append((own, x, below))
        for up in range(depth):
            other, y = source[start[new] + up], value[start[new] + up]
            both = np.abs(x - y) - np.abs(y - missing[own]) - np.abs(x - missing[other]) + np.abs(missing[own] - missing[other])
            np.add.at(result, (other, own), below * both)
    if nodes:
        own, x, below = (np.concatenate(parts) for parts in zip(*nodes))
        order = np.lexsort((x, own))
        own, x, below = own[order], x[order], below[order]
        new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (x[1:] != x[:-1])]))
        below = np.add.reduceat(below, new)
        for a, y, count in zip(own[new].tolist(), x[new].tolist(), below.tolist()):
            result[a] += count * (np.abs(y - missing) - np.abs(missing[a] - missing))
    return result


def _corrections(missing: dict[str, np.ndarray]):
    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            edge = np.flatnonzero(np.concatenate([[True], langs[1:] != langs[:-1]])) if len(langs) else []
            for begin, end in zip(edge, [*edge[1:], len(langs)]):
                rows = batch.slice(begin, end - begin)
                length = np.diff(rows.column(1).offsets.to_numpy()).astype(np.int64)
                source, value = (x.to_numpy() for x in rows.column(1).flatten().flatten())
                found = tree_corrections(length, source, value, rows.column(2).to_numpy(), missing[langs[begin]])
                a, b = np.nonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([langs[begin]] * len(a), pa.string()), pa.array(a, pa.int32()),
                                                  pa.array(b, pa.int32()), pa.array(found[a, b])], names=["lang", "a", "b", "more"])

    return corrections


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: other sources by distance, and terms used too much.

    Part ``pair`` has every other source of the language with its distance in
    billionths.  Part ``term`` has the ``top_terms`` terms whose share exceeds
    that in the whole language most.  Only terms in ``least_documents`` documents of
    the language count; without any, all distances are 0.  Null text, language
    or source count as empty, and rows that share an id are documents of their own.

    The result has a row for every two sources of a language, so the list of
    sources, which the driver and every task hold, is small beside it.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = named.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(
        by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                              F.collect_list(F.struct("source", "n")).alias("row"))
        .where(F.col("docs") >= least_documents).select("lang", "term", "total", F.inline("row")), "terms")

    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("in_lang"))
    size = lambda used: F.coalesce(used, F.lit(0)) + SMOOTHING * F.coalesce("terms", F.lit(0))
    in_order = Window.partitionBy("lang").orderBy("source")
    sources = stored(
        named.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(vocabulary, "lang", "left")
        .select("lang", "source", (F.row_number().over(in_order) - 1).alias("no"), F.coalesce("terms", F.lit(0)).alias("terms"),
                size(F.col("used")).alias("size"), size(F.col("in_lang")).alias("lang_size"))
        .withColumn("missing", F.when(F.col("terms") > 0, share(0, F.col("size"))).otherwise(0)), "sources")
    missing: dict[str, list[int]] = {}
    for row in sources.select("lang", "missing").orderBy("lang", "no").collect():
        missing.setdefault(row.lang, []).append(row.missing)

    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "no", "term", share(F.col("n"), F.col("size")).alias("share"),
        share(F.col("total"), F.col("lang_size")).alias("usual"))
    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("no", "share"))).alias("row"))
    tree = (rows.groupBy("lang", "row").agg(F.count("*").alias("terms"))
            .repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
            .mapInArrow(_corrections({lang: np.array(m, np.int64) for lang, m in missing.items()}), "lang string, a int, b int, more long"))
    more = (tree.select("lang", F.inline(F.array(F.struct("a", "b", "more"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "more"))))
            .groupBy("lang", "a", "b").agg(F.sum("more").alias("more")))
    other = sources.select("lang", F.col("no").alias("b"), F.col("source").alias("item"), F.col("missing").alias("other_missing"))
    alone = F.col("terms") * F.abs(F.col("missing") - F.col("other_missing"))
    pairs = (sources.withColumnRenamed("no", "a").join(other, "lang").where("a <> b").join(more, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", (alone + F.coalesce("more", F.lit(0))).alias("value")))
    excess = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionAll(excess.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them off."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
