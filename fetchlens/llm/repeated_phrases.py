"""Remove passages that stood earlier in the corpus, word by word.

A word goes when a phrase of ``width`` words around it also starts earlier, in a
smaller document or further up in the same one.  White space does not matter.

1. Documents are dealt out to blocks by ranges of ids, so the first of two blocks is the earlier.
2. Each block deals out the hashes of its phrases.  Where two blocks have a phrase
   in common, the later one is told; what repeats within a block it sees itself.
   This confirms the recurring phrases.
3. Each block compiles its recurring phrases into Aho-Corasick automata, one per shard
   of its text, and streams every document through them.  They find each
   occurrence; all but the first of the corpus are cut.

A shard has a bounded number of words, however long a document is, and so has
an automaton.  Phrases are dealt out by one hash and compared by another of 64 bits.
As there are more places to deal to in a larger corpus, a chance match stays
unlikely at any size.  Within a block, automata compare words, not phrases.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.packed import dealt, pack, unpack
from fetchlens.llm.tables import text_partitions
from fetchlens.llm.text_arrays import NOT_SPACE, STEP, mix, ranges, run_starts, sequence_hashes, span_hashes, text_slices, words

WIDTH = 20
SHARD_WORDS = 1 << 15


def phrases(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends, each text's first word, the words at which a phrase starts, and the hashes of the phrases."""
    starts, ends, firsts = words(data, bounds, NOT_SPACE)
    at = run_starts(firsts, width)
    return starts, ends, firsts, at, sequence_hashes(span_hashes(data, starts, ends), width)[at]


def _dealt_phrases(parts: int, width: int):
    def deal(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        own = np.unique(np.concatenate(
            [np.empty(0, np.uint64), *(phrases(data, bounds, width)[4] for _, data, bounds in text_slices(block["text"]))]))
        rows = list(dealt((mix(own ^ STEP[7]) % np.uint64(parts)).astype(np.int32), own))
        return pa.table({"part": pa.array([r for r, _ in rows], pa.int32()), "block": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                         "phrases": pack([p[0] for _, p in rows])})

    return deal


def _known_from_earlier(table: pa.Table) -> pa.Table:
    """For each block, its phrases that an earlier block has too."""
    counts = np.array([len(x) // 8 for x in table["phrases"].to_pylist()], np.int64)
    block, phrase = np.repeat(table["block"].to_numpy(), counts), unpack(table["phrases"], np.uint64)
    order = np.lexsort((block, phrase))
    block, phrase = block[order], phrase[order]
    new = np.concatenate([[True], phrase[1:] != phrase[:-1]])[: len(phrase)]
    first = block[new][np.cumsum(new) - 1]
    rows = list(dealt(block[block > first], phrase[block > first]))
    return pa.table({"block": pa.array([b for b, _ in rows], pa.int32()), "phrases": pack([p[0] for _, p in rows])})


def stride(width: int) -> int:
    """How many words make one letter of an automaton, so that a phrase is a short word to it."""
    return max(n for n in range(1, 6) if width % n == 0)


def spelled(letters: np.ndarray) -> list[str]:
    """Each text of ``letters`` (one per row) with three characters a letter.

    An automaton searches the branches of a node one by one.  With three characters
    from three small alphabets, no node has many, and no match begins within a letter.
    """
    _, number = np.unique(letters, return_inverse=True)
    number = number.reshape(letters.shape)
    base = int(np.ceil((number.max(initial=0) + 1) ** (1 / 3))) + 1
    digits = np.stack([number // base**2, number // base % base + base, number % base + 2 * base], axis=-1) + 1
    return [row.astype("<u4").tobytes().decode("utf-32-le") for row in digits]


def occurrences(letters: np.ndarray, at: np.ndarray, key: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the phrases that start at ``at`` occur in a text, in order, and which ``key`` each has.

    ``letters`` has a number for each run of ``stride(width)`` words.  The text is read
    once for each way to begin with such a run.
    """
    step = stride(width)
    rows = -(-len(letters) // step)
    texts = spelled(np.pad(letters, (0, rows * step - len(letters))).reshape(rows, step).T)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    key, one = np.unique(key, return_index=True)
    size = 3 * width // step
    for number, place in zip(key.tolist(), at[one].tolist()):
        begin = place // step * 3
        automaton.add_word(texts[place % step][begin : begin + size], number)
    automaton.make_automaton()
    found = []
    for begin, text in enumerate(texts):
        ends = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2)
        found.append(np.column_stack([begin + (ends[:, 0] + 1) // 3 * step - width, ends[:, 1]]))
    every = np.concatenate(found)
    every = every[np.argsort(every[:, 0])]
    return every[:, 0], every[:, 1]


def _without_repeats(width: int, shard_words: int):
    def without_repeats(block: pa.Table, earlier: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("text", "ascending")])
        known = np.unique(unpack(earlier["phrases"], np.uint64)) if earlier.num_rows else np.empty(0, np.uint64)
        own, times = np.unique(np.concatenate(
            [np.empty(0, np.uint64), *(phrases(d, b, width)[4] for _, d, b in text_slices(block["text"]))]), return_counts=True)
        recurring = np.union1d(known, own[times > 1])
        met = np.isin(recurring, known, assume_unique=True)
        n_words, removed, kept = [], [], []
        for _, data, bounds in text_slices(block["text"]):
            starts, ends, firsts, at, phrase = phrases(data, bounds, width)
            key = np.searchsorted(recurring, phrase)
            some = recurring[np.minimum(key, len(recurring) - 1)] == phrase if len(recurring) else np.zeros(len(phrase), bool)
            at, key = at[some], key[some]
            # Letter 0 stands where a text ends, so that no phrase is found across two of them.
            step = stride(width)
            inner = run_starts(firsts, step)
            letters = np.zeros(len(starts), np.int64)
            letters[inner] = np.unique(sequence_hashes(span_hashes(data, starts, ends), step)[inner], return_inverse=True)[1] + 1
            cut = np.zeros(len(starts) + 1, np.int64)
            for begin in range(0, len(starts), shard_words):
                low, high = np.searchsorted(at, [begin, begin + shard_words])
                if low == high:
                    continue
                shard = letters[begin : begin + shard_words + width - step]
                found, number = occurrences(shard, at[low:high] - begin, key[low:high], width)
                again = np.ones(len(found), bool)
                again[np.unique(number, return_index=True)[1]] = False
                again |= met[number]
                met[number] = True
                np.add.at(cut, begin + found[again], 1)
                np.add.at(cut, begin + found[again] + width, -1)
            gone = np.cumsum(cut[:-1]) > 0
            for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
                edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
                n_words.append(b - a)
                removed.append([{"begin": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                left = np.flatnonzero(~gone[a:b]) + a
                length = ends[left] - starts[left]
                joined = np.full(max(0, int(length.sum()) + len(left) - 1), 0x20, np.uint8)
                joined[ranges(np.cumsum(length + 1) - length - 1, length)] = data[ranges(starts[left], length)]
                kept.append(joined.tobytes())
        return pa.table({"id": block["id"], "n_words": pa.array(n_words, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return without_repeats


def remove_repeated_phrases(docs: DataFrame, width: int = WIDTH, key: str = "doc_id", text: str = "text",
                            shard_words: int = SHARD_WORDS) -> DataFrame:
    """``key``, ``n_words``, the ``removed`` spans of words and the ``kept`` words, joined by one space, of every text.

    ``key`` is a whole number and orders the documents.  Null texts count as empty,
    texts under ``width`` words never lose anything.  Rows that share a key are
    separate documents, in the order of their texts; a null key comes first.
    ``shard_words`` bounds the text, and so the memory, of one automaton; it does not change the result.
    """
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    n = text_partitions(docs, "text")
    # Spark's own sampler finds where to part the ids; from here on the borders are fixed.
    least = docs.select("id").repartitionByRange(n, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("id")).collect()
    borders = np.sort([r.id for r in least])[1:]
    block = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(borders, ids, side="right")), "int")
    blocks = docs.withColumn("block", block("id")).repartition(n, "block")
    dealt_out = blocks.groupBy("block").applyInArrow(_dealt_phrases(n, width), "part int, block int, phrases binary")
    earlier = dealt_out.groupBy("part").applyInArrow(_known_from_earlier, "block int, phrases binary")
    done = (blocks.groupBy("block").cogroup(earlier.groupBy("block"))
            .applyInArrow(_without_repeats(width, shard_words), "id long, n_words long, removed array<struct<begin:long,end:long>>, kept string"))
    return done.withColumn("id", F.nullif("id", F.lit(-(1 << 63)))).withColumnRenamed("id", key)


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier text, by phrases of 20 words."""
    found = remove_repeated_phrases(spark.read.parquet(table_path(tables_dir, "documents")))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
