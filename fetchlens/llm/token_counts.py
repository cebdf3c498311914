"""Count the tokens of whole texts with two finite-state transducers.

The first is the split rule of byte-level BPE tokenizers, compiled into a transition
table that says where a word begins.  Texts run through it in chunks side by side:
each chunk yields a map from entry state to exit state, a prefix scan composes the
maps, and every chunk then knows the state it begins in.  So a long text is not a long
sequential job.

The second is compiled from the tokenizer's merge rules (see ``merge_transducer``).
Its transitions carry token counts, which add up to the tokens of a word.  Each distinct
word of a slice of text runs through it once.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.merge_transducer import MergeTransducer, merge_transducer
from fetchlens.llm.text_arrays import span_hashes, text_slices
from fetchlens.llm.word_tokens import read_definition, texts_with

# Kinds of characters.  MARK2 and MARK3 are apostrophes that may begin a contraction of 2 or 3 characters.
LETTER, DIGIT, MARK, MARK2, MARK3, SPACE, BLANK = range(7)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT, LONG = ("s", "t", "m", "d"), ("re", "ve", "ll")

# States: nothing open; a run of letters, digits, marks or white space; after the space that
# belongs to the next word; one or two characters of a contraction to come.
FREE, IN_LETTERS, IN_DIGITS, IN_MARKS, IN_BLANKS, GLUED, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8


def compile_transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and word-begins flag by (symbol, state).

    A symbol is 4 * kind + 2 * (first character of a text) + (a visible character follows).
    """
    target, begins = np.zeros((28, STATES), np.uint8), np.zeros((28, STATES), bool)
    runs = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, MARK: IN_MARKS, MARK2: IN_MARKS, MARK3: IN_MARKS}
    for symbol in range(28):
        kind, first, followed = symbol // 4, symbol // 2 % 2, symbol % 2
        for entry in range(STATES):
            state = FREE if first else entry
            if state in (ONE_LEFT, TWO_LEFT):
                to, begin = (FREE if state == ONE_LEFT else ONE_LEFT), False
            elif kind in (SPACE, BLANK):
                if followed:  # the last blank before a word: a space joins the word, another blank stands alone
                    to, begin = (GLUED if kind == SPACE else FREE), True
                else:
                    to, begin = IN_BLANKS, state != IN_BLANKS
            elif state in (GLUED, runs[kind]):
                to, begin = runs[kind], False
            else:
                to, begin = {MARK2: ONE_LEFT, MARK3: TWO_LEFT}.get(kind, runs[kind]), True
            target[symbol, entry], begins[symbol, entry] = to, begin
    return target, begins


TARGET, BEGINS = compile_transitions()


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.full(0x110000, MARK, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else DIGIT
    kinds[WHITE_SPACE] = BLANK
    kinds[0x20] = SPACE
    return kinds


def symbols(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The transducer's input for characters of texts that begin at ``firsts``."""
    kinds = character_kinds()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[firsts] = True
    first[len(codes) :] = True
    apostrophes = np.flatnonzero(codes == 0x27)
    padded = np.concatenate([codes, [0, 0]])
    one, two = padded[apostrophes + 1], padded[apostrophes + 2]
    inside = ~first[apostrophes + 1]
    short = inside & np.isin(one, [ord(c) for c in SHORT])
    long = inside & ~first[apostrophes + 2] & np.isin(one * 65536 + two, [ord(a) * 65536 + ord(b) for a, b in LONG])
    kinds[apostrophes[short]], kinds[apostrophes[long]] = MARK2, MARK3
    visible = np.append(kinds[1:] < SPACE, False) & ~first[1 : len(codes) + 1]
    return (kinds * 4 + 2 * first[: len(codes)] + visible).astype(np.uint8)


def word_begins(inputs: np.ndarray, chunk: int = 256) -> np.ndarray:
    """Which characters begin a word, by chunks side by side."""
    n = -(-len(inputs) // chunk)
    steps = np.ascontiguousarray(np.pad(inputs, (0, n * chunk - len(inputs))).reshape(n, chunk).T)
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (n, 1))
    for step in steps:
        maps = TARGET[step[:, None], maps]
    width = 1
    while width < n:  # prefix scan: after each round a map spans twice as many chunks
        maps[width:] = np.take_along_axis(maps[width:], maps[:-width].astype(np.intp), axis=1)
        width *= 2
    state = np.concatenate([[FREE], maps[:-1, FREE]]).astype(np.uint8)
    begins = np.empty((chunk, n), bool)
    for i, step in enumerate(steps):
        begins[i], state = BEGINS[step, state], TARGET[step, state]
    return begins.T.reshape(-1)[: len(inputs)]


def token_totals(transducer: MergeTransducer, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of each text of a slice."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    if len(data) == 0:
        return totals
    # The tokenizer's own strings are one token each, and what stands around them is encoded apart.
    own, spans = re.compile(b"|".join(map(re.escape, sorted(transducer.special, key=len, reverse=True))) or b"(?!)"), []
    for i in texts_with(data, bounds, transducer.special).tolist():
        found = [m.span() for m in own.finditer(data[bounds[i] : bounds[i + 1]].tobytes())]
        totals[i] = len(found)
        spans += [(bounds[i] + a, bounds[i] + b) for a, b in found]
    edges = np.unique(np.concatenate([bounds[:-1], np.array(spans, np.int64).reshape(-1)]))
    at = np.flatnonzero((data & 0xC0) != 0x80)  # byte position of each character
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = at[word_begins(symbols(codes, np.searchsorted(at, edges[edges < len(data)])))]
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    whole = data.tobytes()
    words = (whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist()))
    counts = np.fromiter(map(transducer.count, words), np.int64, len(first))[which]
    for a, b in spans:
        counts[slice(*np.searchsorted(starts, [a, b]))] = 0
    return totals + np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)])


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every text, as the byte-level BPE tokenizer of the file counts them.

    Null and empty texts have no bytes and no tokens.  Repeated rows and null keys
    are kept as they are.
    """
    definition = read_definition(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = merge_transducer(definition)
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1), 2 << 20):
                keys = batch.column(0).slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.diff(bounds)), pa.array(token_totals(transducer, data, bounds))],
                    names=["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > limit)
