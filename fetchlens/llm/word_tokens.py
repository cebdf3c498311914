"""Token ids of many texts, with every distinct word encoded once per worker.

Tokenizers cut a text into words before they look for tokens, so a word has the
same tokens wherever it stands.  A worker keeps the ids of the words it has met
in plain arrays and calls the tokenizer only for new ones.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from fetchlens.llm.text_arrays import LOWER, NOT_SPACE, ranges, span_hashes


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizers`` JSON text; the same object for each use within a worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, read once where the job starts and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTable:
    """Ids of the words met so far, by word hash.  It starts anew when it holds ``limit`` words."""

    def __init__(self, definition: str, limit: int = 3_000_000):
        self.tokenizer, self.limit = load_tokenizer(definition), limit
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.counts, self.ids, self.n, self.used = (
            np.empty(1024, np.int64), np.empty(1024, np.int64), np.empty(4096, np.uint32), 0, 0)

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.uint32, int(counts.sum()))
        while self.n + len(counts) > len(self.counts):
            self.counts, self.starts = np.resize(self.counts, 2 * len(self.counts)), np.resize(self.starts, 2 * len(self.starts))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.counts[self.n : self.n + len(counts)] = counts
        self.starts[self.n : self.n + len(counts)] = self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.rows = np.insert(self.rows, at, np.arange(self.n, self.n + len(counts)))
        self.n, self.used = self.n + len(counts), self.used + len(ids)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        """The table row of each word data[start:end]; ``hashed`` is the text whose bytes tell words apart."""
        keys, first, which = np.unique(span_hashes(hashed, starts, ends), return_index=True, return_inverse=True)
        if self.n + len(keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = first[~known]
        if len(new):
            whole = data.tobytes()
            self._add(keys[~known], [whole[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        return self.rows[np.searchsorted(self.keys, keys)][which]


@lru_cache(maxsize=4)
def word_table(definition: str) -> WordTable:
    """This worker's table for a tokenizer."""
    return WordTable(definition)


def texts_with(data: np.ndarray, bounds: np.ndarray, strings: list[bytes]) -> np.ndarray:
    """Indexes of the texts that contain one of ``strings``."""
    whole, found = data.tobytes(), set()
    for s in strings:
        at = whole.find(s)
        while at >= 0:
            text = int(np.searchsorted(bounds, at, side="right")) - 1
            if at + len(s) <= bounds[text + 1]:
                found.add(text)
            at = whole.find(s, at + 1)
    return np.array(sorted(found), np.int64)


_ascii = np.arange(256) < 128
_letter_or_digit = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_mark = _ascii & NOT_SPACE & ~_letter_or_digit


def lower_case_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where a tokenizer that lower-cases and drops white space must cut too.

    Cuts are at ASCII white space and between an ASCII letter or digit and an
    ASCII mark.  Nothing is cut after an apostrophe, which may begin a contraction.
    """
    inside = NOT_SPACE[data]
    before, after = data[:-1], data[1:]
    cut = (_letter_or_digit[before] & _mark[after]) | (_mark[before] & (before != 0x27) & _letter_or_digit[after])
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = cut | (inside[1:] != inside[:-1])
    edge[bounds] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    return starts, np.flatnonzero(edge[1:] & inside) + 1, np.searchsorted(starts, bounds)


def lower_case_ids(table: WordTable, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin (with the total at the end)."""
    if len(data) == 0:
        return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
    starts, ends, firsts = lower_case_words(data, bounds)
    rows = table.find(data, starts, ends, LOWER[data])
    counts = table.counts[rows]
    ids = table.ids[ranges(table.starts[rows], counts)]
    total = np.concatenate([[0], np.cumsum(counts)])[firsts]
    special = texts_with(data, bounds, table.special)
    if len(special):  # the tokenizer's own strings inside a text count as its special tokens
        texts = np.split(ids, total[1:-1])
        for i in special.tolist():
            text = data[bounds[i] : bounds[i + 1]].tobytes().decode()
            texts[i] = np.array(table.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        ids, total = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return ids, total
