"""Token counts and training sequences against the tokenizer library."""

from __future__ import annotations

import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fetchlens.llm.merge_transducer import MergeTransducer
from fetchlens.llm.packing import _cutter, best_fit_decreasing, pack_documents, sequences_needed
from fetchlens.llm.text_arrays import SLICE_BYTES
from fetchlens.llm.token_counts import count_tokens
from fetchlens.llm.word_tokens import read_definition


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, no_docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    assert count_tokens(no_docs, path).count() == 0


def test_word_counts_equal_the_library_on_random_words():
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        transducer = MergeTransducer(file.read(), most_states=5000)
    library, random = Tokenizer.from_file(path), Random(7)
    words = ["".join(random.choices(letters, k=random.randint(1, 40)))
             for letters in ("ab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz", "éüñ中文日本語") for _ in range(500)]
    words += ["a" * 5000, " indivisibilities", "antidisestablishmentarianism"]
    expected = [len(e.ids) for e in library.encode_batch(words, add_special_tokens=False)]
    assert [transducer.count(w.encode()) for w in words] == expected


def test_the_tokenizers_own_strings_count_as_one_token(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>'s", "<|endoftext", "|>", "it's <|endoftext|>  ", "'<|endoftext|>s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert ({r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
            == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)})


def test_sequences_hold_every_token_once(docs, no_docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = set()
    for i, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for k in range(0, len(ids), 2048):
            expected.add((i, k // 2048, k, len(ids[k : k + 2048]), zlib.crc32(ids[k : k + 2048].tobytes())))
    rows = pack_documents(docs, path).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= sequences_needed(np.array([r.length for r in rows]), 2048) + 1
    assert pack_documents(no_docs, path).count() == 0


@pytest.mark.parametrize("lengths, needed", [([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([10], 1), ([4, 4, 4, 4], 2), ([], 0)])
def test_lower_bound_is_met(lengths, needed):
    lengths = np.array(lengths, np.int64)
    assert sequences_needed(lengths, 10) == needed
    if len(lengths):
        assert len(best_fit_decreasing(lengths, 10)[2]) == needed


def test_a_batch_is_tokenized_in_small_slices():
    """A worker keeps the memory of its largest slice, so a batch of many texts is not one slice."""
    texts = ["some words of a text " * 500] * 60
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array(texts)], names=["key", "text"])
    pieces = list(_cutter(read_definition(tokenizer_file("word_bpe_49k.json")), 2048)(iter([batch])))
    keys = [set(p["key"].to_pylist()) for p in pieces]
    assert set().union(*keys) == set(range(60))
    assert max(len(k) for k in keys) * len(texts[0]) <= SLICE_BYTES
