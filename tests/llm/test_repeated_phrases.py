"""Removal of repeated phrases against a pass over all windows of words."""

from __future__ import annotations

import re

import pytest

from fetchlens.llm import repeated_phrases
from fetchlens.llm.repeated_phrases import remove_repeated_phrases


def expected(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        result.append((key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(result, key=str)


def found(table, width=20, **settings):
    rows = remove_repeated_phrases(table, width, **settings).collect()
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.begin for s in r.removed), r.kept) for r in rows), key=str)


@pytest.mark.parametrize("width", [3, 20])
def test_kept_words_equal_those_of_all_windows(docs, texts, width):
    want = expected(list(texts.items()), width)
    assert found(docs, width) == want
    assert sum(w[2] for w in want) > 500


def test_many_blocks_and_small_shards(docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_phrases, "text_partitions", lambda *_: 9)
    assert found(docs, shard_words=64) == expected(list(texts.items()), 20)


def test_repeated_ids_and_null_ids_are_documents_of_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage), (1, passage), (1, "A " + passage), (None, passage + " end"), (None, None), (2, passage.replace(" ", "\n\t"))]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows, 20)


def test_no_documents(no_docs):
    assert remove_repeated_phrases(no_docs).count() == 0
