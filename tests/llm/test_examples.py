"""Fill-in-the-middle examples against plain string handling, and the round trip back to the texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from fetchlens.llm.fill_in_middle import Markers, fill_in_middle, restored


def expected(key: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    one, two, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_those_of_joined_lines(spark, docs, texts):
    found = {r.doc_id: tuple(r)[1:] for r in fill_in_middle(docs).collect()}
    assert found == {key: expected(key, text) for key, text in texts.items()}
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}


def test_every_text_comes_back(spark):
    # Pieces of markers at the edges of lines must not be taken for markers.
    rows = ["<\nP>\n<S\n", "a\n<P>b\n", "\n\n\n", "😀\n£<M", "one\r\ntwo\r\n", None, "", "line\n" * 20_000]
    rows = [(i + 100 * copy, t) for copy in range(6) for i, t in enumerate(rows)] + [(None, "x\ny"), (3, "\n\n\n")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = restored(fill_in_middle(table)).collect()
    assert sorted((str(r.doc_id), r.restored) for r in found) == sorted((str(k), t or "") for k, t in rows)


@pytest.mark.parametrize("rate,suffix_first,forms", [(0, 50, {"plain"}), (100, 0, {"plain", "psm"}), (100, 100, {"plain", "spm"})])
def test_rates_and_own_markers(docs, texts, rate, suffix_first, forms):
    own = Markers("[before]", "[after]", "[between]")
    found = restored(fill_in_middle(docs, markers=own, rate=rate, suffix_first=suffix_first), own).collect()
    assert {r.form for r in found} == forms
    assert {r.doc_id: r.restored for r in found} == {k: t or "" for k, t in texts.items()}


def test_no_documents_give_no_examples(no_docs):
    assert restored(fill_in_middle(no_docs)).count() == 0
