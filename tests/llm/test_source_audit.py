"""Distances between sources and their outstanding terms against sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fetchlens.llm.source_audit import source_divergence, tree_corrections

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def expected(rows, least, top=50):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(own)
        docs[lang].update(set(own))
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        terms = [t for t, n in docs[lang].items() if n >= least]
        total = Counter()
        for s in sources:
            total.update(counts[lang, s])

        def shares(own):
            size = sum(own[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (own[t] + 5) // size for t in terms}

        usual, by_source = shares(total), {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            parts = {"pair": [(sum(abs(p[t] - q[t]) for t in terms), other) for other, q in by_source.items() if other != s],
                     "term": [(p[t] - usual[t], t) for t in terms if counts[lang, s][t] and p[t] > usual[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(items, 1) if part == "pair" or i <= top}
    return result


@pytest.mark.parametrize("least,top", [(1, 50), (4, 3), (1000, 50)])
def test_report_equals_sums_over_all_terms(spark, texts, least, top):
    rng = random.Random(5)
    rows = [(t, rng.choice(["en", "fr", None]), rng.choice(["web", "Books", "", None, "news", "é"])) for t in texts.values() for _ in (0, 1)]
    rows += [(None, "xx", "only"), ("ÀB_c d1e", "yy", "a"), ("", "yy", "b")]
    table = spark.createDataFrame([(i % 50, *r, "old", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = source_divergence(table, least, top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, least, top)


def test_tree_corrections_equal_those_of_single_rows():
    rng = np.random.default_rng(3)
    missing = rng.integers(1, 9, 6)
    rows = sorted({tuple((s, int(rng.integers(1, 5))) for s in range(6) if rng.random() < 0.6) for _ in range(300)} - {()})
    terms = rng.integers(1, 4, len(rows))
    found = tree_corrections(np.array([len(r) for r in rows]), np.array([s for r in rows for s, _ in r]),
                             np.array([v for r in rows for _, v in r]), terms, missing)
    full = np.array([[dict(r).get(s, missing[s]) for s in range(6)] for r in rows])
    for a in range(6):
        for b in range(6):
            if a != b:
                whole = (terms * np.abs(full[:, a] - full[:, b])).sum()
                assert found[a, b] + found[b, a] == whole - terms.sum() * abs(missing[a] - missing[b])


def test_no_documents_give_no_report(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
