"""Similar texts, repeated passages and benchmark passages against brute force over a small corpus."""

from __future__ import annotations

import hashlib
import re

from fetchlens.llm.decontamination import find_passages, judge_contamination
from fetchlens.llm.repeated_text import remove_repeats
from fetchlens.llm.similar_texts import group_similar

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 8


def test_a_link_at_exactly_four_fifths(spark):
    words = [f"w{i}" for i in range(40)]
    # 9 shingles each: 8 in common of 10 link, while 7 of 11 do not.
    rows = [(1, " ".join(words[:13])), (2, " ".join(words[1:14])), (3, " ".join(words[3:16]))]
    found = {r.doc_id: r.component_id for r in group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_removed_bytes_equal_those_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        drop = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                drop[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for b, gone in zip(data, drop) if not gone)
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) if r.removed or r.kept is not None else (texts[i] or "").encode() for i, r in found.items()} == expected
    assert sum(map(len, expected.values())) < sum(len((t or "").encode()) for t in texts.values()) - 5000


def test_benchmark_passages_equal_those_of_all_windows(spark, docs, texts):
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall((text or "").translate(LOWER).encode())

    passage = " ".join(texts[75].split()[20:50])
    items = {1: passage, 2: passage.upper().replace(" ", ", "), 10: "two words", 11: None, 12: "...", 13: "nothing of this occurs anywhere"}
    windows = {}
    for i, text in items.items():
        own = words(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(i))
    expected = {}
    for i, text in texts.items():
        own, hit, named = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if match := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    named |= match
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        expected[i] = (len(own), len(hit), len(named), digest, len(hit) > 0 and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in judge_contamination(find_passages(docs, benchmark)).collect()}
    assert found == expected
    assert sum(e[4] for e in expected.values()) >= 12
    clean = judge_contamination(find_passages(docs, benchmark.where("false")))
    assert clean.where("contaminated OR n_items > 0").count() == 0


def test_empty_tables_give_empty_results(spark, no_docs):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert group_similar(no_docs).count() == 0
    assert remove_repeats(no_docs).count() == 0
    assert find_passages(no_docs, benchmark).count() == 0


def test_repeated_ids_are_judged_alike_with_any_number_of_item_blocks(spark):
    passages = [" ".join(f"{topic}{i}" for i in range(15)) for topic in ("ship", "tree", "moon")]
    benchmark = spark.createDataFrame([(f"item{i}", t) for i, t in enumerate(passages)], "item_id string, text string")
    rows = [(1, passages[0] + " and more"), (1, passages[0] + " and more"), (1, "nothing " + passages[2]), (1, None),
            (2, " ".join(passages)), (None, passages[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(map(str, judge_contamination(find_passages(docs, benchmark, block_bytes=size)).collect())) for size in (1 << 20, 10))
    assert one == many and len(one) == len(rows)
