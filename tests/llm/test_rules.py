"""Text statistics and URL rules against plain Python."""

from __future__ import annotations

import re

from fetchlens.llm.quality_rules import judge_quality
from fetchlens.llm.url_filter import filter_urls, host_rule, page_verdicts, word_rule


def test_text_statistics_equal_plain_counts(docs, no_docs, texts):
    expected = {}
    for i, text in texts.items():
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        places = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {w for at in places.values() if len(at) > 1 for k in at for w in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                       len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rows = judge_quality(docs).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert found == expected
    assert not any(r.kept for r in rows if r.base_failed)
    assert judge_quality(no_docs).count() == 0


def test_the_longest_host_rule_wins(spark, tmp_path):
    urls = {
        1: ("https://WWW.Example.org/es/a?b", "www.example.org", "/es/a", "example.org/es/", "block"),
        2: ("http://example.org/en/12#x", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        4: ("http://shop.com/fr/", "shop.com", "/fr/", "com/fr/", "allow"),
        5: ("http://shop.com/de/x", "shop.com", "/de/x", "com/de/", "block"),
        6: ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    }
    spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: u[1:] for i, u in urls.items()}


def test_odd_addresses_have_no_host_and_take_the_default(spark):
    rows = [(None, "x"), ("", "x"), ("no scheme/path", "x"), ("http://", "x")]
    pages = spark.createDataFrame(rows, "url string, verdict string")
    rules = [host_rule("net/", "block"), word_rule("casino", ("casino",))]
    assert {(r.host, r.path, r.verdict) for r in filter_urls(pages, rules).collect()} == {("", "", "allow")}
    assert filter_urls(pages.where("false"), rules).count() == 0
