"""Archives give back what was written."""

from __future__ import annotations

import base64
import hashlib

from fetchlens.llm.web_archive import archived_pages


def test_pages_survive_the_round_trip(spark, tmp_path):
    pages = {1: "<p>one</p>", 2: "<p>one</p>", 3: None, 4: "", 5: "x" * 300_000, 6: "日本\r\n\r\nWARC/1.1\r\n", 9: "<p>one</p>"}
    rows = [(i, f"http://a.org/{i}" if i != 4 else None, html) for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    table.write.parquet(str(tmp_path / "some" / "pages.parquet"))
    table.where("false").write.parquet(str(tmp_path / "none" / "pages.parquet"))
    expected = {}
    for i, html in pages.items():
        data = (html or "").encode()
        last = max(k for k, other in pages.items() if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i] = (len(data), digest, "response" if i == last else "revisit", None if i == last else last)
    found = archived_pages(spark, str(tmp_path / "some")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    assert archived_pages(spark, str(tmp_path / "none")).count() == 0
