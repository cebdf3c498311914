"""Turn documents into fill-in-the-middle examples, which teach a model to write what belongs between two pieces.

A text is cut at the ends of two of its units (lines, say) into prefix, middle
and suffix, and these are put in an order that has the middle last.  One
match of the pattern ``(unit)*`` over the whole text keeps every repetition of
its group, so the ends of the group are all places where a cut may fall.

The choices for a document depend on its key and a seed only, so they are the
same in every run and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path

LINES = r"[^\n]*\n|[^\n]+"
SLICE = 500  # rows whose texts a task holds twice at a time


@dataclass(frozen=True)
class Markers:
    """The texts that announce each part.  None may hold another, nor begin as it ends."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def occur_in(self, text: str) -> bool:
        return self.prefix in text or self.suffix in text or self.middle in text

    def arrange(self, form: str, prefix: str, middle: str, suffix: str) -> str:
        first = self.prefix + prefix, self.suffix + suffix
        return "".join(first if form == "psm" else reversed(first)) + self.middle + middle

    def restore(self, form: str, output: str) -> str:
        """The text that ``arrange`` took apart."""
        if form == "plain":
            return output
        context, middle = output.split(self.middle)
        if form == "psm":
            prefix, suffix = context.removeprefix(self.prefix).split(self.suffix)
        else:
            suffix, prefix = context.removeprefix(self.suffix).split(self.prefix)
        return prefix + middle + suffix


def draws(key: int, seed: int) -> list[int]:
    """Four numbers of 32 bits for a document."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, unit: str = LINES, markers: Markers = Markers(), rate: int = 100, suffix_first: int = 50,
                   seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, number of units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` of every text.

    ``rate`` percent of the texts are rearranged, and ``suffix_first`` percent of
    these have their suffix first (``spm``, else ``psm``).  The others stay as they
    are (``plain``, without counts of characters), and so does every text that is
    null, empty or holds a marker.  ``unit`` must match any text when repeated.
    Rows that share a key are cut by the same draws; a null key counts as the text ``None``.
    """
    pattern = regex.compile(f"({unit})*")

    def rearranged(key: int, text: str) -> tuple:
        ends = [0, *pattern.fullmatch(text).ends(1)]
        one, two, chance, order = draws(key, seed)
        if not text or markers.occur_in(text) or chance % 100 >= rate:
            return len(ends) - 1, "plain", None, None, text
        start, end = sorted((ends[one % len(ends)], ends[two % len(ends)]))
        form = "spm" if order % 100 < suffix_first else "psm"
        return len(ends) - 1, form, start, end - start, markers.arrange(form, text[:start], text[start:end], text[end:])

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                keys, texts = batch.slice(first, SLICE).columns
                rows = [rearranged(k, t or "") for k, t in zip(keys.to_pylist(), texts.to_pylist())]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([keys, *columns], names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("key", key)


def restored(examples: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """``examples`` with the original text in ``restored``, rebuilt from ``form`` and ``output`` alone."""

    def rebuild(forms, outputs):
        return outputs.combine(forms, lambda output, form: markers.restore(form, output))

    return examples.withColumn("restored", F.pandas_udf(rebuild, "string")("form", "output"))


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as an example, cut between lines, with digests of the example and of the text rebuilt from it."""
    examples = restored(fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents"))))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))
