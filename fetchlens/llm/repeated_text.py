"""Remove passages that stood earlier in the corpus, byte by byte.

A byte goes when a string of ``span`` bytes around it also starts earlier, in a
smaller document or further up in the same one.  Such strings are compared as
suffixes, in sorted order, but most suffixes of a corpus cannot repeat, so they
are sifted first:

1. Every string of ``span`` bytes names the least of its 32-byte grams as its
   leading token.  Equal strings have equal leading tokens.
2. Tokens that stand in one place only are dropped; the strings they lead are unique.
3. The other strings are dealt out to ranges of leading tokens by splitters from a
   sample.  Within a range, a sort by first half, then second half, puts equal
   strings side by side in order of document and place, and all but the first of
   them repeat.  A range never ends between equal tokens, so neighbours across its
   borders differ.

Tokens that are frequent in the sample rank last and lead a string only if it has
no other.  So the text around a frequent passage never gathers in one range, and
strings inside it are the same few.  The sample decides about balance only; the
result does not depend on it.

Numbers travel as packed arrays, a row per block of documents and range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.packed import dealt, pack, unpack
from fetchlens.llm.tables import text_partitions
from fetchlens.llm.text_arrays import BYTE_CODES, STEP, mix, ranges, span_hashes, text_slices

SPAN = 100
TOKEN = 32
SAMPLED_DOCUMENTS = 2000
FLAGS = 1 << 16
RANGES_PER_BLOCK = 16  # keeps the sort of a range small


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, joined from those of half the width."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes, n, i = BYTE_CODES[data], 1, 20
    while n < width:
        by = min(n, width - n)
        hashes = hashes[:-by] * STEP[i] + hashes[by:]
        hashes ^= hashes >> np.uint64(31)
        n, i = n + by, i + 1
    return mix(hashes)


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    n = 1
    while n < width:
        by = min(n, width - n)
        values, n = choose(values[:-by], values[by:]), n + by
    return values


def leading_tokens(data: np.ndarray, bounds: np.ndarray, frequent: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The token of each position, and the leading token of the string of ``span`` bytes there (0: crosses the text's end)."""
    tokens = gram_hashes(data, TOKEN)
    tokens = (tokens >> np.uint64(1)) | np.uint64(1)
    tokens |= frequent[tokens & np.uint64(FLAGS - 1)] << np.uint64(63)
    lead = np.zeros(len(data), np.uint64)
    least = sliding(np.minimum, tokens, span - TOKEN + 1)
    lead[: len(least)] = least
    ends = np.zeros(len(data) + 1, np.int32)
    lengths = np.diff(bounds)
    np.add.at(ends, np.maximum(bounds[:-1], bounds[1:] - span + 1)[lengths > 0], 1)
    np.add.at(ends, bounds[1:][lengths > 0], -1)
    lead[np.cumsum(ends[:-1]) > 0] = 0
    return tokens, lead


def chosen_tokens(tokens: np.ndarray, lead: np.ndarray, span: int) -> np.ndarray:
    """Every token that leads a string, once per place where it stands."""
    reach = span - TOKEN
    covering = sliding(np.maximum, np.concatenate([np.zeros(reach, np.uint64), lead]), reach + 1)[: len(tokens)]
    return tokens[covering == tokens]


def _in_order(block: pa.Table) -> pa.Table:
    """A block's documents by id; repeated ids by text, so that every pass numbers the rows alike."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _sample(docs: DataFrame, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Flags of frequent tokens, and sampled tokens in order, from about SAMPLED_DOCUMENTS documents."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                tokens, lead = leading_tokens(data, bounds, np.zeros(FLAGS, np.uint64), span)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.unique(chosen_tokens(tokens[a : max(a, b - TOKEN + 1)], lead[a:b], span))
                    # 400 tokens by rank stand for a long text, and frequent ones are as likely there as elsewhere.
                    yield pa.RecordBatch.from_arrays([pack([own[:400]])], names=["tokens"])

    total = docs.count()
    sample = docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, total)), seed=11).select("text")
    found = [np.frombuffer(r.tokens, np.uint64) for r in sample.mapInArrow(choose, "tokens binary").collect()]
    tokens, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
    frequent = np.zeros(FLAGS, np.uint64)
    frequent[tokens[counts >= max(5, len(found) // 200)] & np.uint64(FLAGS - 1)] = 1
    return frequent, tokens


def _tokens_of_block(ranges_at: np.ndarray, frequent: np.ndarray, span: int):
    def tokens_of_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        places = [np.empty(0, np.uint64)]
        for _, data, bounds in text_slices(block["text"]):
            if len(data) >= span:
                places.append(chosen_tokens(*leading_tokens(data, bounds, frequent, span), span))
        own, counts = np.unique(np.concatenate(places), return_counts=True)
        own = np.repeat(own, np.minimum(counts, 2))  # twice if it repeats within the block
        rows = list(dealt(np.searchsorted(ranges_at, own, side="right"), own))
        return pa.table({"range": pa.array([r for r, _ in rows], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                         "tokens": pack([parts[0] for _, parts in rows])})

    return tokens_of_block


def _repeated_tokens(table: pa.Table) -> pa.Table:
    """Of the tokens that each block sent to a range, those that stand in two places or more."""
    every = np.sort(unpack(table["tokens"], np.uint64))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    kept = []
    for raw in table["tokens"].to_pylist():
        own = np.unique(np.frombuffer(raw, np.uint64))
        kept.append(own[np.isin(own, repeated, assume_unique=True)])
    some = pa.array([len(k) > 0 for k in kept], pa.bool_())
    return pa.table({"block": table["block"], "tokens": pack(kept)}).filter(some)


STRINGS = "range int, block int, id binary, row binary, start binary, size binary, text binary"


def _strings_of_block(ranges_at: np.ndarray, frequent: np.ndarray, span: int):
    def strings_of_block(key: tuple[pa.Scalar, ...], block: pa.Table, repeated: pa.Table) -> pa.Table:
        """Runs of strings with one repeated leading token.  Of equal runs in the block only the first sends its text."""
        wanted = np.sort(unpack(repeated["tokens"], np.uint64)) if repeated.num_rows else np.empty(0, np.uint64)
        block, number = _in_order(block), key[0].as_py()
        ids = block["id"].to_numpy()
        met, rows, texts = set(), [], []
        for first, data, bounds in text_slices(block["text"]) if len(wanted) else ():
            if len(data) < span:
                continue
            lead = leading_tokens(data, bounds, frequent, span)[1]
            edge = np.flatnonzero(np.concatenate([[True], lead[1:] != lead[:-1], [True]]))
            start, size = edge[:-1], np.diff(edge)
            token = lead[start]
            at = np.minimum(np.searchsorted(wanted, token), len(wanted) - 1)
            own = wanted[at] == token
            start, size, token = start[own], size[own], token[own]
            text = np.searchsorted(bounds, start, side="right") - 1
            names = span_hashes(data, start, start + size + span - 1)
            known = np.fromiter((n in met or met.add(n) is not None for n in names.tolist()), bool, len(names))
            # A run that stood before in this block repeats as a whole; only its place is passed on.
            length = np.where(known, 0, size + span - 1)
            rows.append((np.where(known, number, np.searchsorted(ranges_at, token, side="right")), ids[first + text],
                         (first + text).astype(np.int32), (start - bounds[text]).astype(np.int32),
                         np.where(known, -size, size).astype(np.int32), length))
            texts.append(data[ranges(start, length)])
        out = {name: [] for name in ("range", "id", "row", "start", "size", "text")}
        if rows:
            *columns, length = (np.concatenate(column) for column in zip(*rows))
            text = np.concatenate(texts)
            for b, (doc, row, place, size, length, at) in dealt(*columns, length, np.cumsum(length) - length):
                for name, value in zip(out, (b, doc, row, place, size, text[ranges(at, length)])):
                    out[name].append(value)
        return pa.table({"range": pa.array(out["range"], pa.int32()), "block": pa.array([number] * len(out["range"]), pa.int32())}
                        | {name: pack(out[name]) for name in ("id", "row", "start", "size", "text")})

    return strings_of_block


def multikey_order(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by the first key and only what ties by the next; also tells which rows equal the one before."""
    order = np.argsort(keys[0], kind="stable")
    first = keys[0][order]
    same = np.concatenate([[False], first[1:] == first[:-1]])
    for key in keys[1:]:
        group = np.cumsum(~same)
        tied = np.flatnonzero(same | np.append(same[1:], False))
        inner = np.lexsort((key[order[tied]], group[tied]))
        order[tied] = order[tied[inner]]
        value = key[order]
        same = same & np.concatenate([[False], value[1:] == value[:-1]])
    return order, same


def _repeats_in_range(span: int):
    def repeats_in_range(table: pa.Table) -> pa.Table:
        """Sort the strings of a range and return, by block, the byte spans of those that stood earlier."""
        counts = np.array([len(x) // 4 for x in table["row"].to_pylist()], np.int64)
        doc, row = unpack(table["id"], np.int64), unpack(table["row"], np.int32)
        start, size = unpack(table["start"], np.int32).astype(np.int64), unpack(table["size"], np.int32).astype(np.int64)
        block, text = np.repeat(table["block"].to_numpy(), counts), unpack(table["text"], np.uint8)
        whole = size < 0
        found = [(block[whole], row[whole], start[whole], start[whole] - size[whole] + span - 1)]
        open_ = np.flatnonzero(~whole)
        if len(open_):
            length = size[open_] + span - 1
            at = np.cumsum(length) - length
            by_place = np.lexsort((start[open_], row[open_], doc[open_]))
            own, at = open_[by_place], at[by_place]
            half = gram_hashes(text, span // 2)
            place = ranges(at, size[own])
            order, same = multikey_order(half[place], half[place + (span - span // 2)])
            repeats = np.zeros(len(place), bool)
            repeats[order] = same
            # Consecutive repeating strings of a run make one span.
            run = np.repeat(np.arange(len(own)), size[own])
            offset = place - at[run]
            begins = repeats & ~(np.concatenate([[False], repeats[:-1] & (run[1:] == run[:-1])]))
            ends = repeats & ~(np.append(repeats[1:] & (run[1:] == run[:-1]), False))
            of = own[run[begins]]
            found.append((block[of], row[of], start[of] + offset[begins], start[of] + offset[ends] + span))
        block, row, begin, end = (np.concatenate(x) for x in zip(*found))
        parts = list(dealt(block, row.astype(np.int32), begin.astype(np.int32), end.astype(np.int32)))
        return pa.table({"block": pa.array([b for b, _ in parts], pa.int32())}
                        | {name: pack([p[i] for _, p in parts]) for i, name in enumerate(("row", "begin", "end"))})

    return repeats_in_range


def _without_repeats(whole_characters: bool):
    def without_repeats(block: pa.Table, spans: pa.Table) -> pa.Table:
        block = _in_order(block)
        row, begin, end = (unpack(spans[c], np.int32) if spans.num_rows else np.empty(0, np.int32) for c in ("row", "begin", "end"))
        order = np.lexsort((begin, row))
        row, begin, end = row[order], begin[order].astype(np.int64), end[order].astype(np.int64)
        lengths, removed, kept = [], [], []
        for first, data, bounds in text_slices(block["text"]):
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                low, high = np.searchsorted(row, [i, i + 1])
                merged = []
                if high > low:
                    reach = np.maximum.accumulate(end[low:high])
                    new = np.concatenate([[True], begin[low + 1 : high] > reach[:-1]])
                    merged = list(zip(begin[low:high][new].tolist(), reach[np.append(new[1:], True)].tolist()))
                edges = [0, *(x for span in merged for x in span), b - a]
                text = data[a:b]
                left = [text[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])]
                # A cut can leave a part of a character at either of its sides.
                kept.append(b"".join(x.decode("utf-8", "ignore").encode() for x in left) if whole_characters and merged else b"".join(left))
                lengths.append(b - a)
                removed.append([{"begin": x, "end": y} for x, y in merged])
        others = {name: block[name] for name in block.column_names if name.startswith("keep_")}
        return pa.table({"id": block["id"], "n_bytes": pa.array(lengths, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(kept, pa.binary())} | others)

    return without_repeats


def remove_repeats(docs: DataFrame, span: int = SPAN, key: str = "doc_id", text: str = "text", keep: Sequence[str] = (),
                   whole_characters: bool = False) -> DataFrame:
    """``key``, ``n_bytes``, the ``removed`` byte spans, the ``kept`` bytes and the columns of ``keep`` of every text.

    ``key`` is a whole number and orders the documents.  Null texts count as empty,
    texts under ``span`` bytes never lose anything.  Rows that share a key are
    separate documents, in the order of their texts; a null key comes first.
    The kept bytes may end within a character, unless ``whole_characters`` drops what a cut leaves of one.
    """
    if span < 2 * TOKEN:
        raise ValueError(f"span must be {2 * TOKEN} bytes or more")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), *[F.col(c).alias(f"keep_{c}") for c in keep])
    others = [f for f in docs.schema.fields if f.name.startswith("keep_")]
    n = text_partitions(docs, "text")
    frequent, splitters = _sample(docs, span)
    cuts = np.linspace(0, len(splitters), RANGES_PER_BLOCK * n, endpoint=False).astype(int)[1:]
    at = splitters[cuts] if len(splitters) else splitters
    blocks = (docs.select(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), F.coalesce("text", F.lit("")).alias("text"), *[f.name for f in others])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).repartition(n, "block"))
    tokens = blocks.groupBy("block").applyInArrow(_tokens_of_block(at, frequent, span), "range int, block int, tokens binary")
    repeated = tokens.groupBy("range").applyInArrow(_repeated_tokens, "block int, tokens binary")
    strings = (blocks.groupBy("block").cogroup(repeated.groupBy("block"))
               .applyInArrow(_strings_of_block(at, frequent, span), STRINGS))
    spans = strings.groupBy("range").applyInArrow(_repeats_in_range(span), "block int, row binary, begin binary, end binary")
    done = (blocks.groupBy("block").cogroup(spans.groupBy("block"))
            .applyInArrow(_without_repeats(whole_characters), ", ".join([
                "id long, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary",
                *[f"`{f.name}` {f.dataType.simpleString()}" for f in others]])))
    return done.select(F.nullif("id", F.lit(-(1 << 63))).alias(key), "n_bytes", "removed", "kept",
                       *[F.col(f"keep_{c}").alias(c) for c in keep])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier text, by strings of 100 bytes."""
    found = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    left = F.octet_length("kept").cast("long")
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - left).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
