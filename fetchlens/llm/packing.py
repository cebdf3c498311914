"""Pack tokenized documents into training sequences of fixed length.

Each partition packs its pieces by best-fit decreasing.  Dual-feasible functions
give a lower bound on the sequences a partition needs, which certifies its
packing or shows a gap.  Partitions then exchange the pieces of their emptiest
sequences, more of them the larger the gap, and pack these again with those of
other partitions, in ever fewer partitions until one is left.  Only the few
released pieces travel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.tables import stored
from fetchlens.llm.text_arrays import text_slices
from fetchlens.llm.word_tokens import lower_case_ids, read_definition, word_table

SEPARATOR_ID = 0
PIECES_PER_PARTITION = 50_000
MERGED_PARTITIONS = 8  # so many partitions pack their released pieces together


def _cutter(definition: str, capacity: int):
    """Cuts texts slice by slice: a worker keeps the memory that its largest slice took."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                ids, at = lower_case_ids(word_table(definition), data, bounds)
                texts = np.arange(len(bounds) - 1)
                ids, at = np.insert(ids, at[1:], SEPARATOR_ID), at + np.arange(len(at))
                counts = -(-np.diff(at) // capacity)
                owner = np.repeat(texts, counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(capacity, np.diff(at)[owner] - start)
                raw, begin = memoryview(ids.astype("<u4").tobytes()), 4 * (at[owner] + start)
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)).take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=["key", "piece", "start", "length", "ids_crc32"])

    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length`` and the CRC-32 of its ids.

    A document is its ids and a separator; only longer ones are cut.  Null and
    empty texts are the separator alone.  The tokenizer must lower-case and drop white space.
    """
    cut = _cutter(read_definition(tokenizer_file), capacity)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For each threshold e up to half the capacity, this dual-feasible function
    holds: lengths above capacity - e count as a whole sequence, those below e as nothing.
    """
    if len(lengths) == 0:
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    pieces, volume = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    e = np.arange(0, capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - e]
    between = volume[capacity - e] - np.where(e > 0, volume[np.maximum(e - 1, 0)], 0)
    return int((whole - (-between // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, and the room left in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, some = [], 0  # bit r of ``some``: a sequence with room r is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = open_by_room[room].pop()
            if not open_by_room[room]:
                some &= ~(1 << room)
        else:
            room, into = capacity, len(rooms)
            rooms.append(capacity)
        sequence[i], offset[i] = into, capacity - room
        rooms[into] = room - size
        if room > size:
            open_by_room[room - size].append(into)
            some |= 1 << (room - size)
    return sequence, offset, np.array(rooms, np.int64)


def released(rooms: np.ndarray, gap: int, capacity: int) -> np.ndarray:
    """Which sequences to open again: the emptiest, until their room could save gap + 1 sequences."""
    order = np.argsort(-rooms, kind="stable")
    before = np.cumsum(rooms[order]) - rooms[order]
    again = np.zeros(len(rooms), bool)
    again[order] = (before < (gap + 1) * capacity) & (rooms[order] > 0)
    return again


def _packer(capacity: int, level: int, last: bool):
    def pack_partition(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, rooms = best_fit_decreasing(lengths, capacity)
        gap = len(rooms) - sequences_needed(lengths, capacity)
        again = np.zeros(len(rooms), bool) if last else released(rooms, gap, capacity)
        part = table["part"][0].as_py()
        number = (((level << 24) + part) << 32) + sequence
        return (table.drop_columns(["part"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset)).append_column("again", pa.array(again[sequence])))

    return pack_partition


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one sequence lie without gaps from offset 0.  Ties go by the order of arrival.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    parts = max(1, -(-pieces.count() // PIECES_PER_PARTITION))
    waiting, done, level = pieces, [], 0
    while True:
        last = parts == 1
        shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int"))
        packed = stored(
            dealt.groupBy("part").applyInArrow(_packer(capacity, level, last), f"{shape}, sequence_id long, offset long, again boolean"),
            "packing")
        done.append(packed.where(~F.col("again")).drop("again"))
        if last:
            break
        waiting = packed.where("again").select(columns)
        parts, level = -(-parts // MERGED_PARTITIONS), level + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionAll(more)
    return result


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack the pieces into sequences of ``capacity`` tokens."""
    return pack(stored(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2048 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"))
