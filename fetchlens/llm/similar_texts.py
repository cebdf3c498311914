"""Group documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of 5-word shingles
is 0.8 or more.  The search follows the T-occurrence view: a partner of a set of n
shingles occurs in at least 0.8 n of its inverted lists.

1. Documents of equal sets are one set from here on.
2. In an order by hash, two linked sets share several of their first shingles.  Each
   set puts two fifths of its shingles, twice as many as it can miss, into the inverted
   lists.
3. The longest lists of each set are set aside, one fewer than the lists that it
   must share with any partner.  So a partner still turns up in a short list, and
   passages that very many documents contain produce no candidates.
4. Every set is compared with one set of each short list.  That joins most near copies,
   however many there are.
5. Sets of different groups may still link.  Sets that short lists connect form a
   neighbourhood.  Its largest group is searched for partners of all other sets,
   and those are searched too: the short ones of a set's inverted lists are merged by
   counting, the long ones are only probed for what has come up often enough.
   Neighbourhoods are searched in chunks of bounded size, and a set that has all
   its partners in its own group is never a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.components import components
from fetchlens.llm.packed import dealt, pack, unpack
from fetchlens.llm.tables import stored, text_partitions
from fetchlens.llm.text_arrays import LOWER, NOT_SPACE, STEP, mix, ranges, run_starts, sequence_hashes, span_hashes, text_slices, words

SHINGLE = 5
SIMILAR = 80  # hundredths
CHUNK_SETS = 2000
SLICES_TOGETHER = 16  # slices of text whose lists a task deals out at a time
#: The lists that a set adds to those it could miss, and how many of all its lists it may set aside.
extra_lists = lambda n: np.maximum(1, n // 5)
long_lists = lambda n: np.maximum(1, 4 * n // 25) - 1


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, all in a row, and where each text's begin.

    A text of fewer than 5 words is one shingle, a text without words none.
    """
    n = len(bounds) - 1
    lowered = LOWER[data]
    starts, ends, firsts = words(lowered, bounds, NOT_SPACE)
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    hashes = span_hashes(lowered, starts, ends)
    at = run_starts(firsts, SHINGLE)
    values, text = sequence_hashes(hashes, SHINGLE)[at], np.searchsorted(firsts, at, side="right") - 1
    lengths = np.diff(firsts)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(lengths == size)
        if len(short):
            own = sequence_hashes(hashes, size)[firsts[:-1][short]]
            values, text = np.concatenate([values, own ^ STEP[24 + size]]), np.concatenate([text, short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (text[1:] != text[:-1])])
    return values[new], np.searchsorted(text[new], np.arange(n + 1))


def set_names(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ STEP[30]), dtype=np.uint64)])
    folds = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values * STEP[31]) >> np.uint64(7), dtype=np.uint64)])
    return mix((sums[firsts[1:]] - sums[firsts[:-1]]) ^ mix(folds[firsts[1:]] - folds[firsts[:-1]])).view(np.int64)


def _named_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            values, firsts = shingle_sets(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(bounds) - 1), pa.array(np.diff(firsts)), pa.array(set_names(values, firsts))],
                names=["id", "n", "name"])


def _inverted_lists(parts: int):
    """Deal out the first shingles of every set by shingle."""

    def dealt_out(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        own, name, n = (np.concatenate(column) for column in zip(*found))
        rows = list(dealt((mix(own ^ STEP[33]) % np.uint64(parts)).astype(np.int32), own, name, n))
        return pa.RecordBatch.from_arrays(
            [pa.array([r for r, _ in rows], pa.int32()), *(pack([p[i] for _, p in rows]) for i in range(3))],
            names=["part", "shingle", "name", "n"])

    def inverted_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            found = []
            for _, data, bounds in text_slices(batch.column(0)):
                values, firsts = shingle_sets(data, bounds)
                names, n = set_names(values, firsts), np.diff(firsts)
                new = np.array([k > 0 and x not in met and met.add(x) is None for k, x in zip(n.tolist(), names.tolist())], bool)
                listed = np.where(new, n - -(-SIMILAR * n // 100) + extra_lists(n), 0)
                at = np.arange(int(listed.sum())) + np.repeat(firsts[:-1] - np.cumsum(listed) + listed, listed)
                found.append((values[at], np.repeat(names, listed), np.repeat(n, listed).astype(np.int32)))
                if len(found) == SLICES_TOGETHER:
                    yield dealt_out(found)
                    found = []
            if found:
                yield dealt_out(found)

    return inverted_lists


def _columns(table: pa.Table, *also: str) -> list[np.ndarray]:
    return [unpack(table["shingle"], np.uint64), unpack(table["name"], np.int64), unpack(table["n"], np.int32),
            *(unpack(table[c], np.int64) for c in also)]


def _list_lengths(parts: int):
    def list_lengths(table: pa.Table) -> pa.Table:
        """Entries of lists with two sets or more, with the list's length, dealt out by set."""
        shingle, name, n = _columns(table)
        order = np.lexsort((name, shingle))
        shingle, name, n = shingle[order], name[order], n[order]
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])])[: len(name)]
        shingle, name, n = shingle[new], name[new], n[new]
        _, which, length = np.unique(shingle, return_inverse=True, return_counts=True)
        length = length[which]
        some = length > 1
        rows = list(dealt((name[some] % parts).astype(np.int32), shingle[some], name[some], n[some], length[some]))
        return pa.table({"part": pa.array([r for r, _ in rows], pa.int32())}
                        | {c: pack([p[i] for _, p in rows]) for i, c in enumerate(("shingle", "name", "n", "length"))})

    return list_lengths


def _short_lists(table: pa.Table) -> pa.Table:
    """Set the longest lists of each set aside.  A set with no more lists than those has no partner."""
    shingle, name, n, length = _columns(table, "length")
    order = np.lexsort((shingle, -length, name))  # ties by shingle, alike for all sets
    shingle, name, n = shingle[order], name[order], n[order]
    first = np.concatenate([[True], name[1:] != name[:-1]])[: len(name)]
    place = np.arange(len(name)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    short = place >= long_lists(n.astype(np.int64))
    return pa.table({"part": table["part"].slice(0, 1)} | {c: pack([a[short]]) for c, a in
                                                          (("shingle", shingle), ("name", name), ("n", n))})


def _by_shingle(parts: int):
    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal the short lists out by shingle."""
        for batch in batches:
            shingle, name, n = _columns(pa.Table.from_batches([batch]))
            rows = list(dealt((mix(shingle ^ STEP[34]) % np.uint64(parts)).astype(np.int32), shingle, name, n))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in rows], pa.int32()), *(pack([p[i] for _, p in rows]) for i in range(3))],
                names=["part", "shingle", "name", "n"])

    return by_shingle


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair all sets of a short list with its first one."""
    entries = list(batches)
    if not entries:
        return
    shingle, name, n = _columns(pa.Table.from_batches(entries))
    order = np.lexsort((name, shingle))
    shingle, name, n = shingle[order], name[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])[: len(name)])
    leader = np.repeat(first, np.diff(np.append(first, len(name))))
    other = np.flatnonzero(name != name[leader])
    leader = leader[other]
    near = 100 * np.minimum(n[leader], n[other]) >= SIMILAR * np.maximum(n[leader], n[other])
    pairs, at = np.unique(np.stack([name[leader], name[other]], 1), axis=0, return_index=True)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(near[at])], names=["a", "b", "near"])


def _matching_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts whose set has the name it was looked up by; an id may have had several texts."""
    for batch in batches:
        own = [set_names(*shingle_sets(data, bounds)) for _, data, bounds in text_slices(batch.column(1))]
        if own:
            yield batch.filter(pa.array(np.concatenate(own) == batch.column(0).to_numpy()))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are similar enough, by their whole sets."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            sets = []
            for column in ("text_a", "text_b"):
                own = []
                for _, data, bounds in text_slices(rows[column]):
                    values, firsts = shingle_sets(data, bounds)
                    own += np.split(values, firsts[1:-1])
                sets.append(own)
            keep = []
            for x, y in zip(*sets):
                short, long = (x, y) if len(x) <= len(y) else (y, x)
                found = np.searchsorted(long, short)
                shared = int((long[np.minimum(found, len(long) - 1)] == short).sum())
                keep.append(100 * shared >= SIMILAR * (len(x) + len(y) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def partners(query: np.ndarray, starts: np.ndarray, members: np.ndarray, lists: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indexed sets that are similar enough to ``query``.

    ``lists`` names the inverted list of each of the query's shingles that has one;
    list i is members[starts[i]:starts[i + 1]], in order.
    """
    n = len(query)
    needed = -(-SIMILAR * n // 100)
    if len(lists) < needed:
        return np.empty(0, np.int64)
    length = starts[lists + 1] - starts[lists]
    order = np.argsort(length, kind="stable")
    aside = needed // 2
    short, long = lists[order[: len(lists) - aside]], lists[order[len(lists) - aside :]]
    count = np.bincount(members[ranges(starts[short], starts[short + 1] - starts[short])], minlength=len(size))
    found = np.flatnonzero(count >= needed - aside)
    shared = count[found]
    for one in long.tolist():
        if len(found) == 0:
            break
        own = members[starts[one] : starts[one + 1]]
        at = np.minimum(np.searchsorted(own, found), len(own) - 1)
        shared = shared + (own[at] == found)
    return found[100 * shared >= SIMILAR * (n + size[found] - shared)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find links between groups; rows are (cell, query, name, root, text), a cell's rows together."""
    rows = list(batches)
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    cell, name, root = (table[c].to_numpy() for c in ("cell", "name", "root"))
    query, sets = table["query"].to_numpy(), []
    for _, data, bounds in text_slices(table["text"]):
        values, firsts = shingle_sets(data, bounds)
        sets += np.split(values, firsts[1:-1])
    # A shingle counts for one cell only, so that all cells of the partition share an index.
    sets = [mix(s ^ c) for s, c in zip(sets, cell.astype(np.uint64))]
    indexed = np.flatnonzero(~query)
    size = np.array([len(sets[i]) for i in indexed], np.int64)
    if len(indexed) == 0:
        return
    shingles, member = np.concatenate([sets[i] for i in indexed]), np.repeat(np.arange(len(indexed)), size)
    order = np.argsort(shingles, kind="stable")
    shingles, member = shingles[order], member[order]
    keys, first = np.unique(shingles, return_index=True)
    starts = np.append(first, len(member))
    links = []
    for i in np.flatnonzero(query).tolist():
        at = np.minimum(np.searchsorted(keys, sets[i]), len(keys) - 1)
        found = indexed[partners(sets[i], starts, member, at[keys[at] == sets[i]], size)]
        found = found[root[found] != root[i]]
        _, one = np.unique(root[found], return_index=True)  # a link to each group joins them
        links += [(int(name[i]), int(name[j])) for j in found[one]]
    yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())],
                                     names=["a", "b"])


def _links_between_groups(near: DataFrame, groups: DataFrame, texts: DataFrame, parts: int) -> DataFrame:
    """Compare the sets of each neighbourhood whose groups differ; ``near`` are pairs that share a short list."""
    hoods = components(near).withColumnsRenamed({"node": "name", "root": "hood"})
    sets = hoods.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    sizes = sets.groupBy("hood", "root").count()
    of_hood = sizes.groupBy("hood").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"), F.sum("count").alias("all"),
        (F.sum("count") - F.max("count")).alias("others")).where("others > 0")
    chunks = lambda c: F.ceil(F.col(c) / CHUNK_SETS).cast("int")
    chunk = lambda c: F.pmod(F.xxhash64("name"), chunks(c)).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), chunks(c) - 1))
    sets = stored(sets.join(stored(of_hood, "mixed"), "hood"), "neighbourhoods")
    indexed = sets.withColumns({"row": chunk("all"), "query": F.lit(False)}).withColumn("column", every("others"))
    queries = sets.where("root <> largest").withColumns({"column": chunk("others"), "query": F.lit(True)}).withColumn("row", every("all"))
    cells = indexed.unionByName(queries).select(F.xxhash64("hood", "row", "column").alias("cell"), "query", "name", "root")
    return (cells.join(texts, "name").select("cell", "query", "name", "root", "text")
            .repartition(4 * parts, "cell").mapInArrow(_search, "a long, b long"))


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the least key that links lead to.

    ``key`` is a whole number.  Null and empty texts have no shingles and no links.
    Rows that share a key are separate documents; a null key stays null.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    parts = text_partitions(docs, "text", 16 << 20)
    named = stored(docs.mapInArrow(_named_sets, "id long, n long, name long"), "sets")
    packed = "part int, shingle binary, name binary, n binary"
    lists = (docs.select("text").mapInArrow(_inverted_lists(parts), packed)
             .groupBy("part").applyInArrow(_list_lengths(parts), packed + ", length binary")
             .groupBy("part").applyInArrow(_short_lists, packed))
    lists = stored(lists, "short-lists")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.unique(unpack(pa.chunked_array([batch.column(0)]), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(names)], names=["name"])

    first = named.where("n > 0").groupBy("name").agg(F.min("id").alias("id"))
    texts = stored(
        docs.join(lists.select("name").mapInArrow(wanted, "name long").join(first, "name"), "id")
        .select("name", "text").mapInArrow(_matching_texts, "name long, text string").dropDuplicates(["name"]), "texts")

    near = stored(lists.mapInArrow(_by_shingle(parts), packed).repartition(parts, "part")
                  .mapInArrow(_leaders, "a long, b long, near boolean").distinct(), "pairs")
    of = lambda c: texts.select(F.col("name").alias(c), F.col("text").alias(f"text_{c}"))
    links = stored(near.where("near").join(of("b"), "b").join(of("a"), "a").select("a", "b", "text_a", "text_b")
                   .mapInArrow(_linked, "a long, b long"), "links")
    groups = components(links)
    more = stored(_links_between_groups(near, groups, texts, parts), "links")
    if not more.isEmpty():
        groups = components(links.unionAll(more))
    member = first.join(groups.withColumnRenamed("node", "name"), "name").select("name", "root", "id")
    least = member.groupBy("root").agg(F.min("id").alias("component_id"))
    of_group = member.join(least, "root").select("name", "component_id")
    of_set = first.join(of_group, "name", "left").select("name", F.coalesce("component_id", "id").alias("component_id"))
    return (named.withColumn("name", F.when(F.col("n") > 0, F.col("name"))).join(of_set, "name", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_similar(spark.read.parquet(table_path(tables_dir, "documents")))
