"""Similarity join of whole documents on their word shingles, as connected groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Documents meet on shared rare shingles; among those that meet, count
vectors (how many of a set's shingles fall into each of 1024 hash groups) bound
the overlap by summed coordinate minima, packed in an R-tree where a meeting
place is crowded, and exact set comparison decides what the bounds leave.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lexigeo.llm.distribute import by_group, connected_components, pair_tiles, stored, stream_groups
from lexigeo.llm.wordhash import hash_words, mix, shingle_sets, text_slices
from lexigeo.sources.tables import read_table

GROUPS = 1024
BLOCK_ROWS = 1024
FAN_OUT = 16
#: So many hash groups are first taken together: an eighth of the counts rules most unrelated sets out.
FOLD = 8
#: A shingle in more than one of so many documents is matched last; this decides speed, never results.
FREQUENT_ONE_IN = 2000
COUNTED_AT_ONCE = 4_000_000


def required_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection of sets of ``n`` and ``m`` items with ``100 * |both| >= percent * |either|``."""
    return -(-percent * (n + m) // (100 + percent))


def _slices(batch: pa.RecordBatch, size: int):
    for at, rows, data, offsets in text_slices(batch.column("text")):
        row, shingle = shingle_sets(hash_words(data, offsets), size)
        yield at, rows, row, shingle, np.bincount(row, minlength=rows)


def _set_ids(shingle: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A fingerprint of each set: equal for equal sets, whatever text they come from."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle.astype(np.uint64)), dtype=np.uint64)])
    ends = np.cumsum(n)
    return mix(total[ends] - total[ends - n] + n.astype(np.uint64)).view(np.int64)


def _repeated(seen: list[np.ndarray]) -> pa.RecordBatch:
    values, count = np.unique(np.concatenate(seen), return_counts=True)
    values, count = values[count > 2], count[count > 2]
    none = pa.nulls(len(values), pa.int64())
    return pa.record_batch({"doc_id": none, "row_id": none, "n": none, "set_id": none, "shingle": values, "seen": count})


def _describe(size: int):
    """Size and fingerprint of every document's set, and the shingles that repeat among neighbouring documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for batch in batches:
            for at, rows, _, shingle, n in _slices(batch, size):
                none = pa.nulls(rows, pa.int64())
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, rows),
                                       "row_id": batch.column("row_id").slice(at, rows), "n": n,
                                       "set_id": pa.array(_set_ids(shingle, n), mask=n == 0),
                                       "shingle": none, "seen": none})
                seen.append(shingle)
                held += len(shingle)
                if held > COUNTED_AT_ONCE:
                    yield _repeated(seen)
                    seen, held = [], 0
        if seen:
            yield _repeated(seen)

    return run


def _prefixes(size: int, percent: int, frequent):
    """The rarest shingles of every set: two sets that reach the threshold share at least one of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = frequent.value
        for batch in batches:
            for _, _, row, shingle, n in _slices(batch, size):
                if not len(row):
                    continue
                set_id, ends = _set_ids(shingle, n), np.cumsum(n)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                    order = np.argsort(row * (len(known) + 1) + np.where(known[at] == shingle, rank[at], 0),
                                       kind="stable")
                    shingle = shingle[order]
                keep = np.arange(len(row)) - (ends - n)[row] < (n + (-percent * n // 100) + 1)[row]
                yield pa.record_batch({"shingle": shingle[keep], "set_id": set_id[row[keep]]})

    return run


def _count_vectors(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows, row, shingle, n in _slices(batch, size):
                counts = np.bincount(row * GROUPS + shingle % GROUPS, minlength=rows * GROUPS).reshape(rows, GROUPS)
                blobs = [c.astype("u1" if c.max() < 256 else "<u4").tobytes() for c in counts]
                yield pa.record_batch({"set_id": batch.column("set_id").slice(at, rows), "n": pa.array(n),
                                       "counts": pa.array(blobs, pa.binary()),
                                       "text": batch.column("text").slice(at, rows)})

    return run


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(b, "u1" if len(b) == GROUPS else "<u4").astype(np.int32)
                     for b in column.to_pylist()])


def _bounded(percent: int):
    """Pairs whose summed coordinate minima reach the overlap that the threshold asks for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                b = batch.slice(at, 2048)
                n, m = b.column("a_n").to_numpy(), b.column("b_n").to_numpy()
                most = np.minimum(_matrix(b.column("a_counts")), _matrix(b.column("b_counts"))).sum(axis=1)
                near = pa.array(most >= required_overlap(n, m, percent))
                yield b.select(["a", "b"]).filter(near)

    return run


def _confirmed(size: int, percent: int):
    """Pairs whose whole shingle sets reach the threshold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, dtype=bool)
            both = pa.concat_arrays([batch.column("a_text"), batch.column("b_text")])
            for at in range(0, batch.num_rows, 256):
                rows = np.arange(at, min(at + 256, batch.num_rows))
                sets: list[np.ndarray] = []
                for _, k, data, offsets in text_slices(both.take(pa.array(np.concatenate([rows, rows + len(near)])))):
                    row, shingle = shingle_sets(hash_words(data, offsets), size)
                    sets += np.split(shingle, np.searchsorted(row, np.arange(1, k)))
                for i, x, y in zip(rows, sets, sets[len(rows) :]):
                    inner = len(x) + len(y) - len(np.union1d(x, y))
                    near[i] = inner >= required_overlap(len(x), len(y), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


class CountTree:
    """A packed R-tree over count vectors: each node keeps the largest count per group and the sizes below it.

    Beside its counts, a node keeps their sums over neighbouring groups, which bound the overlap less closely but cost less.
    """

    def __init__(self, counts: np.ndarray, n: np.ndarray, label: np.ndarray):
        self.order = np.lexsort((n, label))
        self.levels = [(counts[self.order], n[self.order], n[self.order], label[self.order], label[self.order])]
        while len(self.levels[-1][0]) > FAN_OUT:
            top, low, high, first, last = self.levels[-1]
            cut = np.arange(0, len(top), FAN_OUT)
            self.levels.append((np.maximum.reduceat(top, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.minimum.reduceat(first, cut),
                                np.maximum.reduceat(last, cut)))
        self.folded = [self._fold(level[0]) for level in self.levels]

    @staticmethod
    def _fold(counts: np.ndarray) -> np.ndarray:
        return counts.reshape(*counts.shape[:-1], -1, FOLD).sum(axis=-1, dtype=np.int32)

    def matches(self, counts: np.ndarray, n: int, label: int, percent: int) -> np.ndarray:
        """Rows of another label whose overlap with the given set may reach the threshold."""
        nodes, folded = np.arange(len(self.levels[-1][0])), self._fold(counts)
        for depth in range(len(self.levels) - 1, -1, -1):
            top = self.levels[depth][0]
            low, high, first, last = (x[nodes] for x in self.levels[depth][1:])
            near = ((first != label) | (last != label)) & (100 * high >= percent * n) & (100 * n >= percent * low)
            nodes, least = nodes[near], required_overlap(np.maximum(low[near], -(-percent * n // 100)), n, percent)
            for most, own in ((self.folded[depth], folded), (top, counts))[len(nodes) <= FAN_OUT :]:
                near = np.minimum(most[nodes], own).sum(axis=1) >= least
                nodes, least = nodes[near], least[near]
            if depth:
                nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def _tree_pairs(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in stream_groups(batches, ["low", "tile_i", "tile_j"]):
            block, ids = tile["block"].to_numpy(), tile["set_id"].to_numpy()
            n, label, counts = tile["n"].to_numpy(), tile["label"].to_numpy(), _matrix(tile["counts"])
            i, j = tile["tile_i"][0].as_py(), tile["tile_j"][0].as_py()
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            if not len(left) or not len(right):
                continue
            tree = CountTree(counts[right], n[right], label[right])
            for at in left:
                peers = ids[right[tree.matches(counts[at], n[at], label[at], percent)]]
                peers = peers[peers > ids[at]] if i == j else peers
                if len(peers):
                    yield pa.record_batch({"a": np.minimum(ids[at], peers), "b": np.maximum(ids[at], peers)})

    return run


def _verify(pairs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that link: bounded by their count vectors first, then compared exactly."""

    def side(name, *cols):
        return sets.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in cols))

    near = (pairs.join(side("a", "n", "counts"), "a").join(side("b", "n", "counts"), "b")
            .where(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
            .mapInArrow(_bounded(percent), "a long, b long"))
    return (near.join(side("a", "text"), "a").join(side("b", "text"), "b")
            .mapInArrow(_confirmed(size, percent), "a long, b long"))


def _row_id(id_col: str, text_col: str) -> Column:
    """Names a document by its id and text; only rows that are equal in both share it."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def group_similar_documents(documents: DataFrame, percent: int = 80, size: int = 5, *, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Connected groups of documents whose ``size``-word shingle sets reach a Jaccard similarity of ``percent``.

    Words are runs of anything but white space, A-Z lower-cased; a document with
    fewer words than ``size`` has its whole sequence as one shingle.  Returns one
    row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id
    in its group.  A document without words (null, empty or blank text) links with
    nothing.  One without an id links like any other but names no group, and rows that
    repeat an id are documents of their own.

    Equal sets are one class.  Classes first meet the smallest and the largest class
    on each shared rare shingle, which joins large groups of copies without
    listing their pairs; only where a shingle still holds classes of different groups
    are all of them searched, in tiles of bounded size.
    """
    placed = _placed_documents(documents, percent, size, id_col, text_col)
    placed = stored(placed, "placed-documents")
    first = stored(placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("first")), "group-names")
    return placed.join(first, "part", "left").select(
        F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, percent: int = 80, size: int = 5, *, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each group that :func:`group_similar_documents` finds, with all its columns.

    The one with the smallest id stays; one without an id stays only if no other in its group
    has one.  Documents without words are in no group and stay.  Of rows with equal id and text, one stays.
    """
    placed = _placed_documents(documents, percent, size, id_col, text_col)
    rows = stored(placed.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.first("part").alias("part"),
                                               F.count(F.lit(1)).alias("copies")), "distinct-documents")
    best = rows.where("part is not null").groupBy("part").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("best")).select("best.row_id")
    losers = rows.where("part is not null").select("row_id").join(best, "row_id", "left_anti")
    repeated = rows.where("copies > 1").select("row_id").join(losers, "row_id", "left_anti")
    named = documents.withColumn("_row_id", _row_id(id_col, text_col))
    once = named.join(losers.union(repeated).withColumnRenamed("row_id", "_row_id"), "_row_id", "left_anti")
    one_each = named.join(repeated.withColumnRenamed("row_id", "_row_id"), "_row_id", "left_semi").dropDuplicates(["_row_id"])
    return once.unionByName(one_each).select(documents.columns)


def _placed_documents(documents: DataFrame, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, row_id, n`` of every document and the ``part`` that names its group, null without words."""
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("row_id", _row_id("doc_id", "text"))
    found = stored(docs.mapInArrow(_describe(size), "doc_id long, row_id long, n long, set_id long, shingle long, seen long"),
                   "shingle-sets")
    known = found.where("n is not null").select("doc_id", "row_id", "n", "set_id")

    often = found.where("seen is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    often = often.where(F.col("seen") >= max(8, known.count() // FREQUENT_ONE_IN)).toPandas()
    often = often.sort_values("seen", kind="stable").assign(rank=np.arange(1, len(often) + 1)).sort_values("shingle")
    frequent = spark.sparkContext.broadcast((often["shingle"].to_numpy(np.int64), often["rank"].to_numpy(np.int64)))

    rare = docs.select("text").mapInArrow(_prefixes(size, percent, frequent), "shingle long, set_id long")
    shared = rare.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    meets = stored(rare.join(shared, "shingle").distinct(), "shared-shingles")

    one_each = known.join(meets.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min("row_id").alias("row_id"))
    sets = stored(docs.join(one_each, "row_id").dropDuplicates(["row_id"]).select("set_id", "text").mapInArrow(
        _count_vectors(size), "set_id long, n long, counts binary, text string"), "meeting-sets")

    stars = meets.select("set_id", F.explode(F.array("low", "high")).alias("hub")).where("set_id <> hub").select(
        F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = stored(_verify(stars, sets, size, percent), "links")

    label = connected_components(links, "a", "b").select(F.col("id").alias("set_id"), F.col("component").alias("label"))
    meets = meets.select("shingle", "set_id", "low").join(label, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    crowded = (meets.groupBy("shingle")
               .agg(F.count(F.lit(1)).alias("members"), F.min("label").alias("x"), F.max("label").alias("y"))
               .where("members > 3 and x < y").select("shingle"))
    # Sets that share a shingle also share its smallest set, so one place per smallest set serves many shingles.
    places = meets.join(crowded, "shingle").select("low", "set_id", "label").distinct()
    tiles = pair_tiles(places, ["low"], "set_id", BLOCK_ROWS).join(sets.select("set_id", "n", "counts"), "set_id")
    pairs = by_group(tiles, ["low", "tile_i", "tile_j"]).mapInArrow(_tree_pairs(percent), "a long, b long")
    more = _verify(stored(pairs.distinct().join(stars, ["a", "b"], "left_anti"), "candidates"), sets, size, percent)

    links = label.where("set_id <> label").select(F.col("set_id").alias("a"), F.col("label").alias("b")).union(more)
    parts = connected_components(links, "a", "b").withColumnRenamed("id", "set_id")
    return known.join(parts, "set_id", "left").withColumn("part", F.coalesce("component", "set_id"))


def similar_documents(spark, data_dir):
    """Groups of documents that share at least 80% of their five-word shingles."""
    return group_similar_documents(read_table(spark, data_dir, "documents"))
