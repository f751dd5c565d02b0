"""Near-duplicate embeddings: int8 tile products with rigorous error bounds, exact cosine for the pairs they leave."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigeo.llm.distribute import by_group, connected_components, local_components, pair_tiles, stored, stream_groups
from lexigeo.sources.tables import read_table

BLOCK_ROWS = 2048
_PAIRS_AT_ONCE = 1 << 16
_DIMS_AT_ONCE = 1024  # 127 * 127 * 1024 < 2 ** 24: float32 products of int8 values stay exact


def list_matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """A list column without nulls and with equal lengths as a matrix, of float64 unless asked otherwise."""
    flat = pa.chunked_array([c.flatten() for c in column.chunks])
    return flat.to_numpy().astype(kind).reshape(len(column), -1)


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their int8 codes, the scale of each code and the norm of what rounding lost."""
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = unit - codes * scale[:, None]
    return unit, codes, scale, np.sqrt(np.einsum("ij,ij->i", lost, lost)) + 1e-12


def similar_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``(i, j)`` with cosine of ``x[i]`` and ``y[j]`` at or above the threshold.

    The cosine differs from the product of the int8 codes by at most
    ``|codes_x| * lost_y + lost_x``, so only pairs within that distance of the
    threshold are recomputed in double precision.
    """
    ux, cx, sx, lx = quantise(x)
    uy, cy, sy, ly = quantise(y)
    cy = cy.T.astype(np.float32)
    for at in range(0, len(x), 256):
        rows = slice(at, at + 256)
        codes = cx[rows].astype(np.float32)
        product = np.zeros((len(codes), len(y)))
        for d in range(0, codes.shape[1], _DIMS_AT_ONCE):
            product += codes[:, d : d + _DIMS_AT_ONCE] @ cy[d : d + _DIMS_AT_ONCE]
        product *= sx[rows, None] * sy
        product += (1 + lx[rows, None]) * ly + lx[rows, None]
        i, j = np.nonzero(product >= threshold)
        i += at
        for k in range(0, len(i), _PAIRS_AT_ONCE):
            a, b = i[k : k + _PAIRS_AT_ONCE], j[k : k + _PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", ux[a], uy[b]) >= threshold
            yield a[near], b[near]


def _tile_links(threshold: float):
    keys = ["group", "tile_i", "tile_j"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in stream_groups(batches, keys):
            block = tile["block"].to_numpy()
            ids, copies = tile["rep"].to_numpy(), tile["copies"].to_numpy()
            i, j = tile["tile_i"][0].as_py(), tile["tile_j"][0].as_py()
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            if not len(left) or not len(right):
                continue
            x = list_matrix(tile["vector"])
            n_links = np.zeros(len(ids), np.int64)
            found = []
            for a, b in similar_pairs(x[left], x[right], threshold):
                a, b = left[a], right[b]
                if i == j:
                    a, b = a[a < b], b[a < b]
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                found.append((a, b))
            if not n_links.any():
                continue
            a, b = (np.concatenate(side) for side in zip(*found))
            order = np.argsort(ids, kind="stable")
            place = np.argsort(order)
            peer = ids[order[local_components(len(ids), place[a], place[b])[place]]]
            linked = n_links > 0
            yield pa.record_batch({"rep": ids[linked], "n_links": n_links[linked], "peer": peer[linked]})

    return run


def link_near_duplicates(vectors: DataFrame, threshold: float = 0.93, block_rows: int = BLOCK_ROWS, *,
                         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine reaches the threshold.

    Equal vectors are compared once for all their copies.  The distinct vectors
    of a label meet in tiles of two bounded blocks; a tile returns link counts
    and one link per vector to its tile component, never the pairs themselves.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether it is that smallest one).  A vector that is
    null, empty, zero or holds null or non-finite components, and one without
    a label, links with nothing; so do vectors of different lengths.  Rows that repeat
    an id are vectors of their own.  One without an id links like any other but names no
    group, and is kept only if its group has no id at all.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.col(label_col)).alias("label"),
                          F.when(usable, v).alias("vector"))
    classes = stored(
        rows.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("rep", F.monotonically_increasing_id()).withColumn("group", F.xxhash64("label", F.size("vector"))), "vector-classes")
    tiles = pair_tiles(classes.select("group", "rep", "copies", "vector"), ["group"], "rep", block_rows)
    found = stored(by_group(tiles, ["group", "tile_i", "tile_j"])
                   .mapInArrow(_tile_links(threshold), "rep long, n_links long, peer long"), "vector-links")
    parts = connected_components(found, "rep", "peer").withColumnRenamed("id", "rep")
    parts = stored(parts.join(classes.select("rep", "first"), "rep"), "group-members")
    names = stored(parts.groupBy("component").agg(F.min("first").alias("name")), "group-names")
    names = parts.join(names, "component").select("rep", "name")
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    known = classes.join(counts, "rep", "left").join(names, "rep", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("name", "first").alias("name"))
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("name", "id").alias("component_id"), F.coalesce("name", "id").eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark, data_dir):
    """Near-duplicate groups among all embeddings of the same label, at cosine 0.93."""
    return link_near_duplicates(read_table(spark, data_dir, "embeddings"), 0.93)
