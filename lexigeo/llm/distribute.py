"""Shared building blocks of the training-data operators: work tables, tiles of pairs, streamed groups, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigeo.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and several consumers share one result.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pair_tiles(rows: DataFrame, keys: list[str], ident: str, block_rows: int) -> DataFrame:
    """Lay out all pairs of rows with equal ``keys`` as tiles of bounded size.

    The rows of a key are dealt by a hash of ``ident`` into blocks of about
    ``block_rows``, and every two blocks meet in one tile ``(tile_i, tile_j)``.
    Each row keeps its own ``block``; in a tile of two different blocks only
    pairs across the blocks count.  A hot key thus becomes many equal tasks.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    return (
        rows.join(sizes, keys)
        .withColumn("block", F.pmod(F.xxhash64(ident, F.lit(17)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile_i", F.least("block", "_other"))
        .withColumn("tile_j", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each group together, in order, for a task that reads :func:`stream_groups`."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def stream_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of consecutive rows with equal keys in a sorted stream of Arrow batches.

    Only one group is held at a time, so many small groups share a task at
    little cost.  Keys are integers without nulls.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and last != tuple(c[0] for c in cols)
        last = tuple(c[-1] for c in cols)
        at = 0
        for cut in np.flatnonzero(change):
            if cut > at:
                held.append(batch.slice(at, cut - at))
            yield pa.Table.from_batches(held)
            held, at = [], cut
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` items over the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` of every linked id, the component named by its smallest id.

    Links are contracted until every id points at its component's smallest one:
    each id hands its smallest neighbour to its larger neighbours, then to
    its smaller ones.  The minimum per id is a combined aggregate, stored before the join
    back, so a hub with very many links stays spread over tasks.
    Each round is written out, which also keeps plans short.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    signature = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least-links")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.union(least.where("m < u").select("u", "m")).distinct(), "large-links")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least-links")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = stored(small.union(least.select("u", "m")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == signature:
            break
        signature = now
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(edges.select(F.col("v"), F.col("v"))).distinct()
