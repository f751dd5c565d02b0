"""A Count-Min sketch of (word, cell, minute) occurrences, kept as a table.

The sketch is the table ``(d, bucket, n)``: ``n`` is the number of occurrences
whose key row ``d`` of the hash family sends to ``bucket``.  As a table it
merges by summing counters, builds as an ordinary aggregate in batch and in
streaming, and is queried by joining probe keys to it.  Depth, width, seed and
hash are stored as metadata of the ``n`` column, so they travel with the
DataFrame and with every parquet copy of it; sketches that differ are never
merged or probed together.

In batch the distinct keys are hashed (the cube), not every occurrence.  The
sketch itself is depth x width rows, fixed by its parameters and independent of
the data, which is the size bound that lets probes broadcast it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigeo.operators.cube import CUBE_KEY, count_key_col

HASHES = ("md5", "xxhash64")
# Sketches up to this many counters are broadcast to probe joins.
BROADCAST_COUNTERS_LIMIT = 4_000_000
SPEC_KEY = "count_min_sketch"
#: Geohash lengths of the areas that questions are answered from: the whole world, areas within it, and cells.
WORLD, CELL = 0, 12
AREA_LENGTHS = (WORLD, 2, 4, 6, 8, CELL)
#: Counters in each row of a sketch for every key that it holds; a missing key then seldom meets seven others.
COUNTERS_PER_KEY = 4
#: So many parts of an average area are tried one by one before a sketch of areas in between pays.
PARTS_TO_TRY = 1024


@dataclass(frozen=True)
class SketchSpec:
    depth: int
    width: int
    seed: int = 1
    hash: str = "xxhash64"

    def __post_init__(self):
        if self.depth < 1 or self.width < 1:
            raise ValueError("sketch depth and width must be positive")
        if self.hash not in HASHES:
            raise ValueError(f"hash must be one of {HASHES}")

    @classmethod
    def for_error(cls, eps: float = 0.001, confidence: float = 0.99, seed: int = 1, hash: str = "xxhash64",
                  width: int | None = None) -> "SketchSpec":
        """Size a sketch for relative error ``eps`` at ``confidence``.

        Width ceil(2 / eps) and depth ceil(-log2(1 - confidence)): 2,000 x 7 for
        0.001 and 0.99.  A wider sketch may be asked for explicitly.
        """
        if not 0 < eps < 1 or not 0 < confidence < 1:
            raise ValueError("eps and confidence must lie in (0, 1)")
        w = int(math.ceil(2.0 / eps))
        d = int(math.ceil(-math.log(1.0 - confidence) / math.log(2.0)))
        return cls(depth=d, width=max(w, width or 0), seed=seed, hash=hash)

    @classmethod
    def for_keys(cls, keys: int) -> "SketchSpec":
        """A sketch of the usual error, but wide enough to tell so many different keys from missing ones."""
        return cls.for_error(width=COUNTERS_PER_KEY * keys)

    @property
    def large(self) -> bool:
        """Whether its counters are too many to be sent to every task."""
        return self.depth * self.width > BROADCAST_COUNTERS_LIMIT

    def metadata(self) -> dict:
        return {SPEC_KEY: json.dumps(asdict(self), sort_keys=True)}

    @classmethod
    def of(cls, sketch: DataFrame) -> "SketchSpec":
        meta = sketch.schema["n"].metadata
        if SPEC_KEY not in meta:
            raise ValueError("this DataFrame carries no sketch parameters")
        return cls(**json.loads(meta[SPEC_KEY]))


def sketch_bucket(key: Column, d: Column, spec: SketchSpec) -> Column:
    """Bucket of a key string in row d of the hash family.

    ``xxhash64`` (the default) hashes (seed, d, key) natively; ``md5`` takes the
    first 8 hex digits of md5('<seed>:<d>:<key>'), which other engines
    reproduce exactly, at several times the cost.
    """
    if spec.hash == "md5":
        digest = F.md5(F.concat_ws(":", F.lit(str(spec.seed)), d.cast("string"), key))
        h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    else:
        h = F.xxhash64(F.lit(spec.seed), d, key)
    return F.pmod(h, F.lit(spec.width).cast("long")).cast("long")


def _rows(spec: SketchSpec) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(spec.depth - 1))).alias("d")


def with_spec(sketch: DataFrame, spec: SketchSpec) -> DataFrame:
    return sketch.withMetadata("n", spec.metadata())


def sketch_from_keys(keys: DataFrame, spec: SketchSpec, key: str = "count_key", n: str = "n") -> DataFrame:
    """Counters of weighted keys: each key adds its weight to one bucket per row.

    Keys seldom share a counter of a large sketch, so its counters are summed only where they end up.
    """
    hashed = keys.select(F.col(key).alias("__key"), F.col(n).alias("__w"), _rows(spec))
    hashed = hashed.select("d", sketch_bucket(F.col("__key"), F.col("d"), spec).alias("bucket"), "__w")
    if spec.large:
        hashed = hashed.repartition("bucket", "d")
    counters = hashed.groupBy("bucket", "d").agg(F.sum("__w").cast("long").alias("n"))
    return with_spec(counters.select(F.col("d").cast("int"), "bucket", "n"), spec)


def build_sketch(cube: DataFrame, spec: SketchSpec | None = None) -> DataFrame:
    """The sketch of a cube's occurrences (hashing each distinct key once)."""
    spec = spec or SketchSpec.for_error()
    keys = cube.select(count_key_col().alias("count_key"), "n")
    return sketch_from_keys(keys, spec)


def _counters(sketch: DataFrame, spec: SketchSpec) -> DataFrame:
    """Its counters for a join; only those of a large sketch stay in their tasks."""
    side = sketch.select("d", "bucket", F.col("n").alias("__c"))
    return side if spec.large else F.broadcast(side)


def estimate_counts(keys: DataFrame, sketch: DataFrame, spec: SketchSpec | None = None,
                    key_cols=tuple(CUBE_KEY)) -> DataFrame:
    """Point estimate for each (word, cell, minute): the minimum of its counters.

    A missing counter is 0.  The estimate is never below the true count.
    """
    spec = spec or SketchSpec.of(sketch)
    joined = _probes(keys, spec, key_cols).hint("merge").join(_counters(sketch, spec), ["bucket", "d"], "left")
    return joined.groupBy(*key_cols).agg(F.min(F.coalesce(F.col("__c"), F.lit(0))).cast("long").alias("n"))


def _probes(keys: DataFrame, spec: SketchSpec, key_cols: Sequence[str]) -> DataFrame:
    """The counter that each key has in each row of a sketch."""
    k = keys.select(*key_cols, count_key_col().alias("__key"), _rows(spec))
    return k.withColumn("bucket", sketch_bucket(F.col("__key"), F.col("d"), spec)).drop("__key")


def positive_counts(keys: DataFrame, sketch: DataFrame) -> DataFrame:
    """The keys whose estimate is positive, with it: those that find a counter in every row of the sketch.

    Keys without counters need not be kept, so the keys are sent to the counters of a large sketch, which stay
    where they were summed.  Each task holds the keys sent to it and reads its counters once, unsorted.
    """
    spec = SketchSpec.of(sketch)
    joined = _probes(keys, spec, CUBE_KEY).hint("shuffle_hash").join(_counters(sketch, spec), ["bucket", "d"])
    found = joined.groupBy(*CUBE_KEY).agg(
        F.min("__c").cast("long").alias("n"), F.bit_or(F.expr("shiftleft(1L, d)")).alias("__rows"))
    return found.where((F.col("__rows") == 2 ** spec.depth - 1) & (F.col("n") > 0)).drop("__rows")


def lengths_to_search(registry: DataFrame, lengths: Sequence[int] = AREA_LENGTHS) -> list[int]:
    """The fewest lengths of area, ending with whole cells, that leave few parts to try in an average area.

    Each length costs a sketch of all counts, so areas that hardly divide the registry's cells are left out.
    """
    sizes = registry.agg(*[F.approx_count_distinct(F.substring("cell", 1, n)) for n in lengths]).first()
    chosen, areas = [], 1
    for length, size, parts in zip(lengths, sizes, sizes[1:]):
        if parts > PARTS_TO_TRY * areas:
            chosen.append(length)
            areas = size
    return [*chosen, lengths[-1]]


def area_sketches(cube: DataFrame, lengths: Sequence[int] = AREA_LENGTHS) -> dict[int, DataFrame]:
    """A sketch of the cube's counts for each length of area: the cells cut to so many characters.

    Each is as wide as its estimated number of different keys asks for, so that small counts stand out at any
    size of the cube.  With areas, a question about a word and minute need not try every cell.  A sketch that
    answers several questions should be written first.
    """
    part = {n: F.substring("cell", 1, n) for n in lengths}
    sizes = cube.agg(*[F.approx_count_distinct(F.xxhash64("word", c, "minute")) for c in part.values()]).first()
    counts = {n: cube if n == CELL else cube.groupBy("word", c.alias("cell"), "minute").agg(F.sum("n").alias("n"))
              for n, c in part.items()}
    return {n: build_sketch(uses, SketchSpec.for_keys(size)) for (n, uses), size in zip(counts.items(), sizes)}


def cells_in_sketches(asked: DataFrame, sketches: dict[int, DataFrame], registry: DataFrame) -> DataFrame:
    """Registry cells in which the sketches have uses of each asked (word, minute), with the estimates.

    Starts from the largest areas and looks into the parts of an area only where the
    area's own estimate is positive.
    """
    above, found = 0, asked.withColumn("cell", F.lit(""))
    for length, sketch in sorted(sketches.items()):
        parts = registry.select(F.substring("cell", 1, above).alias("area"), F.substring("cell", 1, length).alias("cell")).distinct()
        inside = found.select("word", "minute", F.col("cell").alias("area")).join(parts, "area")
        above, found = length, positive_counts(inside, sketch)
    return found


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Counter-wise sum of sketches of the same depth, width, seed and hash."""
    if not sketches:
        raise ValueError("merge_sketches needs at least one sketch")
    specs = {SketchSpec.of(s) for s in sketches}
    if len(specs) != 1:
        raise ValueError(f"cannot merge sketches with different parameters: {sorted(map(str, specs))}")
    spec = specs.pop()
    union = sketches[0].select("d", "bucket", "n")
    for s in sketches[1:]:
        union = union.unionByName(s.select("d", "bucket", "n"))
    merged = union.groupBy("d", "bucket").agg(F.sum("n").cast("long").alias("n"))
    return with_spec(merged, spec)


def sketch_error_report(cube: DataFrame, estimates: DataFrame) -> DataFrame:
    """How far estimates stray from exact counts: one row of summary figures.

    The total count is a scalar subquery, so the whole report is one plan.
    """
    total = cube.agg(F.sum("n").cast("long")).scalar()
    j = cube.join(estimates.withColumnRenamed("n", "__est"), list(CUBE_KEY), "inner").select(
        (F.col("__est") - F.col("n")).alias("__excess"))
    return j.agg(F.count(F.lit(1)).cast("long").alias("keys"),
                 F.coalesce(total, F.lit(0)).cast("long").alias("total"),
                 F.avg("__excess").cast("double").alias("mean_excess"),
                 F.max("__excess").cast("long").alias("max_excess"),
                 F.avg(F.when(F.col("__excess") <= total * 0.001, 1.0).otherwise(0.0)).alias("within_bound"))
