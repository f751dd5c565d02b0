"""A count store written one committed micro-batch at a time.

Each micro-batch writes its own ``batch_id=N`` folder in every table, in
overwrite mode, and a row in ``commits`` last.  Readers only see batches that
have committed, so a batch that failed half-way is invisible, and a replayed
batch rewrites the same folders: neither loses nor doubles a count.

Tables under the store root:

``cube_deltas``   (word, cell, minute, n) per batch
``quarantine``    (log_partition, log_offset, value, reason) per batch
``cells``         (cell) per batch: the registry, which only grows
``sketch_deltas`` (d, bucket, n) per batch, when a sketch is kept
``sketch_spec``   (depth, width, seed, hash) of each batch's sketch
``positions``     (log_partition, first_offset, last_offset) of all positions counted up to and including a batch
``commits``       (batch_id, committed_at)
``withdrawn``     (author, last_batch) per withdrawal, whose batch has a negative number and takes their words off
``cube``          consolidated cube, one folder ``day=D/version=V/part=P`` per day, compaction and hash of the word
``cube_days``     (day, day_version) per committed version: the folder holding each day
``cube_commits``  (version, merged batch_id) for every committed version

Compaction merges committed deltas into a new consolidated version, rewriting
only the days the deltas touch, then commits the version's day list and the
list of batches it holds; merging again finds nothing new, and a merge
interrupted before its commit is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexigeo.functions.timefmt import minute_floor, ts_literal
from lexigeo.operators.cube import CUBE_KEY
from lexigeo.operators.sketch import SketchSpec, with_spec

#: Parts, each a folder, that a compaction splits each day into, by word.
PARTS_PER_DAY = 16

CUBE_DELTA_SCHEMA = "word STRING, cell STRING, minute TIMESTAMP, n BIGINT, batch_id BIGINT"
QUARANTINE_SCHEMA = "log_partition INT, log_offset BIGINT, value STRING, reason STRING, batch_id BIGINT"
CELLS_SCHEMA = "cell STRING, batch_id BIGINT"
SKETCH_SCHEMA = "d INT, bucket BIGINT, n BIGINT, batch_id BIGINT"
POSITIONS_SCHEMA = "log_partition INT, first_offset BIGINT, last_offset BIGINT"
COMMITS_SCHEMA = "committed_at TIMESTAMP, batch_id BIGINT"
SPEC_SCHEMA = "depth INT, width INT, seed BIGINT, hash STRING, batch_id BIGINT"
WITHDRAWN_SCHEMA = "author STRING, last_batch BIGINT, batch_id BIGINT"
CUBE_SCHEMA = "word STRING, cell STRING, minute TIMESTAMP, n BIGINT, day DATE, version BIGINT, part INT"
CUBE_COMMITS_SCHEMA = "merged_batch BIGINT, version BIGINT"
CUBE_DAYS_SCHEMA = "day DATE, day_version BIGINT, version BIGINT"


def word_part(word: str = "word") -> Column:
    """The part of a day's folder that holds a word."""
    return F.pmod(F.xxhash64(word), F.lit(PARTS_PER_DAY)).cast("int")


class CountStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def write_part(self, df: DataFrame, table: str, key: str, value: int, sort=None) -> None:
        """Overwrite one ``key=value`` folder of a table."""
        if sort:
            df = df.sortWithinPartitions(*sort)
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{key}={value}")

    # committed micro-batches
    def commits(self) -> DataFrame:
        return self._read("commits", COMMITS_SCHEMA).select("batch_id").distinct()

    def committed(self, table: str, schema: str) -> DataFrame:
        """A table's rows of committed batches.

        The commits are listed before the table's files: a batch that commits in between is left out whole.
        """
        commits = self.commits()
        return self._read(table, schema).join(commits, "batch_id", "left_semi")

    def commit_batch(self, batch_id: int) -> None:
        row = self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
        self.write_part(row, "commits", "batch_id", batch_id)

    def cube_deltas(self) -> DataFrame:
        return self.committed("cube_deltas", CUBE_DELTA_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.committed("quarantine", QUARANTINE_SCHEMA).drop("batch_id")

    def registry(self) -> DataFrame:
        """Every cell seen in committed batches."""
        return self.committed("cells", CELLS_SCHEMA).select("cell").distinct()

    def counted_ranges(self, before: int | None = None) -> DataFrame:
        """Ranges of all log positions counted so far, or before a batch; the last commit's folder holds them all."""
        commits = self.commits()
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        last = commits.agg(F.max("batch_id").alias("last")).first()["last"]
        return self._read(f"positions/batch_id={last}", POSITIONS_SCHEMA)

    def withdrawn(self) -> DataFrame:
        """Authors whose messages are not counted any more."""
        return self._read("withdrawn", WITHDRAWN_SCHEMA)

    def enter_withdrawal(self, author: str) -> tuple[int, int]:
        """The number of an author's withdrawal and the last batch it applies to, entered at the first call."""
        entered = self.withdrawn().where(F.col("author") == author).first()
        if entered is None:
            number = min(self.withdrawn().agg(F.min("batch_id")).first()[0] or 0, 0) - 1
            last = self.commits().agg(F.max("batch_id")).first()[0]
            row = self.spark.createDataFrame([(author, -1 if last is None else last)], "author STRING, last_batch BIGINT")
            self.write_part(row, "withdrawn", "batch_id", number)
            return self.enter_withdrawal(author)
        return entered["batch_id"], entered["last_batch"]

    def write_spec(self, spec: SketchSpec, batch_id: int) -> None:
        row = self.spark.createDataFrame([(spec.depth, spec.width, spec.seed, spec.hash)],
                                         "depth INT, width INT, seed BIGINT, hash STRING")
        self.write_part(row, "sketch_spec", "batch_id", batch_id)

    def sketch_spec(self) -> SketchSpec:
        """The parameters every committed sketch batch was built with; unlike batches are refused."""
        specs = self.committed("sketch_spec", SPEC_SCHEMA).select("depth", "width", "seed", "hash").distinct().collect()
        if len(specs) != 1:
            raise ValueError(f"the store holds {len(specs)} different sketch parameter sets")
        r = specs[0]
        return SketchSpec(depth=r["depth"], width=r["width"], seed=r["seed"], hash=r["hash"])

    def sketch(self, spec: SketchSpec | None = None) -> DataFrame:
        """The sketch of everything committed: counters summed over batches, with its parameters."""
        stored = self.sketch_spec()
        if spec is not None and spec != stored:
            raise ValueError(f"the stored sketch has parameters {stored}, not {spec}")
        deltas = self.committed("sketch_deltas", SKETCH_SCHEMA)
        merged = deltas.groupBy("d", "bucket").agg(F.sum("n").cast("long").alias("n")).where("n <> 0")
        return with_spec(merged, stored)

    # consolidated cube
    def cube_versions(self) -> DataFrame:
        return self._read("cube_commits", CUBE_COMMITS_SCHEMA)

    def latest_version(self) -> int | None:
        row = self.cube_versions().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def cube_days(self, version: int | None) -> DataFrame:
        """(day, day_version): which file version holds each day in a committed cube version."""
        days = self._read("cube_days", CUBE_DAYS_SCHEMA)
        if version is None:
            return days.filter(F.lit(False)).select("day", "day_version")
        return days.filter(F.col("version") == version).select("day", "day_version")

    def _window(self, df: DataFrame, start, end) -> DataFrame:
        if start is None or end is None:
            return df
        s, e = minute_floor(start), minute_floor(end)
        return df.filter(F.col("day").between(F.lit(s.date()), F.lit(e.date()))
                         & F.col("minute").between(ts_literal(s), ts_literal(e)))

    def consolidated(self, version: int | None = None, start=None, end=None) -> DataFrame:
        """A committed version of the consolidated cube (the latest by default).

        Each day lives in the folder ``day=D/version=V`` of the compaction that
        last touched it; the version's day list picks those folders (day and
        version are partition columns, so the semi-join prunes whole folders).
        With ``start`` and ``end`` only the days they span are read.
        """
        if version is None:
            version = self.latest_version()
        days = self.cube_days(version).select("day", F.col("day_version").alias("version"))
        if start is not None and end is not None:
            s, e = minute_floor(start), minute_floor(end)
            days = days.filter(F.col("day").between(F.lit(s.date()), F.lit(e.date())))
        cube = self._window(self._read("cube", CUBE_SCHEMA), start, end)
        return cube.join(days, ["day", "version"], "left_semi").select(*CUBE_KEY, "n")

    def unmerged_deltas(self, version: int | None) -> DataFrame:
        deltas = self.cube_deltas()
        if version is None:
            return deltas
        merged = self.cube_versions().filter(F.col("version") == version).select(
            F.col("merged_batch").alias("batch_id"))
        return deltas.join(merged, "batch_id", "left_anti")

    def read_cube(self, start=None, end=None) -> DataFrame:
        """Everything ingested so far: the consolidated cube plus committed, unmerged deltas.

        ``start`` and ``end`` (both included) narrow the read to a time window,
        pruning day partitions of the consolidated cube.
        """
        version = self.latest_version()
        deltas = self.unmerged_deltas(version)
        if start is not None and end is not None:
            deltas = deltas.filter(F.col("minute").between(ts_literal(minute_floor(start)), ts_literal(minute_floor(end))))
        both = self.consolidated(version, start, end).unionByName(deltas.select(*CUBE_KEY, "n"))
        return both.groupBy(*CUBE_KEY).agg(F.sum("n").cast("long").alias("n")).where("n <> 0")

    def read_asked(self, asked: DataFrame) -> DataFrame:
        """The counts of the words and days in ``asked`` ``(word, day)``.

        Which folders those are is found while the query runs: of the consolidated cube, only the days and word parts
        asked for are opened.  Their list has at most one row per day and part, so it is broadcast.
        """
        version = self.latest_version()
        places = asked.select("day", word_part().alias("part")).distinct()
        days = self.cube_days(version).select("day", F.col("day_version").alias("version"))
        cube = self._read("cube", CUBE_SCHEMA).join(F.broadcast(places), ["day", "part"], "left_semi")
        kept = cube.join(days, ["day", "version"], "left_semi").select(*CUBE_KEY, "n")
        both = kept.unionByName(self.unmerged_deltas(version).select(*CUBE_KEY, "n"))
        both = both.join(asked.select("word").distinct(), "word", "left_semi")
        return both.groupBy(*CUBE_KEY).agg(F.sum("n").cast("long").alias("n")).where("n <> 0")

    def compact(self) -> int | None:
        """Merge committed deltas into a new consolidated version; returns the current version.

        Only days that have unmerged deltas are rewritten (late messages touch
        their own old day): each becomes folder ``day=D/version=new``, sorted by
        word so word predicates skip row groups; untouched days keep their
        folders.  The new day list and then the list of merged batches are
        written last; a merge interrupted before them is invisible and redone,
        and merging again with nothing new changes nothing.
        """
        version = self.latest_version()
        fresh = self.unmerged_deltas(version)
        new_batches = fresh.select("batch_id").distinct()
        if new_batches.isEmpty():
            return version
        target = 0 if version is None else version + 1
        touched = fresh.select(F.to_date("minute").alias("day")).distinct()
        old = self.consolidated(version).withColumn("day", F.to_date("minute")).join(touched, "day", "left_semi")
        merged = (old.select(*CUBE_KEY, "n").unionByName(fresh.select(*CUBE_KEY, "n"))
                  .groupBy(*CUBE_KEY).agg(F.sum("n").cast("long").alias("n")).where("n <> 0"))
        out = (merged.withColumn("day", F.to_date("minute")).withColumn("version", F.lit(target).cast("long"))
               .withColumn("part", word_part()).repartition("day", "part").sortWithinPartitions("day", "part", "word", "minute"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "version", "part").parquet(self.path("cube")))
        kept = self.cube_days(version).join(touched, "day", "left_anti")
        days = kept.unionByName(touched.select("day", F.lit(target).cast("long").alias("day_version")))
        self.write_part(days, "cube_days", "version", target)
        previous = (self.spark.createDataFrame([], "merged_batch BIGINT") if version is None else
                    self.cube_versions().filter(F.col("version") == version).select("merged_batch"))
        listed = previous.unionByName(new_batches.select(F.col("batch_id").alias("merged_batch"))).distinct()
        self.write_part(listed, "cube_commits", "version", target)
        return target
