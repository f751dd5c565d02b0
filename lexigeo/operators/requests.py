"""Raw request paths of the two query endpoints, parsed and answered in bulk.

``/search/<start>/<end>/<word>`` asks for a word's per-minute timeline between
two minutes, both included; ``/search1/<minute>/<word>`` asks where a word was
used in one minute.  Minutes are ``year-month-day-hour-minute`` with each part
padded or not; words are percent-decoded and normalised like post text.  A
request log is answered as one job: every valid request is expanded into the
(word, minute) pairs it needs and joined to the store once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigeo.functions.text import normalise_word
from lexigeo.functions.timefmt import minute_label, parse_request_minute
from lexigeo.operators.geo import cell_centres
from lexigeo.operators.heat import heat_grid, heat_intensity, project_points
from lexigeo.operators.ordering import accumulate
from lexigeo.operators.sketch import cells_in_sketches, estimate_counts

TIMELINE_PATH = r"^/search/([^/]*)/([^/]*)/([^/]*)\z"
MAP_PATH = r"^/search1/([^/]*)/([^/]*)\z"

# Timeline request ranges are expanded one day of minutes at a time.
RANGE_CHUNK_MINUTES = 1440


def parse_request_paths(requests: DataFrame, keep=()) -> DataFrame:
    """Typed requests: kind, normalised word, start and end minute, and validity."""
    p = F.col("path")
    is_tl, is_map = p.rlike(TIMELINE_PATH), p.rlike(MAP_PATH)
    kind = F.when(is_tl, F.lit("timeline")).when(is_map, F.lit("map"))
    raw_word = F.when(is_tl, F.regexp_extract(p, TIMELINE_PATH, 3)).when(is_map, F.regexp_extract(p, MAP_PATH, 2))
    raw_start = F.when(is_tl, F.regexp_extract(p, TIMELINE_PATH, 1)).when(is_map, F.regexp_extract(p, MAP_PATH, 1))
    raw_end = F.when(is_tl, F.regexp_extract(p, TIMELINE_PATH, 2)).when(is_map, F.regexp_extract(p, MAP_PATH, 1))
    parsed = requests.select(
        *keep, "req_id", kind.alias("kind"),
        normalise_word(F.try_url_decode(raw_word)).alias("word"),
        parse_request_minute(raw_start).alias("start"),
        parse_request_minute(raw_end).alias("end"))
    valid = (F.col("kind").isNotNull() & F.col("word").isNotNull() & F.col("start").isNotNull()
             & F.col("end").isNotNull())
    return parsed.withColumn("valid", valid)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be answered, with their id and raw path."""
    return parse_request_paths(requests, keep=("path",)).filter(~F.col("valid")).select("req_id", "path")


def valid_requests(parsed: DataFrame, kind: str) -> DataFrame:
    """Parsed requests of one kind that can be answered."""
    return parsed.filter(F.col("valid") & (F.col("kind") == F.lit(kind)))


def request_minutes(parsed: DataFrame) -> DataFrame:
    """(req_id, word, minute) for every minute of every valid timeline request.

    A range is first cut into day-long chunks, which are spread over tasks and
    only then expanded minute by minute, so a request spanning years never
    becomes one huge array inside a single task.
    """
    req = valid_requests(parsed, "timeline").filter(F.col("start") <= F.col("end"))
    span = F.floor((F.unix_seconds("end") - F.unix_seconds("start")) / 60)
    chunks = req.select("req_id", "word", "start", "end", F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor(span / RANGE_CHUNK_MINUTES).cast("long"))).alias("__chunk"))
    width = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(width, "req_id", "__chunk")
    first = F.timestamp_seconds(F.unix_seconds("start") + F.col("__chunk") * (RANGE_CHUNK_MINUTES * 60))
    last = F.least(F.col("end"), first + F.expr(f"INTERVAL {RANGE_CHUNK_MINUTES - 1} MINUTES"))
    return chunks.select("req_id", "word", F.explode(
        F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))


def answer_timeline_requests(parsed: DataFrame, cube: DataFrame) -> DataFrame:
    """One row per valid timeline request and minute of its range, zeros included."""
    minutes = request_minutes(parsed)
    counts = cube.groupBy("word", "minute").agg(F.sum("n").alias("__n"))
    return minutes.join(counts, ["word", "minute"], "left").select(
        "req_id", "word", "minute", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n"))


def answer_total_requests(parsed: DataFrame, cube: DataFrame) -> DataFrame:
    """The total of every valid timeline request, without a row for each minute of its range.

    Uses of a word are added up in order of time; a range's total is the difference of two points of that sum.  A
    reversed range has total 0.
    """
    requests = valid_requests(parsed, "timeline")
    bounds = F.array(F.struct(F.col("end").alias("minute"), F.lit(1).alias("sign")),
                     F.struct((F.col("start") - F.expr("INTERVAL 1 MINUTE")).alias("minute"), F.lit(-1).alias("sign")))
    asked = requests.where("start <= end").select("req_id", "word", F.inline(bounds))
    counts = cube.groupBy("word", "minute").agg(F.sum("n").alias("n"))
    running = accumulate(counts.unionByName(asked, allowMissingColumns=True), ["word"], "minute", "n", "total")
    totals = running.where("req_id IS NOT NULL").groupBy("req_id").agg(F.sum(F.col("sign") * F.col("total")).alias("total"))
    return requests.join(totals, "req_id", "left").select(
        "req_id", "word", "start", "end", F.coalesce("total", F.lit(0)).cast("long").alias("n"))


def asked_days(parsed: DataFrame, kind: str) -> DataFrame:
    """(word, day) for every day that valid requests of a kind ask about."""
    requests = valid_requests(parsed, kind).where("start <= end")
    return requests.select("word", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day")).distinct()


def map_requests(parsed: DataFrame) -> DataFrame:
    return valid_requests(parsed, "map").select("req_id", "word", F.col("start").alias("minute"))


def answer_map_requests(parsed: DataFrame, cube: DataFrame) -> DataFrame:
    """One row per valid map request and cell with a positive count, with the cell centre."""
    req = map_requests(parsed)
    hits = req.join(cube.select("word", "cell", "minute", "n"), ["word", "minute"], "inner")
    counts = hits.groupBy("req_id", "word", "cell").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") > 0)
    return cell_centres(counts).select("req_id", "word", "cell", "lat", "lon", "n")


def timeline_replies(parsed: DataFrame, answers: DataFrame) -> DataFrame:
    """The chart reply of every valid timeline request, built from its answered minutes.

    A reversed range gives a reply with total 0 and empty lists.  Each reply
    collects one element per minute of its own range.
    """
    req = valid_requests(parsed, "timeline").select("req_id", "word", "start", "end")
    agg = answers.groupBy("req_id").agg(F.sort_array(F.collect_list(F.struct("minute", "n"))).alias("__pts"))
    pts = F.coalesce(F.col("__pts"), F.array().cast("array<struct<minute:timestamp,n:bigint>>"))
    return req.join(agg, "req_id", "left").select(
        "req_id",
        minute_label(F.col("start")).alias("start_label"),
        minute_label(F.col("end")).alias("end_label"),
        "word",
        F.aggregate(pts, F.lit(0).cast("long"), lambda acc, p: acc + p["n"]).alias("total"),
        F.transform(pts, lambda p: minute_label(p["minute"])).alias("labels"),
        F.transform(pts, lambda p: p["n"].cast("long")).alias("counts"))


def heat_map_requests(parsed: DataFrame, cube: DataFrame, zoom: int = 10, radius: int = 100, blur: int = 15,
                      max_zoom: int = 19, cap: float = 1.0, min_opacity: float = 0.05) -> DataFrame:
    """Heat-map bins of every valid map request, weighting each cell centre by its count."""
    return heat_maps(answer_map_requests(parsed, cube), zoom, radius, blur, max_zoom, cap, min_opacity)


def heat_maps(answers: DataFrame, zoom: int = 10, radius: int = 100, blur: int = 15, max_zoom: int = 19,
              cap: float = 1.0, min_opacity: float = 0.05) -> DataFrame:
    """Heat-map bins of answered map requests."""
    points = project_points(answers, zoom=zoom, keep=("req_id", "n"))
    grid = heat_grid(points, radius=radius, blur=blur, weight="n", keys=("req_id",))
    return heat_intensity(grid, zoom=zoom, max_zoom=max_zoom, cap=cap, min_opacity=min_opacity, keys=("req_id",))


def answer_timeline_requests_sketch(parsed: DataFrame, sketch: DataFrame) -> DataFrame:
    """Timeline answers from a sketch of the whole world's counts (see :func:`lexigeo.operators.sketch.area_sketches`).

    Every distinct (word, minute) is looked up once, for the whole world, however many
    requests share it and however many cells there are.
    """
    minutes = request_minutes(parsed)
    asked = minutes.select("word", F.lit("").alias("cell"), "minute").distinct()
    found = estimate_counts(asked, sketch).select("word", "minute", F.col("n").alias("__n"))
    return minutes.join(found, ["word", "minute"], "left").select(
        "req_id", "word", "minute", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n"))


def answer_map_requests_sketch(parsed: DataFrame, sketches: dict[int, DataFrame], registry: DataFrame) -> DataFrame:
    """Map answers from sketches of areas: registry cells with a positive estimate, found area by area."""
    req = map_requests(parsed)
    found = cells_in_sketches(req.select("word", "minute").distinct(), sketches, registry)
    return cell_centres(req.join(found, ["word", "minute"])).select("req_id", "word", "cell", "lat", "lon", "n")
