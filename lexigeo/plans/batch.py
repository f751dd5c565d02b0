"""Batch jobs over a data folder.

The exact cube of the message log is the batch result of the streaming ingest:
the same replay removal, validation, geotagging and word rules, computed in one
plan (parse and geotag per message, explode words, one aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigeo.plans import params as P
from lexigeo.operators import cube as C
from lexigeo.operators import heat as H
from lexigeo.operators import insights as I
from lexigeo.operators import messages as M
from lexigeo.operators import places as PL
from lexigeo.operators import posts as PO
from lexigeo.operators import privacy
from lexigeo.operators import queries as Q
from lexigeo.operators import requests as R
from lexigeo.operators import sketch as S
from lexigeo.operators import spelling, surges
from lexigeo.operators import words as W
from lexigeo.operators.geo import cell_centres, check_cells, check_coordinates, geotag, validate_cell_strings
from lexigeo.session import new_work_dir, use_utc
from lexigeo.sources.points_csv import write_points
from lexigeo.sources.message_log import write_messages
from lexigeo.sources.tables import read_table, written


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _distinct_posts(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir, "posts").dropDuplicates(["post_id"])


def _located_posts(spark, data_dir) -> DataFrame:
    """Id and coordinates of posts that have them, each post once."""
    posts = _t(spark, data_dir, "posts").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return posts.select("post_id", "lat", "lon").dropDuplicates(["post_id"])


def message_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.message_word_cube(_t(spark, data_dir, "messages"))


def word_uses(spark: SparkSession, data_dir: str, asked: DataFrame | None = None) -> DataFrame:
    """The same cube, planned for questions about few words."""
    return C.message_word_uses(_t(spark, data_dir, "messages"), asked)


def _asked_uses(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The counts that valid requests of a kind ask for: of their words, and in the one minute of a map."""
    parsed = _parsed_requests(spark, data_dir)
    asked = R.map_requests(parsed).drop("req_id") if kind == "map" else R.valid_requests(parsed, kind).select("word")
    return word_uses(spark, data_dir, asked)


def message_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.message_cells(_t(spark, data_dir, "messages"))


def message_sketch(spark: SparkSession, data_dir: str, spec: S.SketchSpec | None = None) -> DataFrame:
    return S.build_sketch(message_cube(spark, data_dir), spec or S.SketchSpec.for_error())


def _parsed_requests(spark, data_dir) -> DataFrame:
    return R.parse_request_paths(_t(spark, data_dir, "request_log"))


# messages -----------------------------------------------------------------

def dedupe_replayed_messages(spark, data_dir):
    return M.dedupe_replayed_messages(_t(spark, data_dir, "messages")).select(
        "log_partition", "log_offset", "arrived", "value")


def parse_messages(spark, data_dir):
    return M.parse_messages(M.dedupe_replayed_messages(_t(spark, data_dir, "messages")))


def quarantine_messages(spark, data_dir):
    """Messages that cannot be counted, written to a table of their own."""
    return written(M.quarantine_messages(_t(spark, data_dir, "messages")).distinct(), "quarantined-messages")


def quarantine_summary(spark, data_dir):
    invalid = M.classify_messages(_t(spark, data_dir, "messages")).filter(F.col("reason").isNotNull())
    return M.quarantine_summary(invalid.select(*M.POSITION, "reason").distinct())


def parse_event_times(spark, data_dir):
    return M.parse_event_times(M.dedupe_replayed_messages(_t(spark, data_dir, "messages")))


def parse_point_coordinates(spark, data_dir):
    return M.parse_point_coordinates(M.dedupe_replayed_messages(_t(spark, data_dir, "messages")))


def minute_buckets(spark, data_dir):
    return M.minute_buckets(parse_messages(spark, data_dir))


def compat_message_words(spark, data_dir):
    return W.compat_message_words(M.dedupe_replayed_messages(_t(spark, data_dir, "messages")))


def compat_word_cube(spark, data_dir):
    return C.compat_word_cube(_t(spark, data_dir, "messages"))


def count_keys(spark, data_dir):
    return C.count_keys(message_cube(spark, data_dir))


def coarse_cell_word_counts(spark, data_dir):
    return C.coarse_cell_counts(message_cube(spark, data_dir), P.COARSE_PRECISION)


# posts --------------------------------------------------------------------

def search_posts(spark, data_dir):
    return PO.search_posts(_t(spark, data_dir, "posts"), P.SEARCH_TERM, P.SEARCH_LANG, P.SEARCH_SINCE)


def posts_missing_location(spark, data_dir):
    return PO.missing_location(_t(spark, data_dir, "posts"))


def fill_missing_locations(spark, data_dir):
    filled = PO.fill_missing_locations(_t(spark, data_dir, "posts"), _t(spark, data_dir, "places"))
    return filled.select("post_id", "lat", "lon", "slot", "imputed")


def encode_posts(spark, data_dir):
    return PO.encode_posts(_t(spark, data_dir, "posts"))


def produce_messages(spark, data_dir):
    """Messages for posts without coordinates, published as lines to a new folder."""
    messages = PO.produce_messages(_t(spark, data_dir, "posts"), _t(spark, data_dir, "places"))
    messages = written(messages, "assigned-messages")
    write_messages(messages, new_work_dir(spark, "produced-messages"), format="text")
    return messages


def check_coordinates_job(spark, data_dir):
    return check_coordinates(_located_posts(spark, data_dir), on_invalid="flag")


def geotag_posts(spark, data_dir):
    ok = check_coordinates(_located_posts(spark, data_dir), on_invalid="drop")
    return geotag(ok).select("post_id", "cell")


def geotag_posts_fine(spark, data_dir):
    """Each located post's cell at a precision beyond the usual 12 characters."""
    ok = check_coordinates(_located_posts(spark, data_dir), on_invalid="drop")
    return geotag(ok, precision=P.FINE_PRECISION).select("post_id", "cell")


def cell_centres_job(spark, data_dir):
    return cell_centres(geotag_posts(spark, data_dir).select("cell").distinct()).select("cell", "lat", "lon")


def validate_cell_strings_job(spark, data_dir):
    posts = _t(spark, data_dir, "posts")
    pieces = posts.select(F.explode(F.split(F.col("text"), r"[ \t\n]+")).alias("candidate"))
    candidates = pieces.filter(F.length("candidate") > 0).distinct()
    return validate_cell_strings(candidates)


def clean_post_text(spark, data_dir):
    return W.clean_post_text(_distinct_posts(spark, data_dir))


def strip_word_affixes(spark, data_dir):
    return W.strip_word_affixes(W.clean_post_text(_distinct_posts(spark, data_dir)))


def post_words(spark, data_dir):
    return W.post_words(_distinct_posts(spark, data_dir))


def distinct_post_cells(spark, data_dir):
    posts = _t(spark, data_dir, "posts").select("post_id", "lat", "lon")
    return C.distinct_cells(C.located_posts(posts, _t(spark, data_dir, "places")))


def post_word_cube(spark, data_dir):
    return C.post_word_cube(_t(spark, data_dir, "posts"), _t(spark, data_dir, "places"))


def build_sketch(spark, data_dir):
    return S.build_sketch(post_word_cube(spark, data_dir), S.SketchSpec.for_error())


def project_points_job(spark, data_dir):
    ok = check_coordinates(_located_posts(spark, data_dir), on_invalid="drop")
    return H.project_points(ok, zoom=P.ZOOM, keep=("post_id",)).select(
        "post_id", F.col("px").cast("long").alias("px"), F.col("py").cast("long").alias("py"))


def heat_grid_job(spark, data_dir):
    return H.heat_grid(project_points_job(spark, data_dir))


def heat_intensity_job(spark, data_dir):
    return H.heat_intensity(heat_grid_job(spark, data_dir), zoom=P.ZOOM, keep_weight=False)


def heat_layers(spark, data_dir):
    """The heat map of all located posts at every zoom level, ready for the map page to load."""
    return H.heat_layers(check_coordinates(_located_posts(spark, data_dir), on_invalid="drop"))


def heat_map_in_view(spark, data_dir):
    """Heat map of a word's uses in the map section around one place, after zooming in."""
    places = _t(spark, data_dir, "places")
    centre = places.where(F.col("slot") == P.VIEW_SLOT).first()
    if centre is None:
        raise ValueError(f"no place has slot {P.VIEW_SLOT}")
    view = H.View.around(centre["lat"], centre["lon"], P.VIEW_ZOOM)
    uses = C.post_word_cube(_t(spark, data_dir, "posts"), places).where(F.col("word") == Q.query_word(P.WORD))
    cells = H.within_cells(uses, view.cells()).groupBy("cell").agg(F.sum("n").cast("long").alias("n"))
    return H.heat_map(cell_centres(cells), view=view)


def fine_cell_centres(spark, data_dir):
    """The centre of every cell that posts have at a precision beyond the usual 12 characters."""
    cells = check_cells(geotag_posts_fine(spark, data_dir).select("cell").distinct(), on_invalid="raise")
    return cell_centres(cells).select("cell", "lat", "lon")


def word_cell_minute_top_cells(spark, data_dir):
    """Every cell that used the word in the range, numbered from the largest count: the legend of its map."""
    return Q.top_cells(word_uses(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END)


# queries over the exact cube ----------------------------------------------

def word_timeline(spark, data_dir):
    return Q.word_timeline(word_uses(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END)


def word_total(spark, data_dir):
    return Q.word_total(word_uses(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END)


def word_timeline_in_cells(spark, data_dir):
    places = _t(spark, data_dir, "places").filter(F.col("slot").isin(list(P.VENUE_SLOTS)))
    cells = geotag(places.select("lat", "lon")).select("cell")
    return Q.word_timeline(word_uses(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END, cells=cells)


def word_cell_counts(spark, data_dir):
    return Q.word_cell_counts(word_uses(spark, data_dir), message_registry(spark, data_dir), P.WORD,
                              P.RANGE_START, P.RANGE_END)


def word_map(spark, data_dir):
    return Q.word_map(word_uses(spark, data_dir), P.WORD, P.MAP_MINUTE)


def expand_points(spark, data_dir):
    return Q.expand_points(word_map(spark, data_dir))


def export_map_points(spark, data_dir):
    """The word map's points, written as a headerless lat,lon CSV folder and read back."""
    out = new_work_dir(spark, "map-points")
    write_points(expand_points(spark, data_dir), out)
    return spark.read.schema("lat DOUBLE, lon DOUBLE").csv(out)


def timeline_summary(spark, data_dir):
    return Q.timeline_summary(word_timeline(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END)


def probe_grid(spark, data_dir):
    return Q.probe_grid(message_registry(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END)


def merge_results(spark, data_dir):
    cube = word_uses(spark, data_dir)
    first = Q.word_timeline(cube, P.WORD, P.RANGE_START, P.RANGE_END)
    second = Q.word_timeline(cube, P.SECOND_WORD, P.SECOND_START, P.SECOND_END)
    return Q.merge_results(first, second)


def heat_map_for_word_minute(spark, data_dir):
    return H.heat_map(word_map(spark, data_dir), zoom=P.ZOOM)


# request log ---------------------------------------------------------------

def parse_request_paths(spark, data_dir):
    return _parsed_requests(spark, data_dir)


def rejected_requests(spark, data_dir):
    return R.rejected_requests(_t(spark, data_dir, "request_log"))


def _report_rejects(spark, data_dir) -> None:
    """Write the requests that cannot be answered beside the answers."""
    written(rejected_requests(spark, data_dir), "rejected-requests")


def answer_timeline_requests(spark, data_dir):
    _report_rejects(spark, data_dir)
    return R.answer_timeline_requests(_parsed_requests(spark, data_dir), _asked_uses(spark, data_dir, "timeline"))


def answer_total_requests(spark, data_dir):
    """How often each timeline request's word was used in its whole range."""
    return R.answer_total_requests(_parsed_requests(spark, data_dir), _asked_uses(spark, data_dir, "timeline"))


def answer_map_requests(spark, data_dir):
    _report_rejects(spark, data_dir)
    return R.answer_map_requests(_parsed_requests(spark, data_dir), _asked_uses(spark, data_dir, "map"))


def timeline_request_replies(spark, data_dir):
    parsed = _parsed_requests(spark, data_dir)
    answers = R.answer_timeline_requests(parsed, _asked_uses(spark, data_dir, "timeline"))
    return R.timeline_replies(parsed, answers)


def heat_map_requests(spark, data_dir):
    return R.heat_map_requests(_parsed_requests(spark, data_dir), _asked_uses(spark, data_dir, "map"), zoom=P.ZOOM)


# sketch-backed -------------------------------------------------------------

def estimate_counts(spark, data_dir):
    cube = message_cube(spark, data_dir)
    return S.estimate_counts(cube.select(*C.CUBE_KEY), S.build_sketch(cube))


def sketch_error_report(spark, data_dir):
    cube = message_cube(spark, data_dir)
    return S.sketch_error_report(cube, S.estimate_counts(cube.select(*C.CUBE_KEY), S.build_sketch(cube)))


def _area_sketches(spark, data_dir, *lengths) -> dict[int, DataFrame]:
    """The sketches that questions are answered from, one for each length of area."""
    return S.area_sketches(written(message_cube(spark, data_dir), "counts-to-sketch"), lengths)


def _searched_sketches(spark, data_dir) -> tuple[dict[int, DataFrame], DataFrame]:
    """The sketches in which cells are searched, and the registry of all cells."""
    registry = written(message_registry(spark, data_dir), "cells")
    return _area_sketches(spark, data_dir, *S.lengths_to_search(registry)), registry


def _world_sketch(spark, data_dir) -> DataFrame:
    return _area_sketches(spark, data_dir, S.WORLD)[S.WORLD]


def word_timeline_sketch(spark, data_dir):
    minutes = Q.minute_spine(spark, P.RANGE_START, P.RANGE_END)
    asked = minutes.select(Q.query_word(P.WORD).alias("word"), F.lit("").alias("cell"), "minute")
    return S.estimate_counts(asked, _world_sketch(spark, data_dir)).select("minute", "n").orderBy("minute")


def word_total_sketch(spark, data_dir):
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")
    return word_timeline_sketch(spark, data_dir).agg(total).select(Q.query_word(P.WORD).alias("word"), "n")


def word_cell_counts_sketch(spark, data_dir):
    grid = Q.probe_grid(message_registry(spark, data_dir), P.WORD, P.RANGE_START, P.RANGE_END)
    est = S.estimate_counts(grid.select(*C.CUBE_KEY), _area_sketches(spark, data_dir, S.CELL)[S.CELL])
    return cell_centres(est).select("cell", "lat", "lon", "minute", "n")


def word_map_sketch(spark, data_dir):
    minute = Q.minute_spine(spark, P.MAP_MINUTE, P.MAP_MINUTE)
    asked = minute.select(Q.query_word(P.WORD).alias("word"), "minute")
    found = S.cells_in_sketches(asked, *_searched_sketches(spark, data_dir))
    return cell_centres(found).select("cell", "lat", "lon", "n")


def answer_timeline_requests_sketch(spark, data_dir):
    return R.answer_timeline_requests_sketch(_parsed_requests(spark, data_dir), _world_sketch(spark, data_dir))


def answer_map_requests_sketch(spark, data_dir):
    return R.answer_map_requests_sketch(_parsed_requests(spark, data_dir), *_searched_sketches(spark, data_dir))


def timeline_request_replies_sketch(spark, data_dir):
    """Chart replies for every timeline request, with counts from the sketch."""
    return R.timeline_replies(_parsed_requests(spark, data_dir), answer_timeline_requests_sketch(spark, data_dir))


def heat_map_requests_sketch(spark, data_dir):
    """Heat-map bins for every map request, weighted by the sketch's estimates."""
    return R.heat_maps(answer_map_requests_sketch(spark, data_dir), zoom=P.ZOOM)


def merge_sketches(spark, data_dir):
    spec = S.SketchSpec.for_error()
    return S.merge_sketches(build_sketch(spark, data_dir), message_sketch(spark, data_dir, spec))


# reports on word use --------------------------------------------------------

def local_words(spark, data_dir):
    """The words most typical of each part of the city, from posts whose place is real."""
    counts = written(I.area_word_counts(_t(spark, data_dir, "posts")), "area-words")
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return I.most_typical(counts, everywhere, "area", "word", "word_no")


def related_words(spark, data_dir):
    """For every word asked for, the words found with it most often: suggestions for further searches."""
    sets = written(I.post_word_sets(_t(spark, data_dir, "posts")), "post-words")
    asked = written(_parsed_requests(spark, data_dir).where("valid").select("word").distinct(), "asked-words")
    together = written(I.companion_counts(sets, asked), "companion-words")
    alone = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return I.most_typical(together.withColumnRenamed("other", "related"), alone, "word", "related", "related_no")


def trending_words(spark, data_dir):
    """The words that rose most each hour, by how many different people use them."""
    return I.trending_words(written(I.hourly_word_users(_t(spark, data_dir, "posts")), "hourly-words"))


def late_message_report(spark, data_dir):
    """What each lateness limit of a streamed count would lose."""
    return I.late_message_report(written(I.message_arrivals(_t(spark, data_dir, "messages")), "arrivals"))


def outdated_request_answers(spark, data_dir):
    """Every request's count when it was asked, against the count now that late messages are in."""
    parsed = R.parse_request_paths(_t(spark, data_dir, "request_log"), keep=("asked_at",))
    return I.outdated_request_answers(parsed, _t(spark, data_dir, "messages"))


def word_characteristics(spark, data_dir):
    """A profile of every word in space and time."""
    return I.word_characteristics(written(message_cube(spark, data_dir), "word-cube"))


def _placed_posts(spark, data_dir) -> DataFrame:
    """Posts with valid coordinates of their own and their cell, each post once."""
    posts = _t(spark, data_dir, "posts").select("post_id", "user_id", "ts", "text", "lat", "lon")
    return geotag(check_coordinates(posts, on_invalid="drop").dropDuplicates(["post_id"]))


def anonymous_word_map(spark, data_dir):
    """Where words are used, each use in an area where at least five people used the word."""
    return privacy.anonymous_word_map(W.explode_words(_placed_posts(spark, data_dir), keep=("user_id", "cell")))


def local_events(spark, data_dir):
    """Where and when each word surged most among several people, such as at a concert or an accident."""
    return surges.local_events(_placed_posts(spark, data_dir))


def search_corrections(spark, data_dir):
    """Known words to suggest for every searched word that never occurs."""
    known = written(message_cube(spark, data_dir).groupBy("word").agg(F.sum("n").alias("n")), "known-words")
    return spelling.corrections(_parsed_requests(spark, data_dir).where("valid"), known)


def busy_places(spark, data_dir):
    """The places where people really gather and post, to replace a fixed list of places."""
    posts = _t(spark, data_dir, "posts").select("post_id", "user_id", "lat", "lon")
    return PL.busy_places(check_coordinates(posts, on_invalid="drop").dropDuplicates(["post_id"]))
