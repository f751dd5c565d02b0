"""Reference SQL for DuckDB: a second, independent statement of what the jobs return.

Each constant is one query over views named after the tables (``posts``,
``messages``, ``places``, ``request_log``) and states the same result as the
job of the same name in :mod:`lexigeo.plans.batch` with its default
parameters.  The geohash is written out as integer bit arithmetic, message
parsing uses DuckDB's JSON functions and regular expressions, so agreement
tests the Spark expressions against a different engine.  Times are naive UTC.
"""

from __future__ import annotations

from lexigeo.functions.geohash import GEOHASH_ALPHABET, axis_bits

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _geohash(lat: str, lon: str, precision: int = 12) -> str:
    """A DuckDB expression of the geohash of two (validated) columns; uses qx/qy from _indices."""
    lon_bits, lat_bits = axis_bits(precision)
    chars = []
    for i in range(precision):
        terms = []
        for j in range(5):
            k = 5 * i + j
            q, bits = ("qx", lon_bits) if k % 2 == 0 else ("qy", lat_bits)
            terms.append(f"((({q} >> {bits - 1 - k // 2}) & 1) << {4 - j})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', ({' + '.join(terms)})::INTEGER + 1, 1)")
    return " || ".join(chars)


def _index(x: str, low: float, high: float, bits: int) -> str:
    step = repr((high - low) / (1 << bits))
    q0 = f"floor(({x} - ({low})) / {step})::BIGINT"
    return (f"least(greatest({q0} - ({x} < ({low}) + {q0} * {step})::BIGINT"
            f" + ({x} >= ({low}) + ({q0} + 1) * {step})::BIGINT, 0), {(1 << bits) - 1})")


def _geotag_select(src: str, precision: int = 12, extra: str = "*") -> str:
    lon_bits, lat_bits = axis_bits(precision)
    return (f"(SELECT {extra}, {_geohash('lat', 'lon', precision)} AS cell FROM "
            f"(SELECT *, {_index('lon', -180.0, 180.0, lon_bits)} AS qx, {_index('lat', -90.0, 90.0, lat_bits)} AS qy"
            f" FROM {src}))")


def _centre(cell: str = "cell") -> str:
    """DuckDB expressions (lat, lon) of the centre of 12-character cells, from their digits."""
    lon_terms, lat_terms = [], []
    lon_bits, lat_bits = axis_bits(12)
    for i in range(12):
        d = f"(instr('{GEOHASH_ALPHABET}', substr({cell}, {i + 1}, 1)) - 1)"
        for j in range(5):
            k = 5 * i + j
            bit = f"(({d} >> {4 - j}) & 1)"
            if k % 2 == 0:
                lon_terms.append(f"({bit}::BIGINT << {lon_bits - 1 - k // 2})")
            else:
                lat_terms.append(f"({bit}::BIGINT << {lat_bits - 1 - k // 2})")
    qx, qy = " + ".join(lon_terms), " + ".join(lat_terms)
    return (f"-90.0 + (({qy})::DOUBLE + 0.5) * {repr(180.0 / (1 << lat_bits))}",
            f"-180.0 + (({qx})::DOUBLE + 0.5) * {repr(360.0 / (1 << lon_bits))}")


_CLEAN = "regexp_replace(translate({t}, '" + _UPPER + "', '" + _LOWER + "'), '[^a-z \\t\\n\\r]', '', 'g')"
_STRIP = "regexp_replace({t}, 'ly|ed|ing|ness', '', 'g')"
_WORDS = "list_filter(regexp_split_to_array({t}, '[ \\t\\n\\r]+'), lambda x: length(x) >= 3)"


def _clean(t: str) -> str:
    return _CLEAN.format(t=t)


def _strip(t: str) -> str:
    return _STRIP.format(t=t)


def _words(t: str) -> str:
    return _WORDS.format(t=_strip(_clean(t)))


_TS = "timezone('UTC', {c})"

# Messages: each log position once, classified with the first failing check.
_MESSAGES = f"""
dm AS (SELECT DISTINCT ON (log_partition, log_offset) log_partition, log_offset, {_TS.format(c='arrived')} AS arrived,
              value FROM messages),
mo AS (SELECT *, CASE WHEN value IS NOT NULL AND regexp_matches(value, '(?s)^\\s*\\{{.*\\}}\\s*$') AND json_valid(value)
                      THEN json_type(value) = 'OBJECT' ELSE false END AS is_object FROM dm),
mf AS (SELECT *,
         CASE WHEN is_object THEN json_extract_string(value, '$.id') END AS author,
         CASE WHEN is_object AND json_type(value, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(value, '$.timestamp') END AS raw_ts,
         CASE WHEN is_object AND json_type(value, '$.coordinates') = 'VARCHAR'
              THEN json_extract_string(value, '$.coordinates') END AS raw_coordinates,
         CASE WHEN is_object AND json_type(value, '$.text') = 'VARCHAR'
              THEN json_extract_string(value, '$.text') END AS text
       FROM mo),
mp AS (SELECT *,
         CASE WHEN regexp_full_match(raw_ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\+00:00)?')
              THEN try_strptime(substr(raw_ts, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         regexp_extract(raw_coordinates,
            '^\\s*\\{{\\s*''type''\\s*:\\s*''[^'']*''\\s*,\\s*''coordinates''\\s*:\\s*\\[([^\\],]*),([^\\],]*)\\]\\s*\\}}\\s*$',
            ['a', 'b']) AS pt
       FROM mf),
mc AS (SELECT *, try_cast(trim(pt.a) AS DOUBLE) AS pa, try_cast(trim(pt.b) AS DOUBLE) AS pb FROM mp),
ml AS (SELECT *, CASE WHEN isfinite(pa) AND isfinite(pb) THEN pa END AS lat,
                 CASE WHEN isfinite(pa) AND isfinite(pb) THEN pb END AS lon FROM mc),
classified AS (SELECT *, CASE WHEN NOT is_object THEN 'not_json'
                              WHEN ts IS NULL THEN 'bad_timestamp'
                              WHEN NOT coalesce(isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180, false) THEN 'bad_coordinates'
                              WHEN text IS NULL THEN 'missing_text' END AS reason FROM ml),
parsed AS (SELECT log_partition, log_offset, author, ts, lat, lon, text FROM classified WHERE reason IS NULL),
tagged AS {_geotag_select('parsed')},
tokens AS (SELECT cell, date_trunc('minute', ts) AS minute, unnest({_words('text')}) AS word FROM tagged),
cube AS (SELECT word, cell, minute, count(*)::BIGINT AS n FROM tokens GROUP BY word, cell, minute),
registry AS (SELECT DISTINCT cell FROM tagged)"""

_W = "'the'"
_S = "TIMESTAMP '2025-06-13 23:45:00'"
_E = "TIMESTAMP '2025-06-14 00:15:00'"
_M = "TIMESTAMP '2025-06-14 00:00:00'"
_LAT, _LON = _centre("cell")

INGEST_WORD_CUBE_SQL = f"WITH {_MESSAGES} SELECT word, cell, minute, n FROM cube"

DEDUPE_REPLAYED_MESSAGES_SQL = f"WITH {_MESSAGES} SELECT log_partition, log_offset, arrived, value FROM dm"

QUARANTINE_MESSAGES_SQL = (f"WITH {_MESSAGES} SELECT log_partition, log_offset, value, reason FROM classified "
                           "WHERE reason IS NOT NULL")

QUARANTINE_SUMMARY_SQL = (f"WITH {_MESSAGES} SELECT log_partition, reason, count(*)::BIGINT AS n FROM classified "
                          "WHERE reason IS NOT NULL GROUP BY log_partition, reason")

PARSE_MESSAGES_SQL = f"WITH {_MESSAGES} SELECT log_partition, log_offset, author, ts, lat, lon, text FROM parsed"

PARSE_EVENT_TIMES_SQL = (f"WITH {_MESSAGES} SELECT log_partition, log_offset, raw_ts AS raw, ts FROM mp "
                         "WHERE is_object")

PARSE_POINT_COORDINATES_SQL = (f"WITH {_MESSAGES} SELECT log_partition, log_offset, raw_coordinates AS raw, lat, lon "
                               "FROM ml WHERE is_object AND raw_coordinates IS NOT NULL")

MINUTE_BUCKETS_SQL = (f"WITH {_MESSAGES} SELECT log_partition, log_offset, date_trunc('minute', ts) AS minute, "
                      "strftime(date_trunc('minute', ts), '%Y-%m-%d-%H-%M') AS label FROM parsed")

COUNT_KEYS_SQL = (f"WITH {_MESSAGES} SELECT word, cell, minute, "
                  "word || '_' || cell || '_' || strftime(minute, '%Y-%m-%d-%H-%M') AS count_key FROM cube")

COARSE_CELL_WORD_COUNTS_SQL = (f"WITH {_MESSAGES} SELECT word, substr(cell, 1, 6) AS area, minute, "
                               "sum(n)::BIGINT AS n FROM cube GROUP BY ALL")

INGEST_CELL_REGISTRY_SQL = f"WITH {_MESSAGES} SELECT cell FROM registry"

WORD_TIMELINE_SQL = f"""WITH {_MESSAGES},
spine AS (SELECT unnest(generate_series({_S}, {_E}, INTERVAL 1 MINUTE)) AS minute)
SELECT s.minute, coalesce(sum(c.n), 0)::BIGINT AS n FROM spine s LEFT JOIN cube c ON c.minute = s.minute AND c.word = {_W}
GROUP BY s.minute ORDER BY s.minute"""

WORD_TOTAL_SQL = f"""WITH {_MESSAGES}
SELECT {_W} AS word, coalesce(sum(n), 0)::BIGINT AS n FROM cube WHERE word = {_W} AND minute BETWEEN {_S} AND {_E}"""

WORD_TIMELINE_IN_CELLS_SQL = f"""WITH {_MESSAGES},
venue AS (SELECT DISTINCT cell FROM {_geotag_select('(SELECT lat, lon FROM places WHERE slot IN (3, 7))')}),
spine AS (SELECT unnest(generate_series({_S}, {_E}, INTERVAL 1 MINUTE)) AS minute)
SELECT s.minute, coalesce(sum(c.n), 0)::BIGINT AS n FROM spine s
LEFT JOIN (SELECT * FROM cube WHERE word = {_W} AND cell IN (SELECT cell FROM venue)) c ON c.minute = s.minute
GROUP BY s.minute ORDER BY s.minute"""

WORD_MAP_SQL = f"""WITH {_MESSAGES}
SELECT cell, {_LAT} AS lat, {_LON} AS lon, n FROM
  (SELECT cell, sum(n)::BIGINT AS n FROM cube WHERE word = {_W} AND minute = {_M} GROUP BY cell) WHERE n > 0"""

EXPAND_POINTS_SQL = f"""WITH {_MESSAGES}
SELECT {_LAT} AS lat, {_LON} AS lon FROM
  (SELECT cell, n FROM cube WHERE word = {_W} AND minute = {_M}), LATERAL (SELECT unnest(range(n))) AS t(i)"""

WORD_CELL_COUNTS_SQL = f"""WITH {_MESSAGES},
grid AS (SELECT cell, unnest(generate_series({_S}, {_E}, INTERVAL 1 MINUTE)) AS minute FROM registry)
SELECT g.cell, {_LAT.replace('cell', 'g.cell')} AS lat, {_LON.replace('cell', 'g.cell')} AS lon, g.minute,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN (SELECT * FROM cube WHERE word = {_W}) c ON c.cell = g.cell AND c.minute = g.minute"""

PROBE_GRID_SQL = f"""WITH {_MESSAGES},
grid AS (SELECT cell, unnest(generate_series({_S}, {_E}, INTERVAL 1 MINUTE)) AS minute FROM registry)
SELECT {_W} AS word, cell, minute, {_W} || '_' || cell || '_' || strftime(minute, '%Y-%m-%d-%H-%M') AS count_key
FROM grid"""

MERGE_RESULTS_SQL = f"""WITH {_MESSAGES},
a AS (SELECT unnest(generate_series({_S}, {_E}, INTERVAL 1 MINUTE)) AS minute),
b AS (SELECT unnest(generate_series(TIMESTAMP '2025-06-14 00:00:00', TIMESTAMP '2025-06-14 00:30:00',
                                    INTERVAL 1 MINUTE)) AS minute),
ta AS (SELECT a.minute, coalesce(sum(c.n), 0)::BIGINT AS n FROM a LEFT JOIN cube c ON c.minute = a.minute
       AND c.word = 'the' GROUP BY a.minute),
tb AS (SELECT b.minute, coalesce(sum(c.n), 0)::BIGINT AS n FROM b LEFT JOIN cube c ON c.minute = b.minute
       AND c.word = 'you' GROUP BY b.minute)
SELECT minute, n FROM ta UNION SELECT minute, n FROM tb"""

HEAT_MAP_FOR_WORD_MINUTE_SQL = f"""WITH {_MESSAGES},
m AS (SELECT cell, {_LAT} AS lat, {_LON} AS lon, sum(n)::BIGINT AS n FROM cube WHERE word = {_W} AND minute = {_M}
      GROUP BY cell),
p AS (SELECT n, floor(262144.0 * (lon + 180) / 360 + 0.5)::BIGINT AS px,
             floor(262144.0 * (0.5 - ln(tan(pi() / 4 + least(greatest(lat, -85.0511287798), 85.0511287798) * pi() / 360))
                   / (2 * pi())) + 0.5)::BIGINT AS py FROM m),
g AS (SELECT floor(px / 57.5)::BIGINT AS gx, floor(py / 57.5)::BIGINT AS gy, sum(n)::BIGINT AS w,
             sum(px * n)::BIGINT AS sx, sum(py * n)::BIGINT AS sy FROM p GROUP BY ALL)
SELECT gx, gy, (2 * sx + w) // (2 * w) AS x, (2 * sy + w) // (2 * w) AS y, w::DOUBLE AS weight,
       least(w / 512.0, 1.0) AS intensity, greatest(least(w / 512.0, 1.0) / 1.0, 0.05) AS opacity FROM g"""

# Posts ----------------------------------------------------------------------

_POSTS = f"""
dp AS (SELECT DISTINCT ON (post_id) post_id, user_id, {_TS.format(c='ts')} AS ts, lang, text, lat, lon FROM posts),
ap AS (SELECT post_id, user_id, {_TS.format(c='ts')} AS ts, lang, text, lat, lon FROM posts),
np AS (SELECT count(*) AS n FROM places),
filled AS (SELECT a.post_id, a.ts, a.text,
             CASE WHEN a.lat IS NULL OR a.lon IS NULL THEN pl.lat ELSE a.lat END AS lat,
             CASE WHEN a.lat IS NULL OR a.lon IS NULL THEN pl.lon ELSE a.lon END AS lon,
             CASE WHEN a.lat IS NULL OR a.lon IS NULL
                  THEN (('0x' || substr(md5(a.post_id::VARCHAR), 1, 8))::BIGINT % (SELECT n FROM np)) END AS slot
           FROM ap a LEFT JOIN places pl
             ON pl.slot = ('0x' || substr(md5(a.post_id::VARCHAR), 1, 8))::BIGINT % (SELECT n FROM np)
            AND (a.lat IS NULL OR a.lon IS NULL)),
okposts AS (SELECT * FROM filled WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
ptagged AS {_geotag_select('okposts')}"""

SEARCH_POSTS_SQL = ("SELECT post_id, user_id, timezone('UTC', ts) AS ts, lang, text, lat, lon FROM posts "
                    "WHERE contains(text, '#') AND lang = 'en' AND timezone('UTC', ts) >= TIMESTAMP '2025-06-13 22:00:00'")

POSTS_MISSING_LOCATION_SQL = ("SELECT post_id, user_id, timezone('UTC', ts) AS ts, lang, text, lat, lon FROM posts "
                              "WHERE lat IS NULL OR lon IS NULL")

FILL_MISSING_LOCATIONS_SQL = f"WITH {_POSTS} SELECT post_id, lat, lon, slot, slot IS NOT NULL AS imputed FROM filled"

CHECK_COORDINATES_SQL = f"""WITH {_POSTS}
SELECT post_id, lat, lon, coalesce(isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180, false) AS ok FROM dp
WHERE lat IS NOT NULL AND lon IS NOT NULL"""

GEOTAG_POSTS_SQL = f"""WITH {_POSTS},
okd AS (SELECT * FROM dp WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT post_id, cell FROM {_geotag_select('okd')}"""

CELL_CENTRES_SQL = f"""WITH {_POSTS},
okd AS (SELECT * FROM dp WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
cells AS (SELECT DISTINCT cell FROM {_geotag_select('okd')})
SELECT cell, {_LAT} AS lat, {_LON} AS lon FROM cells"""

CLEAN_POST_TEXT_SQL = f"WITH {_POSTS} SELECT post_id, {_clean('text')} AS cleaned FROM dp"

STRIP_WORD_AFFIXES_SQL = f"WITH {_POSTS} SELECT post_id, {_strip(_clean('text'))} AS stripped FROM dp"

POST_WORDS_SQL = f"""WITH {_POSTS},
w AS (SELECT post_id, {_words('text')} AS ws FROM dp)
SELECT post_id, generate_subscripts(ws, 1)::INTEGER AS pos, unnest(ws) AS word FROM w"""

VALIDATE_CELL_STRINGS_SQL = """
SELECT candidate, regexp_full_match(candidate, '[0-9b-hjkmnp-z]+') AS valid FROM
  (SELECT DISTINCT unnest(regexp_split_to_array(text, '[ \\t\\n]+')) AS candidate FROM posts) WHERE length(candidate) > 0"""

DISTINCT_POST_CELLS_SQL = f"WITH {_POSTS} SELECT DISTINCT cell FROM ptagged"

POST_WORD_CUBE_SQL = f"""WITH {_POSTS},
ptokens AS (SELECT cell, date_trunc('minute', ts) AS minute, unnest({_words('text')}) AS word FROM ptagged)
SELECT word, cell, minute, count(*)::BIGINT AS n FROM ptokens GROUP BY ALL"""

PROJECT_POINTS_SQL = f"""WITH {_POSTS}
SELECT post_id, floor(262144.0 * (lon + 180) / 360 + 0.5)::BIGINT AS px,
       floor(262144.0 * (0.5 - ln(tan(pi() / 4 + least(greatest(lat, -85.0511287798), 85.0511287798) * pi() / 360))
             / (2 * pi())) + 0.5)::BIGINT AS py
FROM dp WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180"""

HEAT_GRID_SQL = f"""WITH pts AS ({PROJECT_POINTS_SQL}),
g AS (SELECT floor(px / 57.5)::BIGINT AS gx, floor(py / 57.5)::BIGINT AS gy, count(*)::BIGINT AS w,
             sum(px)::BIGINT AS sx, sum(py)::BIGINT AS sy FROM pts GROUP BY ALL)
SELECT gx, gy, (2 * sx + w) // (2 * w) AS x, (2 * sy + w) // (2 * w) AS y, w::DOUBLE AS weight FROM g"""

HEAT_INTENSITY_SQL = f"""WITH hg AS ({HEAT_GRID_SQL})
SELECT gx, gy, x, y, least(weight / 512.0, 1.0) AS intensity, greatest(least(weight / 512.0, 1.0) / 1.0, 0.05) AS opacity
FROM hg"""

# Request log ----------------------------------------------------------------

_MINUTE = ("CASE WHEN regexp_full_match({p}, '\\d+-\\d+-\\d+-\\d+-\\d+') THEN "
           "try_strptime(regexp_replace({p}, '(\\d+)-(\\d+)-(\\d+)-(\\d+)-(\\d+)', '\\1-\\2-\\3 \\4:\\5'), "
           "'%Y-%m-%d %H:%M') END")

_REQUESTS = f"""
rq AS (SELECT req_id, path,
         CASE WHEN regexp_full_match(path, '/search/[^/]*/[^/]*/[^/]*') THEN 'timeline'
              WHEN regexp_full_match(path, '/search1/[^/]*/[^/]*') THEN 'map' END AS kind,
         string_split(path, '/') AS parts FROM request_log),
rr AS (SELECT req_id, kind,
         CASE kind WHEN 'timeline' THEN parts[5] WHEN 'map' THEN parts[4] END AS raw_word,
         CASE kind WHEN 'timeline' THEN parts[3] WHEN 'map' THEN parts[3] END AS raw_start,
         CASE kind WHEN 'timeline' THEN parts[4] WHEN 'map' THEN parts[3] END AS raw_end FROM rq),
rw AS (SELECT req_id, kind,
         nullif(regexp_replace({_strip(_clean('url_decode(raw_word)'))}, '[ \\t\\n\\r]', '', 'g'), '') AS word,
         {_MINUTE.format(p='raw_start')} AS start, {_MINUTE.format(p='raw_end')} AS "end" FROM rr),
parsed_requests AS (SELECT req_id, kind, word, start, "end",
         kind IS NOT NULL AND word IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL AS valid FROM rw)"""

PARSE_REQUEST_PATHS_SQL = f"WITH {_REQUESTS} SELECT req_id, kind, word, start, \"end\", valid FROM parsed_requests"

ANSWER_TIMELINE_REQUESTS_SQL = f"""WITH {_MESSAGES}, {_REQUESTS},
rm AS (SELECT req_id, word, unnest(generate_series(start, "end", INTERVAL 1 MINUTE)) AS minute FROM parsed_requests
       WHERE valid AND kind = 'timeline' AND start <= "end"),
wm AS (SELECT word, minute, sum(n) AS n FROM cube GROUP BY word, minute)
SELECT rm.req_id, rm.word, rm.minute, coalesce(wm.n, 0)::BIGINT AS n FROM rm
LEFT JOIN wm ON wm.word = rm.word AND wm.minute = rm.minute"""

ANSWER_MAP_REQUESTS_SQL = f"""WITH {_MESSAGES}, {_REQUESTS},
hits AS (SELECT r.req_id, r.word, c.cell, sum(c.n)::BIGINT AS n FROM parsed_requests r
         JOIN cube c ON c.word = r.word AND c.minute = r.start WHERE r.valid AND r.kind = 'map' GROUP BY ALL)
SELECT req_id, word, cell, {_LAT} AS lat, {_LON} AS lon, n FROM hits WHERE n > 0"""

HEAT_MAP_REQUESTS_SQL = f"""WITH m AS ({ANSWER_MAP_REQUESTS_SQL}),
p AS (SELECT req_id, n, floor(262144.0 * (lon + 180) / 360 + 0.5)::BIGINT AS px,
             floor(262144.0 * (0.5 - ln(tan(pi() / 4 + least(greatest(lat, -85.0511287798), 85.0511287798) * pi() / 360))
                   / (2 * pi())) + 0.5)::BIGINT AS py FROM m),
g AS (SELECT req_id, floor(px / 57.5)::BIGINT AS gx, floor(py / 57.5)::BIGINT AS gy, sum(n)::BIGINT AS w,
             sum(px * n)::BIGINT AS sx, sum(py * n)::BIGINT AS sy FROM p GROUP BY ALL)
SELECT req_id, gx, gy, (2 * sx + w) // (2 * w) AS x, (2 * sy + w) // (2 * w) AS y, w::DOUBLE AS weight,
       least(w / 512.0, 1.0) AS intensity, greatest(least(w / 512.0, 1.0) / 1.0, 0.05) AS opacity FROM g"""

REJECTED_REQUESTS_SQL = f"""WITH {_REQUESTS}
SELECT l.req_id, l.path FROM request_log l JOIN parsed_requests p ON p.req_id = l.req_id WHERE NOT p.valid"""

# Sketch with the md5 family: bucket of '<seed>:<d>:<key>' in [0, 2000), depth 7 -----

_SKETCH_OF = """SELECT d::INTEGER AS d, bucket, sum(n)::BIGINT AS n FROM
  (SELECT n, d, ('0x' || substr(md5('1:' || d::VARCHAR || ':' || word || '_' || cell || '_' ||
                                    strftime(minute, '%Y-%m-%d-%H-%M')), 1, 8))::BIGINT % 2000 AS bucket
   FROM {src}, range(7) AS t(d))
GROUP BY d, bucket"""

BUILD_SKETCH_SQL = f"""WITH {_POSTS},
ptokens AS (SELECT cell, date_trunc('minute', ts) AS minute, unnest({_words('text')}) AS word FROM ptagged),
pcube AS (SELECT word, cell, minute, count(*)::BIGINT AS n FROM ptokens GROUP BY ALL)
{_SKETCH_OF.format(src='pcube')}"""

INGEST_WORD_SKETCH_SQL = f"WITH {_MESSAGES} {_SKETCH_OF.format(src='cube')}"

ESTIMATE_COUNTS_SQL = f"""WITH {_MESSAGES},
sk AS ({_SKETCH_OF.format(src='cube')}),
probes AS (SELECT word, cell, minute, d, ('0x' || substr(md5('1:' || d::VARCHAR || ':' || word || '_' || cell || '_' ||
                                    strftime(minute, '%Y-%m-%d-%H-%M')), 1, 8))::BIGINT % 2000 AS bucket
           FROM cube, range(7) AS t(d))
SELECT p.word, p.cell, p.minute, min(coalesce(s.n, 0))::BIGINT AS n FROM probes p
LEFT JOIN sk s ON s.d = p.d AND s.bucket = p.bucket GROUP BY p.word, p.cell, p.minute"""

# Reports on word use ---------------------------------------------------------

def _most_typical(group: str, word: str, number: str) -> str:
    """The ten words with the highest log-likelihood score per group, from CTEs ``pairs``, ``sizes``, ``totals`` and ``everything``."""
    cells = (("n", "a", "w"), ("a - n", "a", "p - w"), ("w - n", "p - a", "w"), ("p - a - w + n", "p - a", "p - w"))
    parts = " + ".join(f"CASE WHEN {o} > 0 THEN ({o}) * ln(({o}) * p / (({x})::DOUBLE * ({y}))) ELSE 0 END" for o, x, y in cells)
    return f"""
scored AS (SELECT {group}, {word}, n, 2 * ({parts}) AS score
           FROM pairs JOIN sizes USING ({group}) JOIN totals USING ({word}), everything WHERE n::HUGEINT * p > w::HUGEINT * a),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY round(score, 6) DESC, {word})::INTEGER AS {number} FROM scored)
SELECT {group}, {number}, {word}, n, score FROM ranked WHERE {number} <= 10"""


GEOTAG_POSTS_FINE_SQL = f"""WITH {_POSTS},
ok AS (SELECT post_id, lat, lon FROM dp WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT post_id, cell FROM {_geotag_select('ok', 16)}"""

LOCAL_WORDS_SQL = f"""WITH {_POSTS},
ok AS (SELECT post_id, text, lat, lon FROM dp WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180),
located AS (SELECT post_id, text, substr(cell, 1, 5) AS area FROM {_geotag_select('ok')}),
uses AS (SELECT DISTINCT post_id, area, unnest({_words('text')}) AS word FROM located),
pairs AS (SELECT area, word, count(*) AS n FROM uses GROUP BY ALL),
sizes AS (SELECT area, count(*) AS a FROM located GROUP BY ALL),
totals AS (SELECT word, count(*) AS w FROM uses GROUP BY ALL),
everything AS (SELECT count(*) AS p FROM located),{_most_typical('area', 'word', 'word_no')}"""

RELATED_WORDS_SQL = f"""WITH {_POSTS}, {_REQUESTS},
uses AS (SELECT DISTINCT post_id, unnest({_words('text')}) AS word FROM dp),
asked AS (SELECT DISTINCT word FROM parsed_requests WHERE valid),
pairs AS (SELECT a.word, b.word AS related, count(*) AS n FROM asked JOIN uses a USING (word)
          JOIN uses b ON a.post_id = b.post_id AND a.word <> b.word GROUP BY ALL),
sizes AS (SELECT word, count(*) AS a FROM uses GROUP BY ALL),
totals AS (SELECT word AS related, count(*) AS w FROM uses GROUP BY ALL),
everything AS (SELECT count(*) AS p FROM dp),{_most_typical('word', 'related', 'related_no')}"""

TRENDING_WORDS_SQL = f"""WITH {_POSTS},
said AS (SELECT date_trunc('hour', ts) AS hour, user_id, {_words('text')} AS words FROM dp),
everyone AS (SELECT hour, count(DISTINCT user_id) AS people FROM said GROUP BY ALL),
uses AS (SELECT hour, user_id, unnest(words) AS word FROM said),
shares AS (SELECT hour, word, count(DISTINCT user_id) AS users, count(DISTINCT user_id) / any_value(people) AS share
           FROM uses JOIN everyone USING (hour) GROUP BY hour, word),
rises AS (SELECT s.hour, s.word, s.users, s.share - coalesce(b.share, 0) AS rise FROM shares s
          JOIN everyone e ON e.hour = s.hour - INTERVAL 1 HOUR
          LEFT JOIN shares b ON b.hour = e.hour AND b.word = s.word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY round(rise, 12) DESC, word)::INTEGER AS trend_no
           FROM rises WHERE rise > 0)
SELECT hour, trend_no, word, users, rise FROM ranked WHERE trend_no <= 20"""

LATE_MESSAGE_REPORT_SQL = f"""WITH {_MESSAGES},
valid AS (SELECT arrived, ts, len({_words('text')}) AS words FROM classified WHERE reason IS NULL),
seen AS (SELECT ts, words, max(ts) OVER (ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING
                                         AND INTERVAL 1 MICROSECOND PRECEDING) AS latest FROM valid)
SELECT m::INTEGER AS limit_minutes, (count(*) FILTER (latest - ts > to_minutes(m)))::BIGINT AS late_messages,
       coalesce(sum(words) FILTER (latest - ts > to_minutes(m)), 0)::BIGINT AS late_words
FROM (SELECT unnest([1, 5, 10, 30, 60, 120, 180]) AS m) LEFT JOIN seen ON true GROUP BY m"""

OUTDATED_REQUEST_ANSWERS_SQL = f"""WITH {_MESSAGES}, {_REQUESTS},
uses AS (SELECT arrived, date_trunc('minute', ts) AS minute, unnest({_words('text')}) AS word FROM classified WHERE reason IS NULL)
SELECT p.req_id, p.kind, p.word, count(*) FILTER (u.arrived <= {_TS.format(c='r.asked_at')}) AS shown, count(u.word) AS complete
FROM parsed_requests p JOIN request_log r USING (req_id)
LEFT JOIN uses u ON u.word = p.word AND u.minute BETWEEN p.start AND p."end" WHERE p.valid GROUP BY ALL"""

REFERENCE_QUERIES = {
    "geotag_posts_fine": GEOTAG_POSTS_FINE_SQL,
    "local_words": LOCAL_WORDS_SQL,
    "related_words": RELATED_WORDS_SQL,
    "trending_words": TRENDING_WORDS_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
    "outdated_request_answers": OUTDATED_REQUEST_ANSWERS_SQL,
    "ingest_word_cube": INGEST_WORD_CUBE_SQL,
    "compact_cube_store": INGEST_WORD_CUBE_SQL,
    "dedupe_replayed_messages": DEDUPE_REPLAYED_MESSAGES_SQL,
    "quarantine_messages": QUARANTINE_MESSAGES_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "parse_messages": PARSE_MESSAGES_SQL,
    "parse_event_times": PARSE_EVENT_TIMES_SQL,
    "parse_point_coordinates": PARSE_POINT_COORDINATES_SQL,
    "minute_buckets": MINUTE_BUCKETS_SQL,
    "count_keys": COUNT_KEYS_SQL,
    "coarse_cell_word_counts": COARSE_CELL_WORD_COUNTS_SQL,
    "ingest_cell_registry": INGEST_CELL_REGISTRY_SQL,
    "word_timeline": WORD_TIMELINE_SQL,
    "word_total": WORD_TOTAL_SQL,
    "word_timeline_in_cells": WORD_TIMELINE_IN_CELLS_SQL,
    "word_map": WORD_MAP_SQL,
    "expand_points": EXPAND_POINTS_SQL,
    "export_map_points": EXPAND_POINTS_SQL,
    "word_cell_counts": WORD_CELL_COUNTS_SQL,
    "probe_grid": PROBE_GRID_SQL,
    "merge_results": MERGE_RESULTS_SQL,
    "heat_map_for_word_minute": HEAT_MAP_FOR_WORD_MINUTE_SQL,
    "search_posts": SEARCH_POSTS_SQL,
    "posts_missing_location": POSTS_MISSING_LOCATION_SQL,
    "fill_missing_locations": FILL_MISSING_LOCATIONS_SQL,
    "check_coordinates": CHECK_COORDINATES_SQL,
    "geotag_posts": GEOTAG_POSTS_SQL,
    "cell_centres": CELL_CENTRES_SQL,
    "clean_post_text": CLEAN_POST_TEXT_SQL,
    "strip_word_affixes": STRIP_WORD_AFFIXES_SQL,
    "post_words": POST_WORDS_SQL,
    "validate_cell_strings": VALIDATE_CELL_STRINGS_SQL,
    "distinct_post_cells": DISTINCT_POST_CELLS_SQL,
    "post_word_cube": POST_WORD_CUBE_SQL,
    "project_points": PROJECT_POINTS_SQL,
    "heat_grid": HEAT_GRID_SQL,
    "heat_intensity": HEAT_INTENSITY_SQL,
    "parse_request_paths": PARSE_REQUEST_PATHS_SQL,
    "answer_timeline_requests": ANSWER_TIMELINE_REQUESTS_SQL,
    "answer_map_requests": ANSWER_MAP_REQUESTS_SQL,
    "heat_map_requests": HEAT_MAP_REQUESTS_SQL,
    "rejected_requests": REJECTED_REQUESTS_SQL,
}

# Sketch counters and estimates for the md5 hash family (the jobs use xxhash64 by default).
MD5_SKETCH_QUERIES = {
    "build_sketch": BUILD_SKETCH_SQL,
    "ingest_word_sketch": INGEST_WORD_SKETCH_SQL,
    "estimate_counts": ESTIMATE_COUNTS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job whose result the SQL states exactly."""
    return {k: v for k, v in REFERENCE_QUERIES.items() if v is not None}
