"""Geohash cells as closed-form integer arithmetic.

Encoding halves the longitude interval [-180, 180] and the latitude interval
[-90, 90] alternately, longitude first; a value at or above the midpoint takes
the upper half.  Instead of bisecting per row, each axis index is computed as
``floor((x - low) / step)`` and corrected by one where floating-point division
lands on the wrong side of an (exactly representable) cell boundary.  The two
indices are interleaved into one integer by bit spreading, and each group of
five bits indexes the base-32 alphabet.  A lower precision is a prefix.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geohash base-32 digits, in value order (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# A non-empty string of lower-case geohash digits and nothing else.
CELL_PATTERN = r"^[0-9b-hjkmnp-z]+\z"

MAX_PRECISION = 12  # 60 bits: the interleaved index must fit in a signed 64-bit integer

LAT_LOW, LAT_HIGH = -90.0, 90.0
LON_LOW, LON_HIGH = -180.0, 180.0

def axis_bits(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a cell; longitude takes the odd bit."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True when lat is in [-90, 90] and lon in [-180, 180], ends included, neither NaN.

    Spark orders NaN above every number, so ``abs(NaN) <= 90`` is false; each
    axis is referenced once, which keeps pushed-down predicates small.
    """
    return (F.abs(lat) <= F.lit(LAT_HIGH)) & (F.abs(lon) <= F.lit(LON_HIGH))


def is_valid_cell(cell: Column) -> Column:
    """True for a non-empty string of lower-case geohash digits."""
    return F.coalesce(cell.rlike(CELL_PATTERN), F.lit(False))


def let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` bound once, as a lambda argument.

    Catalyst pushes filters through projections by substituting each derived
    column into the predicate; a value referenced many times would be copied
    many times.  Binding it as a lambda argument keeps one copy.
    """
    return F.get(F.transform(F.array(value), body), 0)


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` as the output of a one-element generator.

    Filters that Catalyst pushes down stop at a generator's output, so an
    expensive value (a JSON parse, geohash indices) is computed exactly once
    per row, after any shuffle below it, and never copied into a predicate.
    Everything derived from it stays in whole-stage codegen.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _index_sql(x: str, low: float, high: float, bits: int) -> str:
    """SQL of the index of the bisection interval holding x, exactly as repeated halving gives it."""
    step = repr((high - low) / (1 << bits))
    q0 = f"floor(({x} - ({low})) / {step})"
    return (f"CAST(least(greatest(CASE WHEN {x} < ({low}) + {q0} * {step} THEN {q0} - 1 "
            f"WHEN {x} >= ({low}) + ({q0} + 1) * {step} THEN {q0} + 1 ELSE {q0} END, 0), {(1 << bits) - 1}) AS BIGINT)")


def geohash_sql(lat: str, lon: str, precision: int = 12) -> str:
    """SQL expression of the geohash cell of two SQL expressions; null for invalid points.

    (lat, lon) and then the two axis indices are each bound once as lambda
    arguments, so a predicate pushed down onto the cell holds one copy of the
    arithmetic; every character is an OR of single-bit extractions.
    """
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be in 1..{MAX_PRECISION}, got {precision}")
    lon_bits, lat_bits = axis_bits(precision)
    chars = []
    for i in range(precision):
        terms = []
        for j in range(5):
            k = 5 * i + j
            q, bits = ("q.x", lon_bits) if k % 2 == 0 else ("q.y", lat_bits)
            terms.append(f"(shiftright({q}, {bits - 1 - k // 2}) & 1) << {4 - j}")
        chars.append(f"substr('{GEOHASH_ALPHABET}', ({' | '.join(terms)}) + 1, 1)")
    indices = (f"named_struct('x', {_index_sql('p.lon', LON_LOW, LON_HIGH, lon_bits)}, "
               f"'y', {_index_sql('p.lat', LAT_LOW, LAT_HIGH, lat_bits)})")
    return (f"get(transform(array(named_struct('lat', CAST({lat} AS DOUBLE), 'lon', CAST({lon} AS DOUBLE))), "
            f"p -> CASE WHEN abs(p.lat) <= {LAT_HIGH} AND abs(p.lon) <= {LON_HIGH} "
            f"THEN get(transform(array({indices}), q -> concat({', '.join(chars)})), 0) END), 0)")


def geohash(lat: str, lon: str, precision: int = 12) -> Column:
    """The geohash cell of the columns (lat, lon) at the given precision; null for invalid points."""
    return F.expr(geohash_sql(f"`{lat}`", f"`{lon}`", precision))


def cell_from_indices_sql(qx: str, qy: str, precision: int = 12) -> str:
    """SQL of the cell string from the two axis indices: an OR of single-bit extractions per character."""
    lon_bits, lat_bits = axis_bits(precision)
    chars = []
    for i in range(precision):
        terms = []
        for j in range(5):
            k = 5 * i + j
            q, bits = (qx, lon_bits) if k % 2 == 0 else (qy, lat_bits)
            terms.append(f"(shiftright({q}, {bits - 1 - k // 2}) & 1) << {4 - j}")
        chars.append(f"substr('{GEOHASH_ALPHABET}', ({' | '.join(terms)}) + 1, 1)")
    return f"concat({', '.join(chars)})"


def _with_long_geohash(df: DataFrame, lat: str, lon: str, precision: int, out: str) -> DataFrame:
    """Add a cell of any length, made of pieces of up to 12 characters."""
    x, y = f"CAST(`{lon}` AS DOUBLE)", f"CAST(`{lat}` AS DOUBLE)"
    x_low, x_high, y_low, y_high = LON_LOW, LON_HIGH, LAT_LOW, LAT_HIGH
    ok = f"abs({y}) <= {LAT_HIGH} AND abs({x}) <= {LON_HIGH}"
    pieces, made = [], []
    for at in range(0, precision, MAX_PRECISION):
        size = min(MAX_PRECISION, precision - at)
        x_bits, y_bits = axis_bits(size)
        q, rest = f"__{out}_q{at}", f"__{out}_rest{at}"
        df = compute_once(df, q, F.expr(f"CASE WHEN {ok} THEN named_struct('x', {_index_sql(x, x_low, x_high, x_bits)}, "
                                        f"'y', {_index_sql(y, y_low, y_high, y_bits)}) END"))
        pieces.append(cell_from_indices_sql(f"`{q}`.x", f"`{q}`.y", size))
        x_step, y_step = (x_high - x_low) / (1 << x_bits), (y_high - y_low) / (1 << y_bits)
        df = compute_once(df, rest, F.expr(f"named_struct('x', {x} - (({x_low}) + `{q}`.x * double('{x_step!r}')), "
                                           f"'y', {y} - (({y_low}) + `{q}`.y * double('{y_step!r}')))"))
        made += [q, rest]
        x, y, ok = f"`{rest}`.x", f"`{rest}`.y", f"`{rest}`.x IS NOT NULL"
        x_low, x_high, y_low, y_high = 0.0, x_step, 0.0, y_step
    return df.withColumn(out, F.expr(f"concat({', '.join(pieces)})")).drop(*made)


def cell_name(x: int, y: int, precision: int) -> str:
    """The cell with these longitude and latitude indices."""
    x_bits, y_bits = axis_bits(precision)
    bits = "".join(a + b for a, b in zip_longest(f"{x:0{x_bits}b}", f"{y:0{y_bits}b}", fillvalue=""))
    return "".join(GEOHASH_ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5))


def cells_covering(south: float, west: float, north: float, east: float, at_most: int = 32) -> list[str]:
    """The smallest cells of one length, no more than ``at_most`` (32 or more), that cover a rectangle.

    Every cell inside the rectangle begins with one of them.
    """
    for precision in range(MAX_PRECISION, 0, -1):
        spans = []
        for low, high, first, last, bits in ((LON_LOW, LON_HIGH, west, east, axis_bits(precision)[0]),
                                             (LAT_LOW, LAT_HIGH, south, north, axis_bits(precision)[1])):
            index = lambda v: min(max(int((v - low) / (high - low) * (1 << bits)), 0), (1 << bits) - 1)
            spans.append(range(index(first), index(last) + 1))
        if len(spans[0]) * len(spans[1]) <= at_most:
            break
    return [cell_name(x, y, precision) for x in spans[0] for y in spans[1]]


def with_geohash(df: DataFrame, lat: str = "lat", lon: str = "lon", precision: int = 12,
                 out: str = "cell") -> DataFrame:
    """Add the geohash cell of (lat, lon); null for invalid points.

    The two axis indices are computed once per row as generator output; the
    cell string is then plain bit arithmetic on them, inside whole-stage codegen.
    A cell of more than 12 characters is continued from the point's place within
    its 12-character cell, and so on.
    """
    if precision < 1:
        raise ValueError(f"geohash precision must be at least 1, got {precision}")
    if precision > MAX_PRECISION:
        return _with_long_geohash(df, lat, lon, precision, out)
    lon_bits, lat_bits = axis_bits(precision)
    la, lo = f"`{lat}`", f"`{lon}`"
    ok = f"abs({la}) <= {LAT_HIGH} AND abs({lo}) <= {LON_HIGH}"
    q = f"__{out}_q"
    indices = F.expr(f"CASE WHEN {ok} THEN named_struct('x', {_index_sql(lo, LON_LOW, LON_HIGH, lon_bits)}, "
                     f"'y', {_index_sql(la, LAT_LOW, LAT_HIGH, lat_bits)}) END")
    df = compute_once(df, q, indices)
    return df.withColumn(out, F.expr(cell_from_indices_sql(f"`{q}`.x", f"`{q}`.y", precision))).drop(q)


def _fold_digit(acc: Column, d: Column) -> Column:
    """Append one character's five bits to the (qx, qy) axis indices.

    A character starting at an even stream position holds longitude bits in
    places 0, 2 and 4 and latitude bits in 1 and 3; at an odd position the
    roles swap.  ``k`` counts the bits consumed so far.
    """
    b = [F.shiftright(d, 4 - j).bitwiseAND(F.lit(1)) for j in range(5)]
    outer = b[0] * 4 + b[2] * 2 + b[4]
    inner = b[1] * 2 + b[3]
    lon_first = (acc["k"] % 2) == 0
    return F.struct(
        F.when(lon_first, acc["qx"] * 8 + outer).otherwise(acc["qx"] * 4 + inner).alias("qx"),
        F.when(lon_first, acc["qy"] * 4 + inner).otherwise(acc["qy"] * 8 + outer).alias("qy"),
        (acc["k"] + 5).alias("k"))


def with_cell_centre(df: DataFrame, cell: str = "cell", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the centre (lat, lon) of each geohash cell, of any length; null for what is no cell.

    The characters are folded back into the longitude and latitude indices,
    and each centre is ``low + (index + 0.5) * step``, which is exact in binary up to 21 characters.
    Characters beyond the 24th move the centre by less than a double can hold.
    """
    c = F.col(cell)
    usable = is_valid_cell(c)
    digits = F.transform(F.split(F.substring(c, 1, 2 * MAX_PRECISION), ""), lambda ch: (F.instr(F.lit(GEOHASH_ALPHABET), ch) - 1).cast("long"))
    start = F.struct(F.lit(0).cast("long").alias("qx"), F.lit(0).cast("long").alias("qy"), F.lit(0).alias("k"))
    folded = f"__{cell}_axes"
    df = df.withColumn(folded, F.when(usable, F.aggregate(digits, start, _fold_digit)))
    a = F.col(folded)
    lon_step = F.lit(LON_HIGH - LON_LOW) / F.pow(F.lit(2.0), F.shiftright(a["k"] + 1, 1))
    lat_step = F.lit(LAT_HIGH - LAT_LOW) / F.pow(F.lit(2.0), F.shiftright(a["k"], 1))
    return (df.withColumn(lat, F.lit(LAT_LOW) + (a["qy"].cast("double") + 0.5) * lat_step)
              .withColumn(lon, F.lit(LON_LOW) + (a["qx"].cast("double") + 0.5) * lon_step)
              .drop(folded))
