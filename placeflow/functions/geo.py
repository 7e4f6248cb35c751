"""Geographic column expressions: geohash, haversine distance, grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import col_of

# The public geohash alphabet: base 32 without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6_371_008.8


def _woven_table() -> str:
    """Geohash character for each (3-bit a, 2-bit b) group of one character.

    A character's five bits alternate between the two coordinates, starting
    with the one that contributes three: a0 b0 a1 b1 a2.  Index a * 4 + b.
    """
    chars = []
    for a in range(8):
        for b in range(4):
            a0, a1, a2 = (a >> 2) & 1, (a >> 1) & 1, a & 1
            b0, b1 = (b >> 1) & 1, b & 1
            digit = (a0 << 4) | (b0 << 3) | (a1 << 2) | (b1 << 1) | a2
            chars.append(GEOHASH_ALPHABET[digit])
    return "".join(chars)


_WOVEN = _woven_table()
# Halvings of each coordinate's range for 12 characters.
_HALVINGS = 30


def _cell(value: Column, half: float) -> Column:
    """Number of the finest cell of a coordinate in [-half, half].

    The division may round a value up to the next cell's edge.  Edges themselves are
    exact doubles, so comparing with the edge corrects that.
    """
    size = 2 * half / (1 << _HALVINGS)
    guess = F.floor((value + F.lit(half)) / F.lit(size))
    over = F.when(value < guess * F.lit(size) - F.lit(half), 1).otherwise(0)
    return F.least(F.greatest(guess - over, F.lit(0)), F.lit((1 << _HALVINGS) - 1)).cast("long")


def _bits(cell: Column, first: int, count: int) -> Column:
    """Bits ``first`` .. ``first + count - 1`` of a cell number (first halving = bit 0)."""
    return F.shiftright(cell, _HALVINGS - first - count).bitwiseAND(F.lit((1 << count) - 1))


def geohash(lat: Column | str, lon: Column | str, length: int = 11) -> Column:
    """Geohash of a point, ``length`` characters (1 to 12); null for null input.

    Each range is halved alternately, longitude first, a value at or above the
    midpoint taking the upper half.  Every character reads its bits from the
    two coordinates directly, so the expression stays small wherever the
    optimizer copies it (join keys, pushed-down filters).
    """
    if not 1 <= length <= 12:
        raise ValueError("geohash length must be 1 to 12")
    lat_c, lon_c = col_of(lat), col_of(lon)
    x, y = _cell(lon_c, 180.0), _cell(lat_c, 90.0)
    chars = []
    for i in range(length):
        if i % 2 == 0:
            three, two = _bits(x, 5 * i // 2, 3), _bits(y, 5 * i // 2, 2)
        else:
            three, two = _bits(y, (5 * i - 1) // 2, 3), _bits(x, (5 * i + 1) // 2, 2)
        index = (three * F.lit(4) + two + F.lit(1)).cast("int")
        chars.append(F.substring(F.lit(_WOVEN), index, F.lit(1)))
    return F.when(lat_c.isNotNull() & lon_c.isNotNull(), F.concat(*chars))


def add_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash",
                length: int = 11) -> DataFrame:
    """Add the geohash of (lat, lon) as column ``out``."""
    return df.withColumn(out, geohash(lat, lon, length))


def haversine_m(lat1: Column | str, lon1: Column | str,
                lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dp = p2 - p1
    dl = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot; ``least`` would also turn a null into 1.
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def grid_cell(value: Column | str, size: float) -> Column:
    """Cell number of a coordinate on a grid of ``size`` degrees (floor division)."""
    return F.floor(col_of(value) / F.lit(float(size))).cast("long")


def meridian_gap_m(lat: Column, lon: Column, meridian: Column) -> Column:
    """Lower bound in metres on the distance from a point to a meridian."""
    dl = F.radians(lon - meridian)
    s = F.abs(F.sin(dl)) * F.cos(F.radians(lat))
    s = F.when(s > 1.0, F.lit(1.0)).otherwise(s)
    # Distance to the meridian's whole great circle, never more than to the
    # meridian itself.
    return F.lit(EARTH_RADIUS_M) * F.asin(s)


def parallel_gap_m(lat: Column, parallel: Column) -> Column:
    """Distance in metres from a point to a parallel (along its meridian)."""
    return F.lit(EARTH_RADIUS_M * math.pi / 180.0) * F.abs(lat - parallel)
