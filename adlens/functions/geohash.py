"""Base-32 geohash cells as native column expressions.

A cell index per axis is the position of the value among 2^n equal slices
of its range; a value on a slice boundary belongs to the upper slice and the
range maximum stays in the top slice.  The index is computed with a float
multiply and then corrected against the exact slice bounds, which are dyadic
and therefore exact doubles, so it equals repeated bisection.  Bits are then
interleaved, longitude first, and read five at a time.

``add_geohash`` computes the two axis indexes in their own projections, so
the forty bit extractions refer to plain columns and the plan stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash alphabet: digits and lower-case letters without a, i, l and o.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _guess(v: Column, lo: float, span: float, bits: int) -> Column:
    return F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(float(1 << bits)))


def _fix(v: Column, guess: Column, lo: float, span: float, bits: int) -> Column:
    n = 1 << bits
    step = span / n
    fixed = (F.when(v < guess * F.lit(step) + F.lit(lo), guess - 1)
             .when(v >= (guess + 1) * F.lit(step) + F.lit(lo), guess + 1)
             .otherwise(guess))
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(n - 1)).cast("bigint")


def _bits(precision: int) -> tuple[int, int]:
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _cell_text(lon_idx: Column, lat_idx: Column, precision: int) -> Column:
    lon_bits, lat_bits = _bits(precision)
    chars = []
    for c in range(precision):
        value = None
        for k in range(5):
            p = 5 * c + k
            if p % 2 == 0:
                src, shift = lon_idx, lon_bits - 1 - p // 2
            else:
                src, shift = lat_idx, lat_bits - 1 - p // 2
            bit = F.shiftleft(F.shiftright(src, shift).bitwiseAND(F.lit(1)), 4 - k)
            value = bit if value is None else value + bit
        chars.append(F.substring(F.lit(ALPHABET), value.cast("int") + 1, 1))
    return F.concat(*chars)


def add_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash", precision: int = 8,
                when: Column | None = None) -> DataFrame:
    """Add column ``out``: the geohash of double columns ``lat`` and ``lon``;
    NULL when either is NULL or ``when`` is false."""
    lon_bits, lat_bits = _bits(precision)
    df = df.withColumns({"_gh_gx": _guess(F.col(lon), -180.0, 360.0, lon_bits),
                         "_gh_gy": _guess(F.col(lat), -90.0, 180.0, lat_bits)})
    df = df.withColumns({"_gh_x": _fix(F.col(lon), F.col("_gh_gx"), -180.0, 360.0, lon_bits),
                         "_gh_y": _fix(F.col(lat), F.col("_gh_gy"), -90.0, 180.0, lat_bits)})
    ok = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    if when is not None:
        ok = ok & when
    df = df.withColumn(out, F.when(ok, _cell_text(F.col("_gh_x"), F.col("_gh_y"), precision)))
    return df.drop("_gh_gx", "_gh_gy", "_gh_x", "_gh_y")
