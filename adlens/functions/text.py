"""Text helpers built from native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.nested import let

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# A 64-bit integer field: optional sign and decimal digits.
INTEGER_RE = r"^[+-]?\d+$"
# A floating field: decimal or exponent form, or NaN / Infinity.
FLOAT_RE = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$"


def blank(c: Column) -> Column:
    """True for NULL, empty or whitespace-only text (full-width spaces too)."""
    return c.isNull() | ~c.rlike(r"(?U)\S")


def present(c: Column) -> Column:
    """True for text with at least one non-whitespace character."""
    return c.isNotNull() & c.rlike(r"(?U)\S")


def non_empty(c: Column) -> Column:
    """True for text that is neither NULL nor ''."""
    return c.isNotNull() & (c != F.lit(""))


def strip_ws(c: Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decimal_number(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def split_keep_all(c: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty piece."""
    return F.split(c, _quote(sep), -1)


def split_drop_trailing(c: Column, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty pieces.

    ``'a##b##'`` gives ``[a, b]`` and ``'##'`` gives ``[]``.
    """
    def cut(pieces: Column) -> Column:
        filled = F.transform(pieces, lambda piece, i: F.when(piece != "", i + 1).otherwise(0))
        return F.slice(pieces, 1, F.array_max(filled))

    return let(F.split(c, _quote(sep), -1), cut)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def parse_long(c: Column) -> Column:
    """64-bit integer from text without surrounding whitespace; else 0."""
    t = strip_ws(c)
    return F.coalesce(F.when(t.rlike(INTEGER_RE), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_double(c: Column) -> Column:
    """Double from trimmed decimal, exponent, NaN or Infinity text; else 0.0."""
    t = strip_ws(c)
    return F.coalesce(F.when(t.rlike(FLOAT_RE), t.try_cast("double")), F.lit(0.0))
