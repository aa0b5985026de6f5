"""Column helpers for nested expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside a lambda function a plain column is computed anew for each element;
    a lambda's own variable isn't.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
