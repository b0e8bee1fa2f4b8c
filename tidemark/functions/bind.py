"""Naming an intermediate value inside an expression, so that it is computed once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it.

    The optimizer merges projections and copies an expression to wherever its
    column is used; a lambda variable is never copied.
    """
    return F.transform(F.array(value), body)[0]
