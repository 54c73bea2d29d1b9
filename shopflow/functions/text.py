"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_visible_char(col: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return F.coalesce(col.rlike(r"\S"), F.lit(False))


def blank_to_null(col: Column) -> Column:
    """Null, empty and all-white-space text become null; anything else is kept."""
    return F.when(has_visible_char(col), col)


def concat_skip_nulls(*cols: Column) -> Column:
    """Join parts with no separator, skipping null parts; empty text when all are null."""
    return F.concat_ws("", *cols)
