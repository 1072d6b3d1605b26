"""Presence rules for decoded realtime fields.

The realtime wire format is proto2: an unset field has no value.  The
decoded tables keep unset fields NULL and real zeros as 0.  The state tables
follow the loader's conventions instead: unset enum codes take their
specification defaults, and for selected fields a zero or empty value counts
as absent (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text(c: Column) -> Column:
    """Empty or unset text gives NULL."""
    return F.nullif(c, F.lit(""))


def nonzero(c: Column) -> Column:
    """Zero or unset gives NULL."""
    return F.nullif(c, F.lit(0))


def positive(c: Column) -> Column:
    """Unset, zero or negative gives NULL."""
    return F.when(c > 0, c)


def code(c: Column, default: int) -> Column:
    """An unset enum code takes its specification default."""
    return F.coalesce(c, F.lit(default))


def first_translation(translated: Column) -> Column:
    """Text of a TranslatedString's first translation, whatever its language.

    NULL when the field is unset, the list is empty, or the first text is empty,
    even if later translations carry text.
    """
    return text(F.get(translated.getField("translation"), 0).getField("text"))


def coordinate(c: Column) -> Column:
    """A float coordinate as decimal(10,7), rounded half up; zero gives NULL."""
    rounded = F.round(c.cast("double").cast("decimal(38,18)"), 7)
    return F.when(c != 0, rounded.cast("decimal(10,7)"))
