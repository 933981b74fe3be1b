"""Parsing of numbers that arrive as text (sheet cells, JSON payload values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, optionally signed: "12", "-0.5", ".25", "1e3", "2.5E-4".
# Anything else (NaN, Infinity, "-", "1d", hex, thousands separators) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Read a text cell as a double; surrounding spaces are ignored, non-numbers give null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(x: Column) -> Column:
    """Map a NaN double to null, leaving other values unchanged."""
    return F.when(~F.isnan(x), x)


def whole_part(x: Column) -> Column:
    """Whole part of a double toward zero, as an int; null stays null."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).try_cast("int")
