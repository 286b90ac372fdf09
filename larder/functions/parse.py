"""Strict text-to-type conversions used when conforming landed rows.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation.  A value that does not match
the expected shape becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed whole number, nothing else ('12.7', '', 'x' are rejected).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number in text: digits with an optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 date-time: 'T' or a space between date and time, optional fraction,
# optional trailing Z.  Times without an offset are UTC.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?$"

# Declared data types of registry fields, compared lower-cased.
KNOWN_TYPES = ("string", "integer", "float", "timestamp", "boolean")


def text_to_int(c: Column) -> Column:
    """Whole number in text to int; anything else (or out of range) is null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def text_to_double(c: Column) -> Column:
    """Decimal number in text to double; anything else is null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def text_to_timestamp(c: Column) -> Column:
    """ISO-8601 UTC date-time text to a timestamp; anything else is null.

    The value is read as UTC whatever the session time zone, by giving Spark an
    explicit 'Z' zone.
    """
    utc = F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z"))
    return F.when(c.rlike(ISO_DATETIME), utc.try_cast("timestamp"))


def text_to_bool(c: Column) -> Column:
    """'true' or 'false' in any case to a boolean; anything else is null."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def spark_type(data_type: str | None) -> str:
    """Spark SQL type name for a declared registry type (text when unknown)."""
    t = (data_type or "").lower()
    return {"integer": "int", "float": "double", "timestamp": "timestamp", "boolean": "boolean"}.get(t, "string")


def parse_as(c: Column, data_type: str | None) -> Column:
    """Convert text ``c`` to the declared registry type ``data_type``."""
    t = (data_type or "").lower()
    if t == "integer":
        return text_to_int(c)
    if t == "float":
        return text_to_double(c)
    if t == "timestamp":
        return text_to_timestamp(c)
    if t == "boolean":
        return text_to_bool(c)
    return c.cast("string")
