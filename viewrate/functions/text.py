"""Column builders for the text rules of the log and its side files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.  ``\z`` anchors at the very end, so a trailing carriage return fails.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits only, no spaces and no fraction.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Split on ``sep`` and drop trailing empty fields, as Java's ``String.split`` does.

    A line holding only separators keeps a single empty field, so field 1 still exists.
    """
    return F.split(F.regexp_replace(line, f"{sep}+\\z", ""), sep)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, NULL when the line is shorter."""
    return F.get(fields, position - 1)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def java_trim(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, carriage returns)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def jvm_double_text(value: Column) -> Column:
    """A double printed as the JVM prints it: ``1.0``, ``0.25``, ``1.0E-4``."""
    return value.cast("double").cast("string")


def file_base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
