"""Text column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column_name: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def match_count(text: Column, pattern: str) -> Column:
    """Return the number of non-overlapping matches of ``pattern`` as a bigint."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
