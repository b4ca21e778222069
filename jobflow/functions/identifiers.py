"""Strict UUID and integer parsers, and deterministic IDs for new state rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    overlay,
    substring,
    when,
    xxhash64,
)

UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
MIN_BIGINT = -(2**63)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def as_uuid(text: Column) -> Column:
    """Return ``text`` in lowercase if the entire string is a UUID, otherwise null."""
    return when(matches_fully(text, UUID_PATTERN), lower(text))


def is_canonical_uuid(text: Column) -> Column:
    """Check whether ``text`` is a UUID in the canonical lowercase form used in the tables."""
    return coalesce(as_uuid(text) == text, lit(False))


def as_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, returning null on invalid input or overflow."""
    return when(matches_fully(text, "-?[0-9]+"), text.try_cast("bigint"))


def state_row_id(origin: str, job_id: Column, sequence: Column, step: Column) -> Column:
    """Generate a deterministic UUID for a state change.

    IDs are the tiebreaker in the state log, so IDs for the same ``origin`` and job sort by ``sequence``
    (any bigint) and then by ``step`` (0 to 15).
    """
    hash_prefix = substring(_to_sortable_hex(xxhash64(lit(origin), job_id)), 1, 15)
    row_id = lower(concat(hash_prefix, _to_sortable_hex(sequence), F.hex(step)))
    for position in (9, 14, 19, 24):
        row_id = overlay(row_id, lit("-"), position, 0)
    return row_id


def _to_sortable_hex(number: Column) -> Column:
    """Encode a bigint as 16 hex digits whose lexicographic order matches numeric order."""
    return lpad(F.hex(number.bitwiseXOR(lit(MIN_BIGINT))), 16, "0")
