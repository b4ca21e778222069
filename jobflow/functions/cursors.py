"""Pagination cursors: base64-encoded ``job:<id>:<creation time in epoch milliseconds>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    replace,
    struct,
    try_to_binary,
    when,
)

from jobflow.functions.identifiers import UUID_PATTERN, matches_fully

_CURSOR_PATTERN = rf"\Ajob:({UUID_PATTERN}):([0-9]+)\z"


def encode_cursor(job_id: Column, created_millis: Column) -> Column:
    """Encode the cursor for the page starting at this job as padded, single-line base64."""
    text = concat(lit("job:"), job_id, lit(":"), created_millis.cast("string"))
    return replace(base64(text.cast("binary")), lit("\r\n"))


def decode_cursor(cursor: Column) -> Column:
    """Decode a cursor into a (created_millis, job_id) struct, or null if it is invalid."""
    is_base64 = matches_fully(cursor, "[A-Za-z0-9+/]+={0,2}") & (
        ~cursor.endswith("=") | (length(cursor) % 4 == 0)
    )
    decoded = when(is_base64, try_to_binary(cursor, lit("base64"))).cast("string")
    created_millis = regexp_extract(decoded, _CURSOR_PATTERN, 2).try_cast("bigint")
    job_id = lower(regexp_extract(decoded, _CURSOR_PATTERN, 1))
    page_key = struct(created_millis.alias("created_millis"), job_id.alias("job_id"))
    return when(created_millis.isNotNull(), page_key)
