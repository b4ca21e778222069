"""Tests for ID, pagination cursor and timestamp string functions. The malformed values are synthetic."""

import base64
from datetime import datetime

from pyspark.sql.functions import col, lit

from jobflow.functions.cursors import decode_cursor, encode_cursor
from jobflow.functions.identifiers import as_uuid, is_canonical_uuid, state_row_id
from jobflow.functions.times import parse_iso_time
from tests.comparison import collect_sorted_rows
from tests.world import uid

JOB = uid("a job")


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.select("text", column_fn(col("text")))))


def encoded(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def test_as_uuid_requires_a_full_string_match(spark):
    expected = {JOB: JOB, JOB.upper(): JOB} | dict.fromkeys(
        [f"{JOB}\n", f" {JOB}", JOB[1:], "1-1-1-1-1", None]
    )
    assert apply_to_texts(spark, as_uuid, expected) == expected


def test_cursors_are_standard_base64_on_one_line(spark):
    millis = str(2**63 - 1)
    cursors = apply_to_texts(
        spark, lambda text: encode_cursor(lit(JOB), text.cast("bigint")), [millis, "10"]
    )
    assert cursors == {
        millis: encoded(f"job:{JOB}:{millis}"),
        "10": encoded(f"job:{JOB}:10"),
    }


def test_decode_cursor_allows_optional_padding_and_rejects_malformed_input(spark):
    cursor = encoded(f"job:{JOB.upper()}:10")
    invalid_texts = [
        f"job:{JOB}:-1",
        f"job:{JOB}:{2**63}",
        f"job:{JOB}:1\n",
        f"task:{JOB}:1",
        f"job:{JOB}:",
    ]
    expected = dict.fromkeys(
        [cursor, cursor.rstrip("=")], {"created_millis": 10, "job_id": JOB}
    )
    expected |= dict.fromkeys(
        [
            "",
            f"{cursor}\n",
            f"{cursor}=",
            cursor[:-1],
            "!",
            *map(encoded, invalid_texts),
        ]
    )
    assert apply_to_texts(spark, decode_cursor, expected) == expected


def test_parse_iso_time_requires_an_offset_and_truncates_to_microseconds(
    strained_spark,
):
    expected = {
        "2025-02-28T12:00Z": datetime(2025, 2, 28, 12),
        "2025-02-28T12:00:01.999999999+05:30": datetime(2025, 2, 28, 6, 30, 1, 999999),
        "2024-02-29T23:59-01:00": datetime(2024, 3, 1, 0, 59),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-28T12:00:00",
            "2025-02-29T00:00Z",
            "2025-02-28T24:00Z",
            "2025-02-28 12:00Z",
        ]
    )
    assert apply_to_texts(strained_spark, parse_iso_time, expected) == expected


def test_new_state_row_ids_are_uuids_that_sort_by_sequence_and_step(spark):
    positions = [
        (sequence, step)
        for sequence in (-(2**63), -1, 0, 9, 10, 2**63 - 1)
        for step in (0, 1, 15)
    ]
    row_id = state_row_id("test", lit(JOB), col("sequence"), col("step"))
    df = spark.createDataFrame(positions, "sequence bigint, step int").select(
        row_id, is_canonical_uuid(row_id), "*"
    )
    assert [row[1:] for row in collect_sorted_rows(df)] == [
        (True, *position) for position in positions
    ]
