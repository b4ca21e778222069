import gzip
import io
import random
import re
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, spark_partition_id

from jobflow.llm.warc import archive_pages, read_pages, read_warc
from jobflow.llm.warc_records import encode_record, iter_records, iter_records_in_range
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_test_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def reference_report(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    expected, original_id_by_payload = [], {}
    for page_id, _, html in reversed(sort_rows(rows)):
        payload = (html or "").encode()
        record_type = "revisit" if payload in original_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                record_type,
                original_id_by_payload.get(payload),
            )
        )
        if len(payload) >= min_bytes:
            original_id_by_payload.setdefault(payload, page_id)
    return sort_rows(expected)


def make_gzip_member(record_type: str, uri: str | None, block: bytes) -> bytes:
    return encode_record(
        {"WARC-Type": record_type} | ({"WARC-Target-URI": uri} if uri else {}),
        block,
        level=6,
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip_through_warc(spark, tmp_path, min_bytes):
    # The third payload and the second URL are synthetic test values that imitate WARC syntax.
    payloads = [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
        "é😀\x00",
        "abc",
        "<p>long</p>" * 200_000,
    ]
    urls = [None, "http://a.example/\r\nWARC-Type: x", "", "http://é.example/a b"]
    rows = [
        (page_id, urls[page_id % 4], payloads[page_id % 6]) for page_id in range(-3, 15)
    ]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, "abc"),
        (None, None, "no id"),
        (None, None, "no id"),
        (2**63 - 1, "", "x"),
    ]
    archive_dir = tmp_path / "with space%20"
    archive_pages(
        create_test_df(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        min_bytes,
        fileBytes=1000,
    )
    assert collect_sorted_rows(
        read_pages(spark, str(archive_dir), partitionBytes=8000), *REPORT_COLUMNS
    ) == reference_report(rows, min_bytes)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    compressed = b"".join(
        make_gzip_member(record_type, uri, b"x" * size)
        for record_type in ("request", "response", "metadata")
        for size, uri in enumerate([None, "http://a.example/x", "https://b.example/y"])
    )
    (tmp_path / "sized.warc.gz").write_bytes(compressed)
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(compressed))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(gzip.decompress(compressed)))
    (tmp_path / "ignored.warc.gz.draft").write_bytes(compressed)
    columns = ["record_type", "target_uri", "content_length", "payload"]
    archive_df = read_warc(spark, str(tmp_path)).select(columns)
    all_records_df = spark.createDataFrame(archive_df.toArrow())
    assert all_records_df.count() == 27
    for predicate in (
        "record_type in ('request', 'response') and target_uri like 'https%' and content_length >= 1",
        "target_uri != 'http://a.example/x' and record_type not like '%que%'",
        "target_uri is null and (record_type = 'request' or length(payload) > 0)",
    ):
        filtered_df = read_warc(spark, str(tmp_path), expr(predicate))
        assert (
            collect_sorted_rows(filtered_df, *columns)
            == collect_sorted_rows(all_records_df.filter(predicate))
            != []
        )
    assert archive_df.filter("record_type = 'request'").count() == 9
    assert archive_df.count() == 27


def test_skipped_payload_is_not_decoded(spark, tmp_path):
    # The end of this record's compressed payload is deliberately corrupted.
    corrupt_member = make_gzip_member(
        "resource", None, random.Random(1).randbytes(100_000)
    )[:-5000] + bytes(5000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + make_gzip_member("response", None, b"wanted")
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), col("record_type") == "response"), "payload"
    ) == [(b"wanted",)]
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), blocks=False), "content_length"
    ) == [(6,), (100_000,)]
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_truncated_file_raises(unpack):
    with pytest.raises(ValueError, match="cut off"):
        [
            record.read()
            for record in iter_records(
                io.BytesIO(unpack(make_gzip_member("response", None, b"payload"))[:-6])
            )
        ]


def make_nested_archive() -> tuple[bytes, list[bytes]]:
    """Return a WARC archive and its payloads, some of which are synthetic nested archives stored verbatim."""
    rng = random.Random(3)
    inner_members = [
        make_gzip_member("response", "http://inner.example/", rng.randbytes(3000))
        for _ in range(60)
    ]
    payloads = [rng.randbytes(rng.choice([0, 10, 5000, 90_000])) for _ in range(20)]
    payloads[4:4] = [b"".join(inner_members), inner_members[0]]
    payloads.append(b"".join(inner_members[:3]))
    return (
        b"".join(
            encode_record({"WARC-Type": "resource"}, payload, level=0)
            for payload in payloads
        ),
        payloads,
    )


def gzip_in_chunks(chunk_size: int, data: bytes) -> bytes:
    return b"".join(
        gzip.compress(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    )


COMPRESSION_LAYOUTS = {
    "members that state their size": bytes,
    "a member per record": lambda compressed: b"".join(
        gzip.compress(record)
        for record in re.split(
            rb"(?=WARC/1.1\r\nWARC-Type: resource)", gzip.decompress(compressed)
        )
    ),
    "members that ignore records": lambda compressed: gzip_in_chunks(
        10_000, gzip.decompress(compressed)
    ),
    "one member": lambda compressed: gzip.compress(gzip.decompress(compressed)),
}


@pytest.mark.parametrize("packing", COMPRESSION_LAYOUTS)
@pytest.mark.parametrize("step", [997, 65_536, 300_000])
def test_adjacent_byte_ranges_yield_each_record_once(packing, step):
    archive, payloads = make_nested_archive()
    data = COMPRESSION_LAYOUTS[packing](archive)
    assert payloads == [
        record.read()[1]
        for start in range(0, len(data), step)
        for record in iter_records_in_range(
            io.BytesIO(data), start, min(start + step, len(data))
        )
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    archive, payloads = make_nested_archive()
    (tmp_path / "large.warc.gz").write_bytes(archive)
    rows = (
        read_warc(spark, str(tmp_path), partitionBytes=100_000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.payload for row in rows) == sorted(payloads)
    assert len({row.task for row in rows}) > 3


def test_truncated_file_raises_in_byte_range_reads():
    data = make_nested_archive()[0][:-6]
    with pytest.raises(ValueError, match="cut off"):
        for start in range(0, len(data), 50_000):
            list(
                iter_records_in_range(
                    io.BytesIO(data), start, min(start + 50_000, len(data))
                )
            )


def test_parses_folded_and_repeated_headers():
    data = (
        b"WARC/1.0\r\nA: one\r\n two\r\na: three\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    assert [record.headers["a"] for record in iter_records(io.BytesIO(data))] == [
        "one two, three"
    ]


def test_handles_empty_input(spark, tmp_path):
    archive_pages(create_test_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_pages(spark, str(tmp_path / "new")).collect() == []
