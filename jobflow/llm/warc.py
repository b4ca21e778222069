"""Write pages to WARC archives with payload deduplication, and read the archives back."""

from collections.abc import Sequence
from functools import reduce
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    create_map,
    expr,
    inline,
    length,
    lit,
    lpad,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from jobflow.llm.rows import repeat_rows
from jobflow.llm.texts import let, null_to_empty
from jobflow.llm.warc_source import WarcSource
from jobflow.operators.keyed import lookup_join
from jobflow.sources.files import Location
from jobflow.sources.scratch import materialize_as_table

RESPONSE, REVISIT = "response", "revisit"
PAGE_HEADER = "Page-ID"
# Standard WARC profile for a revisit record that omits an already archived payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    headers: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read the records under ``path`` that match ``where``. See ``WarcSource`` for columns and options.

    Only ``where`` is pushed down. Spark 4.1 reuses the filters last pushed to a Python data source on the next
    scan of the same DataFrame, so a generator expression (``inline``) blocks pushdown of filters added later.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)
    reader = spark.read.format(WarcSource.name()).options(
        headers=",".join(headers), **options
    )
    df = reader.load(Location(spark, path).absolute())
    return (df if where is None else df.filter(where)).select(
        inline(array(struct(*df.columns)))
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append ``records`` to the archive directory ``path``. See ``WarcSource`` for columns and options."""
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.format(WarcSource.name()).options(**options).mode("append").save(
        Location(spark, path).absolute()
    )


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, **options
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html), with the UTF-8 encoded html as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest (page_id, url) becomes
    the response record, and the others become revisit records that refer to it.

    Null html becomes an empty payload, and a null id or url is omitted and sorts lowest. Whitespace in a url is
    percent-encoded. Pages are never truncated. Duplicate rows each get a record, and only one of them is the
    response. Other columns are ignored, and empty input produces an empty directory.
    """
    captures = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("content", sha2("payload", 256))
    duplicate_groups = materialize_as_table(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("n_rows"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        .filter("n_rows > 1")
        .select(
            "content",
            "original",
            concat(lit("<urn:uuid:"), expr("uuid()"), lit(">")).alias("original_id"),
        )
    )
    with_metadata = captures.withColumns(
        {"size": length("payload"), "digest": sha1_base32(col("payload"))}
    )
    is_original = struct("page_id", "url") == col("original")
    duplicates = with_metadata.join(duplicate_groups, "content")
    originals = (
        duplicates.filter(is_original)
        .dropDuplicates(["content"])
        .withColumn("record_id", col("original_id"))
    )
    copy_counts = (
        duplicates.drop("payload")
        .groupBy("page_id", "url", "size", "digest", "original", "original_id")
        .count()
    )
    revisits = repeat_rows(
        copy_counts.withColumn("count", col("count") - is_original.cast("int")),
        "count",
        "copy",
    )
    unique_captures = with_metadata.join(duplicate_groups, "content", "left_anti")
    responses = unique_captures.unionByName(originals, allowMissingColumns=True)
    revisits_with_refs = revisits.withColumnRenamed("original_id", "refers_to")
    write_warc(
        _build_warc_records(
            responses.unionByName(revisits_with_refs, allowMissingColumns=True)
        ),
        path,
        **options,
    )


def read_pages(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read ``archive_pages`` output as page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Size and digest (base32 SHA-1) are computed from the archived payload. A revisit takes them from its response,
    whose page_id is ``refers_to``. They are null if that response is not under ``path``.
    """

    def read_by_type(record_type: str, blocks: bool) -> DataFrame:
        df = read_warc(
            spark,
            path,
            col("record_type") == record_type,
            [PAGE_HEADER],
            blocks=blocks,
            **options,
        )
        return df.withColumns(
            {"page_id": col("page_id").try_cast("bigint"), "url": col("target_uri")}
        )

    responses = materialize_as_table(
        read_by_type(RESPONSE, blocks=True).select(
            "page_id",
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32(col("payload")).alias("payload_digest"),
            "record_type",
            lit(None).cast("bigint").alias("refers_to"),
            "url",
            "record_id",
        )
    )
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = read_by_type(REVISIT, blocks=False).select(
        "page_id", "record_type", "url", col("refers_to").alias("record_id")
    )
    return responses.unionByName(lookup_join(revisits, originals, "record_id")).drop(
        "record_id"
    )


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 of ``data`` in uppercase base32 (RFC 4648). Every ten hex digits map to eight characters."""

    def hex_to_base32hex(hex_digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            ]
        )

    return translate(
        let(sha1(data), hex_to_base32hex),
        (digits + ascii_uppercase)[:32],
        ascii_uppercase + "234567",
    )


def _register_data_source(spark: SparkSession) -> None:
    """Activate ``spark`` on this thread and register ``WarcSource``.

    Spark resolves Python data sources through the calling thread's active session, which is unset in a new thread.
    """
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def _build_warc_records(captures: DataFrame) -> DataFrame:
    is_revisit = col("refers_to").isNotNull()
    uri = reduce(
        lambda url, char: replace(url, lit(char), lit(f"%{ord(char):02X}")),
        " \t\r\n",
        col("url"),
    )
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    profile = when(is_revisit, _REVISIT_PROFILE)
    headers = create_map(
        lit(PAGE_HEADER), col("page_id").cast("string"), lit("WARC-Profile"), profile
    )
    return captures.select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "record_id",
        "refers_to",
        uri.alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        concat(lit(http_head), "size").alias("http_head"),
        "payload",
    )
