"""CLI commands for the corpus operators. Commands read Parquet from ``source``, so they can be chained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jobflow import cli
from jobflow.llm import (
    chat,
    exact_dedup,
    jaccard,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    queries,
    url_filter,
    warc,
)


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Find the license names and notices in each document."""
    return licenses.scan_licenses(spark.read.parquet(source))


def archive_pages(
    spark: SparkSession, source: str, archives: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Append pages to a WARC directory, deduplicating payloads, and list all archived pages."""
    warc.archive_pages(spark.read.parquet(source), archives, min_revisit_bytes)
    return warc.read_pages(spark, archives)


def read_archives(
    spark: SparkSession, archives: str, where: str = "record_type = 'response'"
) -> DataFrame:
    """Read the WARC records whose headers match a SQL predicate."""
    return warc.read_warc(spark, archives, expr(where))


def format_trees(
    spark: SparkSession, source: str, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the best branches of each reply tree as training conversations."""
    return chat.format_conversations(spark.read.parquet(source), branches, trained_role)


def format_logs(
    spark: SparkSession, source: str, trained_role: str = "assistant"
) -> DataFrame:
    """Format linear chat logs as training conversations."""
    return chat.format_logs(spark.read.parquet(source), trained_role)


def judge_urls(
    spark: SparkSession, source: str, rules: str, default: url_filter.Action = "allow"
) -> DataFrame:
    """Allow or block each page using a Parquet table of rules (action, host, path)."""
    return url_filter.judge_urls(
        spark.read.parquet(source), spark.read.parquet(rules), default
    )


def sanitise(
    spark: SparkSession, source: str, max_disclosure: float = 0.8
) -> DataFrame:
    """Mask PII in each document, along with terms that could disclose it."""
    return pii.sanitise(spark.read.parquet(source), max_disclosure)


def drop_low_quality(
    spark: SparkSession, source: str, min_quality: float = 0.5, min_words: int = 50
) -> DataFrame:
    """Filter out documents that are likely to be low quality."""
    return quality.drop_low_quality(
        spark.read.parquet(source), min_quality=min_quality, min_words=min_words
    )


def drop_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(spark.read.parquet(source))


def drop_near_copies(
    spark: SparkSession, source: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return jaccard.drop_near_copies(
        spark.read.parquet(source), shingle_words=shingle_words, threshold=threshold
    )


def mix(
    spark: SparkSession,
    source: str,
    weights: str,
    volume: float = 1,
    max_copies: int = 3,
) -> DataFrame:
    """Downsample or upsample documents to match a Parquet table of weights (source, weight)."""
    return mixing.mix(
        spark.read.parquet(source),
        spark.read.parquet(weights),
        volume=volume,
        max_copies=max_copies,
    )


def pack(
    spark: SparkSession,
    source: str,
    max_tokens: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = packing.split_into_pieces(
        spark.read.parquet(source), max_tokens, end_id, tokenizer_file
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, max_tokens))


COMMANDS = (
    scan_licenses,
    archive_pages,
    read_archives,
    format_trees,
    format_logs,
    judge_urls,
    sanitise,
    drop_low_quality,
    drop_exact_copies,
    drop_near_copies,
    mix,
    pack,
)
REPORTS = (
    queries.license_report,
    queries.archived_pages,
    queries.url_verdicts,
    queries.source_mix,
    queries.near_copies,
    queries.personal_data_report,
    queries.exact_copies,
    queries.quality_verdicts,
    queries.packed_pieces,
)


def main(argv: list[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = cli.build_command_parser(
        "jobflow.llm", "Prepare a training corpus on Spark.", COMMANDS, reports
    )
    cli.execute(parser.parse_args(argv))
