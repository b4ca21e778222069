"""The corpus operators as functions of ``(spark, data_dir)``, with the parameters used in production.

``data_dir`` holds ``documents.parquet`` (doc_id, text, source, ...) and ``pages.parquet`` (page_id, url, html).
The results are reports of digests and counts; the operators themselves return texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from jobflow.functions.columns import named_struct
from jobflow.llm import (
    exact_dedup,
    jaccard,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    url_filter,
    warc,
)
from jobflow.llm.license_templates import KEY_PHRASES, TEMPLATES
from jobflow.llm.tables import read_table
from jobflow.operators.ordered import with_global_row_number
from jobflow.sources.scratch import scratch_folder

# (action, host, path) rules that allow or block URLs in the corpus.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of license key phrases and all detected licenses for each document."""
    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), TEMPLATES
    )
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(key_phrase_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder and read them back, one row per page."""
    archive_dir = scratch_folder(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir, partitionBytes=16 * 2**20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matching URL rule and verdict for each page. URLs that match no rule are allowed."""
    rule_structs = [
        named_struct(action=lit(action), host=lit(host), path=lit(path))
        for action, host, path in URL_RULES
    ]
    rules = spark.range(1, numPartitions=1).select(inline(array(*rule_structs)))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources of ``docs`` in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    ranked = with_global_row_number(sources, ["unnamed", "source"], "place")
    return ranked.select("source", ((col("place") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a corpus-sized mix takes from each document, with at most three copies of each."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(docs, rotating_weights(docs), volume=1, max_copies=3)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count, at 90% similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similarity_clusters(docs, shingle_words=3, threshold=0.9).drop(
        "leads", "key"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII entity counts by kind, a digest of the entity spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ],
        sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace differences, and the member that is kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is kept, and the probability that it is good."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Report where each piece of ``docs`` is packed in 1,024-token sequences, with a checksum replacing its token ids."""
    pieces = packing.split_into_pieces(docs, max_tokens=1024, end_id=2)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_tokens=1024
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_report`` on all documents."""
    return build_packing_report(read_table(spark, data_dir, "documents"))
