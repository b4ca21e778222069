"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with the schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from jobflow import configure
from jobflow.llm.exact_dedup import drop_exact_duplicates
from jobflow.llm.jaccard import drop_near_copies
from jobflow.llm.mixing import mix
from jobflow.llm.quality import drop_low_quality
from jobflow.llm.queries import build_packing_report, rotating_weights
from jobflow.llm.tables import read_table
from jobflow.sources.scratch import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents."""
    configure(spark)
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    configure(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    configure(spark)
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their IDs."""
    configure(spark)
    return mix(docs, rotating_weights(docs), volume=1, max_copies=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including those of repeated rows, into 1,024-token sequences."""
    configure(spark)
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
