"""Helpers for joining results back to documents, for operators that avoid shuffling the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, xxhash64

from jobflow.functions.columns import named_struct
from jobflow.llm.texts import null_to_empty

_MAX_ARRAY_LENGTH = 65_536


def document_key() -> Column:
    """Return a non-null key that identifies a document even if ``doc_id`` is null or shared by different texts."""
    return named_struct(doc_id=col("doc_id"), text_hash=xxhash64(null_to_empty()))


def to_keyed_rows(docs: DataFrame, key: Column, reference_df: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct that keeps the columns of ``docs`` from colliding with an operator's own.

    The key is cast to its exact type in ``reference_df``. If field nullability differed, the join would add a
    cast and could not share its shuffle of the texts with an aggregation on the key.
    """
    return docs.select(
        key.cast(reference_df.schema["key"].dataType).alias("key"),
        struct("*").alias("row"),
    )


def filter_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document_key`` appears in the ``key`` column of ``keys_df``."""
    return _semi_join_on_key(docs, keys_df).select("row.*")


def filter_distinct_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter like ``filter_by_keys``, then deduplicate rows with the same id and text."""
    return _semi_join_on_key(docs, keys_df).dropDuplicates(["key"]).select("row.*")


def _semi_join_on_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    return to_keyed_rows(docs, document_key(), keys_df).join(
        keys_df.select("key"), "key", "left_semi"
    )


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbered from 0 in ``index_column``. Explodes in chunks to cap array size."""
    last_index = col(count_column) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        index_column, explode(sequence(lit(0), last_index, lit(_MAX_ARRAY_LENGTH)))
    )
    return chunks.withColumn(
        index_column,
        explode(
            sequence(
                index_column,
                least(col(index_column) + _MAX_ARRAY_LENGTH - 1, last_index),
            )
        ),
    )
