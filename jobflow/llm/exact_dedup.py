"""Exact deduplication using content-defined chunking.

Chunk boundaries depend only on content, so equal texts produce the same chunks. Each distinct chunk gets an ID
that is verified against its bytes, and each text is represented by its recipe: the ordered list of its chunk
IDs. Texts are equal if and only if their recipes are, even when hashes collide. Chunks are shuffled once,
after map-side deduplication, and all later steps shuffle only recipes.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from jobflow.functions.columns import named_struct
from jobflow.llm.batches import split_batches
from jobflow.llm.rows import document_key, filter_distinct_by_keys
from jobflow.llm.texts import null_to_empty
from jobflow.operators.keyed import lookup_join
from jobflow.sources.scratch import materialize_as_table, temporary_table

_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_BYTES = 8
# 2 ** 64 divided by the golden ratio, the usual multiplier for hashing one machine word.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1024,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a group of exact duplicates.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 and key.

    Texts are duplicates if they are identical after removing ASCII whitespace; ``text_sha256`` is the digest of
    that normalized text. Each group keeps the text with the most code points, breaking ties by smallest doc_id
    (nulls last). ``chunk_bytes`` is the target chunk size. A weak ``fingerprint`` affects only performance,
    never correctness.

    Null, empty and blank texts form one group. Texts are compared in full, whatever their length. Duplicate
    rows are each counted and returned, and exactly one row per group is marked ``kept``. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        document_key().alias("key"),
        length(null_to_empty()).alias("n_chars"),
        null_to_empty().alias("text"),
    )
    schema = (
        texts.drop("text").schema.toDDL() + ", text_sha256 string, chunks array<binary>"
    )
    chunked = texts.mapInArrow(partial(_chunk_batches, chunk_bytes=chunk_bytes), schema)
    with temporary_table(
        chunked.withColumn("row", monotonically_increasing_id())
    ) as staged:
        recipes = materialize_as_table(_assign_chunk_ids(staged, fingerprint))

    doc_id = col("key.doc_id")
    sort_key = named_struct(
        shortness=-col("n_chars"),
        unnamed=doc_id.isNull(),
        doc_id=doc_id,
        row=col("row"),
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return lookup_join(recipes, groups, "recipe").select(
        doc_id,
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_distinct_by_keys(
        docs,
        materialize_as_table(
            find_exact_duplicates(docs, **options).filter("kept").select("key")
        ),
    )


def content_defined_chunks(data: bytes, chunk_bytes: int) -> list[bytes]:
    """Split ``data`` after byte windows whose hash falls below a threshold.

    Chunk sizes range from a quarter of ``chunk_bytes`` to four times ``chunk_bytes``. The last chunk may be
    shorter, and is empty only if ``data`` is empty.
    """
    min_size = chunk_bytes // 4
    max_size = chunk_bytes * 4
    windows = np.ndarray(
        max(len(data) - _WINDOW_BYTES, 0), dtype="<u8", buffer=data, strides=1
    )
    candidates = (
        np.flatnonzero(windows * _HASH_MULTIPLIER <= (2**64 - 1) // chunk_bytes)
        + _WINDOW_BYTES
    )
    boundaries = [0]
    for candidate in [*candidates.tolist(), len(data)]:
        boundaries.extend(range(boundaries[-1] + max_size, candidate, max_size))
        if candidate - boundaries[-1] >= min_size or candidate == len(data):
            boundaries.append(candidate)
    return [data[start:end] for start, end in pairwise(boundaries)]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * 2**20):
        texts = [
            text.translate(None, _WHITESPACE)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        digests = pa.array([hashlib.sha256(text).hexdigest() for text in texts])
        chunks = pa.array(
            [content_defined_chunks(text, chunk_bytes) for text in texts],
            pa.list_(pa.binary()),
        )
        yield batch.drop_columns("text").append_column(
            "text_sha256", digests
        ).append_column("chunks", chunks)


def _assign_chunk_ids(
    chunked: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Replace each chunk with an ID: its fingerprint and its rank among distinct chunks with that fingerprint.

    Nearly every rank is 0, so only hash collisions are stored, and looking them up rarely needs a shuffle.
    """
    metadata_cols = ["row", "key", "n_chars", "text_sha256"]
    chunks = chunked.select(
        *metadata_cols, posexplode("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    buckets = chunks.groupBy("fingerprint").agg(
        sort_array(collect_set("chunk")).alias("chunks")
    )
    collisions = materialize_as_table(
        buckets.select(posexplode("chunks").alias("rank", "chunk")).filter("rank > 0")
    )
    chunk_id = named_struct(fingerprint=col("fingerprint"), rank=zeroifnull("rank"))
    ordered = sort_array(collect_list(struct("position", chunk_id.alias("identifier"))))
    return (
        chunks.join(collisions, "chunk", "left")
        .groupBy(*metadata_cols)
        .agg(ordered["identifier"].alias("recipe"))
    )
