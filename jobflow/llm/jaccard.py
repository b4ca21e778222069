"""An exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

If A is the incidence matrix of distinct texts by shingles, A times its transpose holds all pairwise overlaps. A text
with n shingles needs an overlap of at least ``min_overlap`` = ceil(threshold * n) to link with another, and that
bound prunes nearly all of the product without computing it:

1. Shingle frequencies are counted over all texts for the first block of columns (a hash range). A text is pruned
   if more than n - min_overlap of its shingles in that range occur in no other text.
2. Prefix filtering: the remaining texts' shingles are sorted by descending frequency. Two linked texts share one
   at rank ``min_overlap`` or later, a *key* shingle. Texts with the same keys are grouped into bounded row blocks.
3. Each tile (a pair of row blocks) gets the rows that share a key with a row of compatible size in the other
   block. A task multiplies them and returns link counts and a spanning forest instead of pairs.

Counting links requires every tile of a group of near-duplicates, which is quadratic in its number of blocks.
Clustering alone does not: each block is first compared only with the group's most central rows (hubs), and tiles
within an already connected cluster are skipped.

No step samples or truncates the data. Shingles are compared by 64-bit hashes, and texts by 128 bits of SHA-256.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from jobflow.functions.columns import named_struct
from jobflow.llm.batches import split_batches
from jobflow.llm.components import connected_components
from jobflow.llm.incidence import (
    label_components,
    intersection_sizes,
    build_shingle_sets,
)
from jobflow.llm.rows import document_key, filter_distinct_by_keys
from jobflow.llm.texts import null_to_empty
from jobflow.operators.keyed import lookup_join
from jobflow.sources.scratch import materialize_as_table, temporary_table

# When sizing row blocks, each text counts as at least this many shingles.
_SHINGLES_PER_ROW = 1024
# Number of central rows (hubs) replicated to every block of an oversized label.
_NUM_HUBS = 16


def find_similarity_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) by the Jaccard similarity of their shingle sets.

    Returns one row per input row: doc_id, n_shingles, component_id, n_links, leads and key.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Two rows are linked if their similarity is at least ``threshold``.
    ``component_id`` is the smallest doc_id in the connected component, nulls last, and ``leads`` flags that
    document as the cluster's representative. ``n_links`` counts the other rows linked to a row, including exact
    duplicates; it is omitted if ``count_links`` is false.

    A null, empty or blank text has no shingles and no links. Texts are never truncated. Rows with null or
    duplicate ids each get their own result, and duplicate rows link with each other. Other columns are
    ignored, and empty input gives an empty result.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = docs.select(document_key().alias("key"), null_to_empty().alias("text"))
    hashed = texts.withColumn("digest", unhex(F.left(sha2("text", 256), lit(32))))
    # Probe twice the fraction of unique shingles a linked text can have, so most unrelated texts are pruned here.
    first_block = _with_shingles(
        hashed, shingle_words, share=min(2 * (1 - similarity) + Fraction(1, 50), 1)
    )
    with temporary_table(first_block) as probed:
        members = materialize_as_table(probed.drop("shingles"))
        distinct_texts = materialize_as_table(_deduplicate_texts(probed, similarity))

    candidates = distinct_texts.filter("may_link").select(
        "first.key", "digest", "first", "copies"
    )
    shingle_sets = _with_shingles(
        texts.join(candidates, "key"), shingle_words, share=1
    ).dropDuplicates(["digest"])
    with temporary_table(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    ) as rows:
        nodes = materialize_as_table(rows.select("node", "digest", "first"))
        keys = materialize_as_table(_find_shared_keys(rows, similarity))
        labelled = materialize_as_table(_label_by_anchor(keys))
        if not count_links:
            labelled = _cluster_oversized_labels(rows, labelled, similarity, block_rows)
        tiles = _plan_block_pairs(
            keys, _assign_blocks(labelled, block_rows), similarity
        )
        links = materialize_as_table(_multiply(rows, tiles, similarity))
    known_links = labelled.filter("is_settled").select(
        "node", col("label").alias("other"), lit(0).alias("n_links")
    )
    clusters = _propagate_clusters(
        members, distinct_texts, nodes, links.unionByName(known_links)
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Drop near-duplicates, keeping one full representative row per cluster from ``find_similarity_clusters``."""
    representatives = find_similarity_clusters(
        docs, count_links=False, **options
    ).filter("leads")
    return filter_distinct_by_keys(
        docs, materialize_as_table(representatives.select("key"))
    )


def _min_overlap(size: str, similarity: Fraction) -> Column:
    """Return the minimum overlap, and therefore the minimum set size, needed to match a set of this size."""
    return expr(
        f"({size} * {similarity.numerator} + {similarity.denominator - 1}) div {similarity.denominator}"
    )


def _with_shingles(texts: DataFrame, words: int, share: Fraction | int) -> DataFrame:
    """Replace ``text`` with its full set ``size`` and its ``shingles`` in the first ``share`` of the hash range."""
    schema = texts.drop("text").schema.toDDL() + ", size bigint, shingles array<bigint>"
    return texts.mapInArrow(
        partial(_shingle_batches, words=words, last=int(share * (2**64 - 1)) - 2**63),
        schema,
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int, last: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2**20):
        shingle_sets = build_shingle_sets(batch["text"], words)
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array([len(s) for s in shingle_sets], pa.int64()))
            .append_column(
                "shingles",
                pa.array([s[s <= last] for s in shingle_sets], pa.list_(pa.int64())),
            )
        )


def _deduplicate_texts(probed: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each digest's row count, first document, and whether it survives pruning on the first column block.

    Shingle entries reference their text by a 64-bit hash. Texts whose hashes collide are never pruned.
    """
    text_hash = xxhash64("digest").alias("owner")
    unique_shingle_counts = (
        probed.select(text_hash, "shingles")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("n_alone"))
    )
    first_doc = F.min(named_struct(unnamed=col("key.doc_id").isNull(), key=col("key")))
    has_collision = count("*").over(Window.partitionBy("owner")) > 1
    is_candidate = col("size") - zeroifnull("n_alone") >= _min_overlap(
        "size", similarity
    )
    return (
        probed.filter("size > 0")
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), first_doc.alias("first"))
        .select("*", text_hash)
        .join(unique_shingle_counts, "owner", "left")
        .select(
            "digest",
            "copies",
            "first",
            (is_candidate | has_collision).alias("may_link"),
        )
    )


def _find_shared_keys(rows: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each row's key shingles that are also keys of another row, with the smallest node as ``anchor``."""
    entries = rows.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        entries.groupBy("shingle").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_rows"), "shingle")
    keys = materialize_as_table(
        lookup_join(entries, shared_shingles, "shingle", "inner")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= _min_overlap("size", similarity))
        .drop("place")
    )
    anchors = keys.groupBy("shingle").agg(
        F.min("node").alias("anchor"), count("*").alias("n_keys")
    )
    return lookup_join(
        keys, anchors.filter("n_keys > 1").drop("n_keys"), "shingle", "inner"
    )


def _label_by_anchor(keys: DataFrame) -> DataFrame:
    """Label each node with its smallest anchor, so that near-duplicates usually share a ``label``.

    The least modified texts have the most frequent keys, and therefore the highest centrality.
    """
    centrality = (F.sum("n_rows") / col("size")).alias("centrality")
    return keys.groupBy("node", "size").agg(
        F.min("anchor").alias("label"), centrality, lit(False).alias("is_settled")
    )


def _assign_blocks(labelled: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each label's rows into ``n_parts`` row blocks."""
    load = F.sum(greatest("size", lit(_SHINGLES_PER_ROW))) / (
        _SHINGLES_PER_ROW * block_rows
    )
    splits = labelled.groupBy("label").agg(ceil(load).alias("n_parts"))
    return lookup_join(labelled, splits, "label").withColumn(
        "block", _block_id(pmod(xxhash64("node"), "n_parts"))
    )


def _block_id(part: Column) -> Column:
    return xxhash64("label", part)


def _cluster_oversized_labels(
    rows: DataFrame, labelled: DataFrame, similarity: Fraction, block_rows: int
) -> DataFrame:
    """Pre-cluster multi-block labels in linear time, then relabel large clusters and flag them ``is_settled``.

    Small clusters keep sharing blocks: giving each its own block would require a tile for every pair of them.
    """
    oversized = _assign_blocks(labelled, block_rows).filter("n_parts > 1")
    if oversized.isEmpty():
        return labelled
    hubs = (
        oversized.groupBy("label", "n_parts", pmod(F.hash("node"), _NUM_HUBS))
        .agg(F.max(struct("centrality", "node"))["node"].alias("node"))
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .select("node", _block_id(col("part")))
    )
    tiles = (
        oversized.select("node", "block")
        .union(hubs)
        .distinct()
        .withColumn("others", array("block"))
    )
    forest = materialize_as_table(
        _multiply(rows, tiles, similarity).filter("node != other")
    )
    components = connected_components(forest)
    large_components = (
        components.groupBy("component").count().filter(2 * col("count") >= block_rows)
    )
    clustered = labelled.join(
        lookup_join(components, large_components, "component", "left_semi"),
        "node",
        "left",
    )
    label_updates = {
        "label": coalesce("component", "label"),
        "is_settled": col("component").isNotNull(),
    }
    return materialize_as_table(clustered.withColumns(label_updates).drop("component"))


def _plan_block_pairs(
    keys: DataFrame, blocks: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return each node's ``block`` and the blocks to compare it with (``others``), which may include its own."""
    known_cluster = when(col("is_settled"), col("label")).alias("class")
    entries = keys.join(blocks.select("node", "label", "block", known_cluster), "node")
    postings = entries.groupBy(
        "shingle", col("label").alias("their_label"), col("class").alias("their_class")
    ).agg(
        sort_array(collect_set("block")).alias("their_blocks"),
        F.min(_min_overlap("size", similarity)).alias("least_need"),
        F.max("size").alias("largest"),
    )
    size_filter = (col("largest") >= _min_overlap("size", similarity)) & (
        col("least_need") <= col("size")
    )
    return (
        lookup_join(entries, postings, "shingle", "inner")
        .filter(size_filter & coalesce(col("class") != col("their_class"), lit(True)))
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_set("their_blocks"))).alias("others"))
    )


def _multiply(rows: DataFrame, tiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the link count and spanning tree root (``other``) of each linked node in each tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, sizes = (
            tile[name].to_numpy() for name in ("node", "copies", "size")
        )
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        shingle_sets = tile["shingles"].combine_chunks()
        overlap = intersection_sizes(shingle_sets.take(left), shingle_sets.take(right))
        union = sizes[left, None] + sizes[right] - overlap
        is_link = overlap * similarity.denominator >= union * similarity.numerator
        if len(left) + len(right) > len(tile):
            is_link = np.triu(is_link, 1)
        left_idx, right_idx = np.nonzero(is_link)
        left, right = left[left_idx], right[right_idx]
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = nodes[label_components(left, right, len(tile))]
        linked = n_links > 0
        return pa.table(
            {
                "node": nodes[linked],
                "other": roots[linked],
                "n_links": n_links[linked].astype(np.int64),
            }
        )

    block, other = col("block"), col("other")
    return (
        rows.select("node", "copies", "size", "shingles")
        .join(tiles, "node")
        .withColumn("other", explode("others"))
        .withColumns({"is_left": block <= other, "is_right": block >= other})
        .withColumns({"block": least(block, other), "other": greatest(block, other)})
        .drop("others")
        .groupBy("block", "other")
        .applyInArrow(multiply_tile, "node bigint, other bigint, n_links bigint")
    )


def _propagate_clusters(
    members: DataFrame, distinct_texts: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate cluster assignments and link counts from the distinct texts to all their rows."""
    components = connected_components(
        links.filter("node != other").select("node", "other")
    )
    linked = nodes.join(components, "node").join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    per_text = distinct_texts.join(
        lookup_join(linked.drop("first"), leaders, "component"), "digest", "left"
    ).select(
        "digest",
        coalesce("leader.key", "first.key").alias("leader"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    leader = coalesce("leader", "key")
    return lookup_join(members, per_text, "digest").select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        (leader == col("key")).alias("leads"),
        "key",
    )
