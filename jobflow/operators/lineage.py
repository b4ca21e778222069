"""Traverse the package lineage graph formed by exports, to any depth.

Linear chains are compressed by pointer jumping, in a number of iterations logarithmic in their length.
Each multi-source package on a path adds one iteration. Every iteration materializes only its changed rows
as a table, so neither the query plan nor its size estimate grows between iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from jobflow.functions import json_fields
from jobflow.operators.keyed import (
    PACKAGE_KEYS,
    first_per_key,
    add_match_flag,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.payloads import EXPORT, valid_payloads
from jobflow.sources.scratch import materialize_as_table

FAILED_PACKAGE_STATES = ["PROCESSING_FAILED", "UPLOAD_FAILED"]

_SOURCE_KEYS = ["organization_id", "source_id"]
_PATH_COLUMNS = ["hops", "bad_package_id"]
# Maximum number of per-iteration tables to accumulate before compacting them into one.
_MAX_PARTS = 8


def get_export_links(jobs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each distinct link from a package to its ``source_id``, with the lowest ``payload_id`` defining it."""
    exports = valid_payloads(
        payloads, [EXPORT], source_id=json_fields.integer("sourcePackageId")
    )
    return (
        lookup_join(
            jobs, exports.filter(col("source_id").isNotNull()), "payload_id", "inner"
        )
        .groupBy(*PACKAGE_KEYS, "source_id")
        .agg(F.min("payload_id").alias("payload_id"))
    )


def _key_by_source(packages: DataFrame, *columns: str) -> DataFrame:
    """Rekey packages for a join on ``source_id``, nesting ``columns`` in the struct ``up``."""
    return packages.select(
        "organization_id",
        col("package_id").alias("source_id"),
        struct(*columns).alias("up"),
    )


def find_root_packages(links: DataFrame) -> DataFrame:
    """Return each exported package's parent, root and depth. Root and depth are null if its ancestry has a cycle."""
    parents = materialize_as_table(
        links.groupBy(PACKAGE_KEYS).agg(
            min_by("source_id", "payload_id").alias("source_id")
        )
    )
    roots = _find_chain_roots(parents).select(
        *PACKAGE_KEYS,
        col("source_id").alias("root_package_id"),
        col("hops").cast("int").alias("depth"),
    )
    return parents.withColumnRenamed("source_id", "parent_package_id").join(
        roots, PACKAGE_KEYS, "left"
    )


def _find_chain_roots(parent_links: DataFrame) -> DataFrame:
    """For single-source packages, find the first ancestor with no parent link and its distance in ``hops``."""
    active_paths = parent_links.select(
        *PACKAGE_KEYS,
        "source_id",
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    resolved_parts = []
    # Each iteration doubles the maximum resolved path length. Path lengths are contiguous, so if an
    # iteration resolves nothing, all remaining paths lead into a cycle.
    while True:
        paths_by_source = _key_by_source(
            reduce(DataFrame.union, resolved_parts, active_paths),
            "source_id",
            "hops",
            "ended",
        )
        extended_paths = materialize_as_table(
            lookup_join(active_paths, paths_by_source, _SOURCE_KEYS).select(
                *PACKAGE_KEYS,
                coalesce("up.source_id", "source_id").alias("source_id"),
                (col("hops") + zeroifnull("up.hops")).alias("hops"),
                coalesce("up.ended", lit(True)).alias("ended"),
            )
        )
        resolved_parts.append(extended_paths.filter("ended"))
        active_paths = extended_paths.filter("not ended")
        if not extended_paths.agg(bool_or("ended") & ~bool_and("ended")).first()[0]:
            return reduce(DataFrame.union, resolved_parts)


def find_tainted_packages(links: DataFrame, packages: DataFrame) -> DataFrame:
    """Return packages with a failed or missing ancestor, with the nearest one and its distance in ``hops``."""
    healthy_packages = packages.filter(
        col("state").isNull() | ~col("state").isin(FAILED_PACKAGE_STATES)
    )
    compressed_links = _compress_paths(
        materialize_as_table(links.select(*PACKAGE_KEYS, "source_id")), healthy_packages
    )
    compressed_links = materialize_as_table(
        add_match_flag(
            compressed_links,
            healthy_packages.withColumnRenamed("package_id", "source_id"),
            _SOURCE_KEYS,
            "from_sound",
        )
    )
    direct_paths = compressed_links.filter("not from_sound").select(
        *PACKAGE_KEYS, "hops", col("source_id").alias("bad_package_id")
    )
    path_parts = [materialize_as_table(_select_shortest_paths([direct_paths]))]
    frontier = path_parts[0]
    while not frontier.isEmpty():
        downstream_links = prefilter_by_keys(
            compressed_links.filter("from_sound"),
            _key_by_source(frontier, *_PATH_COLUMNS),
            _SOURCE_KEYS,
        )
        candidate_paths = lookup_join(
            downstream_links,
            _key_by_source(frontier, *_PATH_COLUMNS),
            _SOURCE_KEYS,
            "inner",
        ).select(
            *PACKAGE_KEYS,
            (col("hops") + col("up.hops")).alias("hops"),
            "up.bad_package_id",
        )
        known_paths = prefilter_by_keys(
            reduce(DataFrame.union, path_parts), candidate_paths, PACKAGE_KEYS
        )
        paths_to_compare = [
            known_paths.withColumn("is_new", lit(False)),
            candidate_paths.withColumn("is_new", lit(True)),
        ]
        frontier = materialize_as_table(
            _select_shortest_paths(paths_to_compare).filter("is_new").drop("is_new")
        )
        path_parts = (
            [*path_parts, frontier]
            if len(path_parts) < _MAX_PARTS
            else [materialize_as_table(_select_shortest_paths([*path_parts, frontier]))]
        )
    return _select_shortest_paths(path_parts).withColumn(
        "hops", col("hops").cast("int")
    )


def _compress_paths(links: DataFrame, healthy_packages: DataFrame) -> DataFrame:
    """Redirect each link past healthy single-source packages, recording the original path length in ``hops``."""
    source_counts = links.groupBy(PACKAGE_KEYS).agg(
        count("*").alias("sources"), F.min("source_id").alias("source_id")
    )
    roots = _find_chain_roots(
        source_counts.filter("sources = 1").join(
            healthy_packages, PACKAGE_KEYS, "left_semi"
        )
    )
    return lookup_join(
        links, _key_by_source(roots, "source_id", "hops"), _SOURCE_KEYS
    ).select(
        *PACKAGE_KEYS,
        coalesce("up.source_id", "source_id").alias("source_id"),
        (1 + zeroifnull("up.hops")).alias("hops"),
    )


def _select_shortest_paths(paths: list[DataFrame]) -> DataFrame:
    return first_per_key(reduce(DataFrame.union, paths), PACKAGE_KEYS, _PATH_COLUMNS)
