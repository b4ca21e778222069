"""As-of joins and interval lookups over the ordering column ``at``.

A hot key may have many rows and many changes, so both functions avoid a many-to-many join between them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from jobflow.operators import ordered
from jobflow.operators.keyed import lookup_join
from jobflow.sources.scratch import materialize, materialize_with_count


def join_as_of(
    df: DataFrame, changes: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest preceding change with the same key, or null if there is none."""
    timeline = df.select(*keys, "at", struct("*").alias("_row")).unionByName(
        changes.select(*keys, "at", struct("at", value_col).alias("_change")),
        allowMissingColumns=True,
    )
    with_latest = ordered.with_window_measures(
        timeline, keys, ["at"], _latest=ordered.max_before(col("_change"))
    )
    return with_latest.filter(col("_row").isNotNull()).select(
        "_row.*", col("_latest")[value_col].alias(value_col)
    )


def max_over_active_intervals(
    points: DataFrame, intervals: DataFrame, keys: list[str]
) -> DataFrame:
    """For each ``at`` in ``points``, return the maximum ``value`` of the same-key intervals that contain it.

    Points outside every interval are omitted. An interval runs from ``since`` to ``until``; null means unbounded.
    As in a segment tree, points are numbered from 1 and each interval is decomposed into aligned blocks of
    1, 2, 4, ... points. A point belongs to exactly one block of each size.
    """
    intervals = materialize(
        intervals.groupBy(*keys, "since", "until").agg(F.max("value").alias("value"))
    )
    endpoints = intervals.select(
        *keys, explode(array_compact(array("since", "until"))).alias("at")
    ).distinct()
    timeline = points.select(*keys, "at", lit(1).alias("is_point")).union(
        endpoints.withColumn("is_point", lit(0))
    )
    numbered, row_count = materialize_with_count(
        ordered.with_window_measures(
            timeline, keys, ["at"], number=ordered.running_total(col("is_point"))
        )
    )
    for bound_col, default_index in (
        ("since", 1),
        ("until", 2 ** row_count.bit_length()),
    ):
        next_points = numbered.select(
            *keys, col("at").alias(bound_col), (col("number") + 1).alias("next")
        )
        intervals = (
            lookup_join(intervals, next_points, [*keys, bound_col])
            .withColumn(bound_col, coalesce("next", lit(default_index)))
            .drop("next")
        )

    block_sizes = explode(
        lit([2**level for level in range(row_count.bit_length() + 1)])
    )
    first_block = expr("(since + size - 1) div size")
    last_block = expr("until div size - 1")
    unpaired_blocks = array_compact(
        array(
            when(first_block % 2 == 1, first_block),
            when(last_block % 2 == 0, last_block),
        )
    )
    block_maxima = (
        intervals.withColumn("size", block_sizes)
        .filter(first_block <= last_block)
        .withColumn("block", explode(unpaired_blocks))
        .groupBy(*keys, "size", "block")
        .agg(F.max("value").alias("value"))
    )
    point_blocks = (
        numbered.filter("is_point = 1")
        .withColumn("size", block_sizes)
        .withColumn("block", expr("number div size"))
    )
    matches = lookup_join(
        point_blocks.filter("block > 0"),
        block_maxima,
        [*keys, "size", "block"],
        "inner",
    )
    return matches.groupBy("at").agg(F.max("value").alias("value"))
