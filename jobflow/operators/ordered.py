"""Skew-tolerant window functions over ordered groups of any size.

A plain window sends a whole group to one task, which fails when a restarting job or a large
organization has a third of the rows. ``with_window_measures`` splits large groups into slices at sampled
boundaries, evaluates the window within each slice, and then merges in the contribution of the other
slices from a summary of one row per slice. Sampling only affects partitioning; results are exact.
Boundaries use the full sort key, so even rows with the same timestamp can be split.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from jobflow.functions.columns import evaluate_once, named_struct
from jobflow.sources.scratch import materialize, materialize_with_count

SLICE_ROWS_SETTING = "spark.jobflow.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
# Past this limit slices grow in size instead, which bounds the boundary array and the broadcast summary.
MAX_SLICES = 50_000

_GROUP = "_group"
_SLICE = "_slice"


class _WindowSpecs:
    """Window specs for the given partition and order columns."""

    def __init__(self, partition_cols: list[str], order_cols: list[str]):
        self.forward = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        self.before = self.forward.rowsBetween(Window.unboundedPreceding, -1)
        # Spark evaluates an unbounded following frame in quadratic time, so reverse the sort order instead.
        descending_window = Window.partitionBy(*partition_cols).orderBy(
            *[desc(name) for name in order_cols]
        )
        self.after = descending_window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the preceding or following rows.

    ``look`` applies the window function, once within the slice and once across the slice summaries.
    ``summarize`` aggregates a slice, given its values and their sort keys. ``combine`` merges the
    within-slice and cross-slice results.
    """

    value: Column
    look: Callable[[Column, _WindowSpecs], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_total(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        value,
        look=lambda values, windows: F.sum(values).over(windows.before),
        summarize=lambda values, _: F.sum(values),
        combine=lambda within_slice, cross_slice: value
        + zeroifnull(within_slice)
        + zeroifnull(cross_slice),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return running_total(lit(1))


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum ``value`` over the preceding rows."""
    return WindowMeasure(
        value,
        look=lambda values, windows: F.max(values).over(windows.before),
        summarize=lambda values, _: F.max(values),
        combine=greatest,
    )


def min_before(value: Column) -> WindowMeasure:
    """Return a measure for the minimum ``value`` over the preceding rows."""
    return WindowMeasure(
        value,
        look=lambda values, windows: F.min(values).over(windows.before),
        summarize=lambda values, _: F.min(values),
        combine=least,
    )


def min_after(value: Column) -> WindowMeasure:
    """Return a measure for the minimum ``value`` over the following rows."""
    return WindowMeasure(
        value,
        look=lambda values, windows: F.min(values).over(windows.after),
        summarize=lambda values, _: F.min(values),
        combine=least,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the next row's ``columns``; null for the last row."""
    return WindowMeasure(
        struct(*columns),
        look=lambda values, windows: lead(values).over(windows.forward),
        summarize=min_by,
        combine=coalesce,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the previous row's ``columns``; null for the first row."""
    return WindowMeasure(
        struct(*columns),
        look=lambda values, windows: lag(values).over(windows.forward),
        summarize=max_by,
        combine=coalesce,
    )


def with_window_measures(
    df: DataFrame, keys: list[str], order_cols: list[str], /, **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and ordered by ``order_cols``.

    The order is ascending with nulls first and must be unique within a group. The input is computed once
    and materialized in the shared scratch directory.
    """
    materialized_df, row_count = materialize_with_count(df)
    return _compute_window_measures(
        materialized_df, row_count, keys, order_cols, measures
    )


def with_window_measures_from_table(
    df: DataFrame, keys: list[str], order_cols: list[str], /, **measures: WindowMeasure
) -> DataFrame:
    """Like ``with_window_measures``, for a direct table read that is cheaper to rescan than to materialize."""
    return _compute_window_measures(df, df.count(), keys, order_cols, measures)


def with_window_measures_bounded(
    df: DataFrame,
    at_most: int,
    keys: list[str],
    order_cols: list[str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``with_window_measures``, but skip materializing and counting if ``at_most`` rows are too few to split."""
    if _slice_count(df, at_most) < 2:
        return _compute_window_measures(df, at_most, keys, order_cols, measures)
    return with_window_measures(df, keys, order_cols, **measures)


def with_global_row_number(
    df: DataFrame, order_cols: list[str], output_col: str, at_most: int = sys.maxsize
) -> DataFrame:
    """Add a 1-based row number over the whole DataFrame as ``output_col``."""
    single_group_df = df.withColumn("_all", lit(0))
    return with_window_measures_bounded(
        single_group_df, at_most, ["_all"], order_cols, **{output_col: row_number()}
    ).drop("_all")


def _slice_count(df: DataFrame, row_count: int) -> int:
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    return min(row_count // rows_per_slice, MAX_SLICES)


def _compute_window_measures(
    df: DataFrame,
    row_count: int,
    keys: list[str],
    order_cols: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    sliced_df = _split_into_slices(df, row_count, keys, order_cols)
    if sliced_df is None:
        windows = _WindowSpecs(keys, order_cols)
        return df.withColumns(
            {
                name: measure.combine(measure.look(measure.value, windows), lit(None))
                for name, measure in measures.items()
            }
        )

    slice_windows = _WindowSpecs([*keys, _SLICE], order_cols)
    summary_windows = _WindowSpecs(keys, [_SLICE])
    summaries = (
        sliced_df.filter("_is_long")
        .groupBy(_SLICE, *keys)
        .agg(
            *[
                measure.summarize(measure.value, struct(*order_cols)).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    within_slice = named_struct(
        **{
            name: measure.look(measure.value, slice_windows)
            for name, measure in measures.items()
        }
    )
    cross_slice = named_struct(
        **{
            name: measure.look(col(name), summary_windows)
            for name, measure in measures.items()
        }
    )
    combined = {
        name: measure.combine(col("_near")[name], col("_far")[name])
        for name, measure in measures.items()
    }
    return (
        sliced_df.withColumn("_near", within_slice)
        .join(
            broadcast(summaries.select(_SLICE, cross_slice.alias("_far"))),
            _SLICE,
            "left",
        )
        .withColumns(combined)
        .drop(_SLICE, "_is_long", "_near", "_far")
    )


def _split_into_slices(
    df: DataFrame, row_count: int, keys: list[str], order_cols: list[str]
) -> DataFrame | None:
    """Return the rows with their slice ids, or None if no group is large enough to need splitting."""
    slice_count = _slice_count(df, row_count)
    if slice_count < 2:
        return None
    keyed_df = df.withColumns({_GROUP: struct(*keys), "_position": struct(*order_cols)})
    boundaries = materialize(
        keyed_df.sample(fraction=slice_count / row_count, seed=0)
        .groupBy(_GROUP)
        .agg(collect_set(struct(_GROUP, "_position")).alias("cuts"))
        .filter(size("cuts") > 1)
        .agg(
            sort_array(flatten(collect_list("cuts"))).alias("cuts"),
            F.max(size("cuts")).alias("most"),
        )
    )
    max_boundaries = boundaries.select("most").first()[0]
    return (
        _assign_slice_ids(keyed_df, boundaries, max_boundaries).select(
            *df.columns, "_is_long", _SLICE
        )
        if max_boundaries
        else None
    )


def _assign_slice_ids(
    keyed_df: DataFrame, boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add each row's slice id, the index of the slice's lower boundary; null in groups that are not split.

    ``boundaries`` is one row with the sorted array of all boundaries. Rows before a group's first
    boundary are assigned to its first slice.
    """
    large_groups = (
        boundaries.select(posexplode(col("cuts")[_GROUP]).alias("index", _GROUP))
        .groupBy(_GROUP)
        .agg(F.min("index").alias("_cut"), F.max("index").alias("_last_cut"))
    )
    boundary_keys = boundaries.select(col("cuts")["_position"]).scalar()
    search_df = keyed_df.join(broadcast(large_groups), _GROUP, "left")
    # Binary search over the boundaries, resolving one bit of the index per projection.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = col("_cut") + 2**bit
        should_advance = when(
            probe_index <= col("_last_cut"),
            get(boundary_keys, probe_index) <= col("_position"),
        )
        search_df = search_df.withColumn(
            "_cut", when(should_advance, probe_index).otherwise(col("_cut"))
        )
    is_large_group = col("_last_cut").isNotNull().alias("_is_long")
    return search_df.select("*", is_large_group, evaluate_once(**{_SLICE: col("_cut")}))
