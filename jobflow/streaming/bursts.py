"""Sessionize each user's job requests into bursts, updating them when a late request extends or merges them.

Requests are pre-aggregated per job and span, a tumbling window as long as the session gap. A user's requests in one
span always belong to one burst, so sessionization runs over spans, whose count is bounded by elapsed time rather
than request volume. Each batch recomputes only the bursts it can affect and writes only those that changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from jobflow.functions.times import (
    MICROS_PER_SECOND,
    add_micros,
    seconds_between,
    window_start,
)
from jobflow.operators.keyed import USER_KEYS, lookup_join, prefilter_by_keys
from jobflow.operators.requests import validate_create_requests
from jobflow.plans.writes import upsert_changed_rows
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Change
from jobflow.streaming.runner import StreamRun

BURSTS = "bursts"
REQUEST_SPANS = "request_spans"

_KEY = [*USER_KEYS, "started_at"]


def track_bursts(
    run: StreamRun, requests: DataFrame, gap: timedelta = timedelta(minutes=10)
) -> None:
    """Maintain the ``bursts`` table. A request more than ``gap`` after the previous one starts a new burst."""
    run.each_batch(
        requests,
        lambda change, batch: _update_bursts(change, batch, int(gap.total_seconds())),
    )


def _update_bursts(change: Change, batch: DataFrame, gap_seconds: int) -> None:
    aggregated = (
        validate_create_requests(batch)
        .filter(col("rejection").isNull())
        .groupBy(
            *USER_KEYS, window_start("received_at", gap_seconds).alias("span"), "job_id"
        )
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            count("*").alias("requests"),
        )
    )
    spans = change.append(
        REQUEST_SPANS, aggregated.sortWithinPartitions("span")
    ).result()
    if not change.before.has(BURSTS):
        change.append(BURSTS, _aggregate_bursts(spans, gap_seconds))
        return
    burst_cutoffs = spans.groupBy(USER_KEYS).agg(
        add_micros(F.min("first"), -gap_seconds * MICROS_PER_SECOND).alias("horizon")
    )
    affected_bursts = materialize(
        _filter_from_horizon(change.before.read(BURSTS), "ended_at", burst_cutoffs)
    )
    span_cutoffs = affected_bursts.groupBy(USER_KEYS).agg(
        F.min("started_at").alias("horizon")
    )
    history = _filter_from_horizon(
        change.before.read(REQUEST_SPANS), "first", span_cutoffs
    )
    upsert_changed_rows(
        change,
        BURSTS,
        affected_bursts,
        _aggregate_bursts(spans.unionByName(history), gap_seconds),
        _KEY,
    )


def _filter_from_horizon(
    df: DataFrame, time_column: str, cutoffs: DataFrame
) -> DataFrame:
    """Return the rows at or after their user's ``horizon`` cutoff. Pushing down the minimum lets Parquet skip files."""
    min_cutoff = cutoffs.agg(unix_micros(F.min("horizon"))).first()[0]
    recent = prefilter_by_keys(
        df.filter(col(time_column) >= timestamp_micros(lit(min_cutoff).cast("bigint"))),
        cutoffs,
        USER_KEYS,
    )
    return (
        lookup_join(recent, cutoffs, USER_KEYS, "inner")
        .filter(col(time_column) >= col("horizon"))
        .drop("horizon")
    )


def _aggregate_bursts(spans: DataFrame, gap_seconds: int) -> DataFrame:
    user_window = Window.partitionBy(USER_KEYS).orderBy("span")
    is_within_gap = (
        seconds_between(lag("last").over(user_window), "first") <= gap_seconds
    )
    burst_starts = (
        spans.groupBy(*USER_KEYS, "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(is_within_gap, None).otherwise(col("first")))
        .select(
            *USER_KEYS, "span", F.max("opening").over(user_window).alias("started_at")
        )
    )
    return (
        lookup_join(spans, burst_starts, [*USER_KEYS, "span"], "inner")
        .groupBy(_KEY)
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("requests").alias("request_count"),
            count_distinct("job_id").alias("job_count"),
        )
    )
