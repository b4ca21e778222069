"""Timeout alerts for jobs that stay inactive in a state for longer than its time limit.

A late row can fill a gap that was already reported, so alerts are recomputed from each job's history.
To keep that history small, rows are grouped into spans, tumbling windows no longer than the shortest limit. Only
a span's last row can time out, so just its first and last rows are stored. Each job's history is therefore
bounded by elapsed time rather than log volume. A batch reads only spans at or after its own earliest, which lets
Parquet skip all older files, and upserts only the alerts that changed.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, timestamp_micros, unix_micros

from jobflow import states
from jobflow.functions.columns import map_value, named_struct
from jobflow.functions.times import epoch_micros, add_micros, window_start
from jobflow.operators.keyed import prefilter_by_keys
from jobflow.operators.state_log import log_entry
from jobflow.plans.watchdogs import MAX_RUNNING_AGE, MAX_UPLOADING_AGE
from jobflow.plans.writes import upsert_changed_rows
from jobflow.sources.store import Change, Store
from jobflow.streaming.runner import StreamRun

SILENCES = "silences"
ACTIVITY_SPANS = "activity_spans"
TIME_LIMITS = MappingProxyType(
    {states.UPLOADING: MAX_UPLOADING_AGE, states.RUNNING: MAX_RUNNING_AGE}
)

_KEY = ["job_id", "sent_at"]
_CLOCK_KEY = "timeout clock"


def watch_timeouts(
    run: StreamRun,
    job_state: DataFrame,
    until: datetime | None = None,
    limits: Mapping[str, timedelta] = TIME_LIMITS,
) -> None:
    """Maintain the ``silences`` table of inactivity gaps, marking each ``alerted`` once the clock reaches its deadline.

    The event-time clock is the maximum ``sent_at`` seen. It is capped at ``until`` and advanced to it when the run ends.
    Without ``until`` it is capped at the current time, so that one future-dated row cannot time out every job.
    A continuous run also advances the clock to its cap whenever the stream is idle.
    """

    def get_max_clock_micros() -> int:
        return epoch_micros(until or datetime.now(UTC))

    run.each_batch(
        job_state,
        lambda change, batch: _process_batch(
            change, batch, get_max_clock_micros(), limits
        ),
        when_idle=lambda change: _advance_clock(change, get_max_clock_micros()),
    )
    if until:
        with run.store.change() as change:
            _advance_clock(change, get_max_clock_micros())


def alerts(store: Store) -> DataFrame:
    """Return the alerts that have been raised and not retracted."""
    return store.read(SILENCES).filter("alerted").drop("alerted", "next_sent_at")


def _advance_clock(change: Change, clock_micros: int) -> None:
    """Advance the clock and raise the alerts due by ``clock_micros``. This is a no-op if none are due."""
    if change.before.has(SILENCES):
        due_alerts = _mark_due_alerts(change.before.read(SILENCES), clock_micros)
        if not due_alerts.isEmpty():
            change.advance(_CLOCK_KEY, clock_micros)
            change.upsert(SILENCES, due_alerts, _KEY)


def _process_batch(
    change: Change,
    batch: DataFrame,
    max_clock_micros: int,
    limits: Mapping[str, timedelta],
) -> None:
    span = window_start("sent_at", int(min(limits.values()).total_seconds())).alias(
        "span"
    )
    aggregated = batch.groupBy("job_id", span).agg(
        F.min(log_entry()).alias("first"), F.max(log_entry()).alias("last")
    )
    spans = change.append(
        ACTIVITY_SPANS, aggregated.sortWithinPartitions("span")
    ).result()
    min_span_micros, max_event_micros = spans.agg(
        unix_micros(F.min("span")), unix_micros(F.max("last.sent_at"))
    ).first()
    if max_event_micros is not None:
        change.advance(_CLOCK_KEY, min(max_event_micros, max_clock_micros))
    cutoff = timestamp_micros(lit(min_span_micros).cast("bigint"))
    clock_micros = change.progress.get(_CLOCK_KEY)

    def filter_to_batch_jobs(df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, spans, "job_id").join(spans, "job_id", "left_semi")

    def evaluate_timeouts(history: DataFrame) -> DataFrame:
        return _find_silences(history, limits).withColumn(
            "alerted", _is_due(clock_micros)
        )

    # New rows only shorten gaps, so a gap that starts before the cutoff can change only if it crosses the cutoff.
    stored_gaps = change.before.read_or_empty(SILENCES, like=evaluate_timeouts(spans))
    affected_gaps = filter_to_batch_jobs(
        stored_gaps.filter(
            col("next_sent_at").isNull() | (col("next_sent_at") >= cutoff)
        )
    )
    entry = named_struct(
        sent_at=col("sent_at"),
        created_at=col("sent_at"),
        id=lit(""),
        state=col("state"),
    )
    boundary_spans = affected_gaps.filter(col("sent_at") < cutoff).select(
        "job_id", span, entry, entry
    )
    recent_spans = filter_to_batch_jobs(
        change.before.read_or_empty(ACTIVITY_SPANS, like=spans).filter(
            col("span") >= cutoff
        )
    )
    due_alerts = _mark_due_alerts(stored_gaps, clock_micros).join(
        affected_gaps, _KEY, "left_anti"
    )
    upsert_changed_rows(
        change,
        SILENCES,
        affected_gaps,
        evaluate_timeouts(spans.union(recent_spans).union(boundary_spans)).unionByName(
            due_alerts
        ),
        _KEY,
    )


def _find_silences(spans: DataFrame, limits: Mapping[str, timedelta]) -> DataFrame:
    """Return the state entries that have a deadline and are not followed by another entry by that deadline."""
    limit_micros = {
        state: limit // timedelta(microseconds=1) for state, limit in limits.items()
    }
    return (
        spans.groupBy("job_id", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "next", lead("first").over(Window.partitionBy("job_id").orderBy("span"))
        )
        .withColumn(
            "deadline",
            add_micros("last.sent_at", map_value(col("last.state"), limit_micros)),
        )
        .filter(
            col("deadline").isNotNull()
            & (col("next").isNull() | (col("next.sent_at") > col("deadline")))
        )
        .withColumns(
            {"next_state": col("next.state"), "next_sent_at": col("next.sent_at")}
        )
        .select(
            "job_id",
            "last.sent_at",
            "last.state",
            "deadline",
            "next_state",
            "next_sent_at",
        )
    )


def _is_due(clock_micros: int | None) -> Column:
    return col("deadline") <= timestamp_micros(lit(clock_micros).cast("bigint"))


def _mark_due_alerts(gaps: DataFrame, clock_micros: int | None) -> DataFrame:
    return gaps.filter(~col("alerted") & _is_due(clock_micros)).withColumn(
        "alerted", lit(True)
    )
