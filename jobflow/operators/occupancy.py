"""Measure job concurrency with a sweep line over start and end events instead of a pairwise self-join."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from jobflow import states
from jobflow.functions.times import (
    timestamp_literal,
    micros_between,
    add_micros,
    total_seconds,
    utc_day,
    utc_midnight,
)
from jobflow.operators import ordered
from jobflow.operators.keyed import PACKAGE_KEYS, lookup_join
from jobflow.operators.payloads import with_stored_package_id
from jobflow.operators.state_log import LOG_ORDER, keyed_by_job_id


def _in_flight_flags(job_state: DataFrame, until: Column) -> DataFrame:
    in_flight_flag = col("state").isin(states.IN_FLIGHT).cast("int")
    return job_state.filter(col("sent_at") < until).select(
        "job_id", *LOG_ORDER, in_flight_flag.alias("moving")
    )


def _concurrency_intervals(
    job_groups: DataFrame, job_state: DataFrame, group_keys: list[str], until: datetime
) -> DataFrame:
    """Return each group's intervals of constant concurrency (``jobs``), with start time and duration in microseconds."""
    flags = ordered.with_window_measures_from_table(
        _in_flight_flags(job_state, timestamp_literal(until)),
        ["job_id"],
        LOG_ORDER,
        previous=ordered.previous_row("moving"),
    )
    transitions = flags.select(
        "job_id",
        "sent_at",
        (col("moving") - zeroifnull("previous.moving")).alias("step"),
    ).filter(col("step") != 0)
    # Summing per timestamp cancels out zero-length intervals and simultaneous starts and ends.
    deltas = (
        lookup_join(
            transitions, job_groups.select("job_id", *group_keys), "job_id", "inner"
        )
        .groupBy(*group_keys, col("sent_at").alias("since"))
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    concurrency = ordered.with_window_measures(
        deltas,
        group_keys,
        ["since"],
        jobs=ordered.running_total(col("step")),
        next=ordered.next_row("since"),
    )
    return concurrency.withColumn(
        "micros",
        micros_between("since", coalesce("next.since", timestamp_literal(until))),
    )


def peak_concurrency(
    jobs: DataFrame, job_state: DataFrame, quotas: DataFrame, until: datetime
) -> DataFrame:
    """Return each organization's peak concurrency, when it was first reached, and time over its current quota."""
    concurrency_levels = (
        _concurrency_intervals(
            keyed_by_job_id(jobs), job_state, ["organization_id"], until
        )
        .groupBy("organization_id", "jobs")
        .agg(F.min("since").alias("since"), F.sum("micros").alias("micros"))
    )
    is_over_quota = col("jobs") > greatest("slots_allowed", lit(0))
    micros_over_quota = when(
        col("slots_allowed").isNotNull(),
        when(is_over_quota, col("micros")).otherwise(0),
    )
    return (
        lookup_join(concurrency_levels, quotas, "organization_id")
        .groupBy("organization_id")
        .agg(
            F.max("jobs").alias("peak_jobs"),
            max_by("since", "jobs").alias("peak_at"),
            F.max("slots_allowed").alias("slots_allowed"),
            total_seconds(micros_over_quota).alias("seconds_over_quota"),
        )
    )


def package_overlaps(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, until: datetime
) -> DataFrame:
    """Return the first overlap time, peak concurrency and total overlap duration of packages with concurrent jobs."""
    return (
        _concurrency_intervals(
            with_stored_package_id(keyed_by_job_id(jobs), payloads),
            job_state,
            PACKAGE_KEYS,
            until,
        )
        .filter(col("jobs") > 1)
        .groupBy(PACKAGE_KEYS)
        .agg(
            F.min("since").alias("first_overlap_at"),
            F.max("jobs").alias("peak_jobs"),
            total_seconds(col("micros")).alias("overlap_seconds"),
        )
    )


def daily_slot_usage(
    jobs: DataFrame, job_state: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the total in-flight time and number of in-flight jobs per organization and UTC day."""
    range_start = utc_midnight(lit(first_day))
    range_end = utc_midnight(date_add(lit(last_day), 1))
    intervals = (
        ordered.with_window_measures_from_table(
            _in_flight_flags(job_state, range_end),
            ["job_id"],
            LOG_ORDER,
            next=ordered.next_row("sent_at"),
        )
        .filter(col("moving") == 1)
        .withColumns(
            {
                "start": greatest("sent_at", range_start),
                "end": coalesce("next.sent_at", range_end),
            }
        )
        .filter(col("start") < col("end"))
    )
    epoch_days = sequence(
        unix_date(utc_day("start")), unix_date(utc_day(add_micros("end", -1)))
    )
    daily_micros = micros_between(
        greatest("start", utc_midnight("report_day")),
        least("end", utc_midnight(date_add("report_day", 1))),
    )
    return (
        intervals.withColumn("day_number", explode(epoch_days))
        .withColumn("report_day", date_from_unix_date("day_number"))
        .groupBy("job_id", "report_day")
        .agg(F.sum(daily_micros).alias("micros"))
        .join(keyed_by_job_id(jobs), "job_id")
        .groupBy("organization_id", "report_day")
        .agg(
            total_seconds(col("micros")).alias("slot_seconds"),
            count("*").alias("job_count"),
        )
    )
