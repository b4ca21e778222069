"""Metrics for job state transitions over time and for state log ingestion lag."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from jobflow import states
from jobflow.functions.times import (
    MICROS_PER_SECOND,
    elapsed_seconds,
    micros_between,
    seconds_between,
    total_seconds,
    utc_day,
    utc_midnight,
)
from jobflow.operators import ordered
from jobflow.operators.state_log import (
    LOG_ORDER,
    keyed_by_job_id,
    first_sent,
    log_entry,
)


def phase_durations(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return the wait, startup, run and total durations of each job's first attempt."""
    milestones = job_state.groupBy("job_id").agg(
        F.min("sent_at").alias("began"),
        first_sent(states.AVAILABLE).alias("available"),
        first_sent(states.SUBMITTED).alias("submitted"),
        first_sent(states.RUNNING).alias("running"),
        first_sent(*states.ENDED).alias("ended"),
    )
    return milestones.join(keyed_by_job_id(jobs), "job_id").select(
        "job_id",
        "organization_id",
        elapsed_seconds("available", "submitted").alias("wait_seconds"),
        elapsed_seconds("submitted", "running").alias("startup_seconds"),
        elapsed_seconds("running", "ended").alias("run_seconds"),
        elapsed_seconds("began", "ended").alias("total_seconds"),
    )


def transition_matrix(job_state: DataFrame) -> DataFrame:
    """Return the transition count, job count, and mean and max duration for each pair of consecutive states."""
    with_next = ordered.with_window_measures_from_table(
        job_state, ["job_id"], LOG_ORDER, next=ordered.next_row("state", "sent_at")
    )
    micros = micros_between("sent_at", "next.sent_at")
    per_job = (
        with_next.filter(col("next").isNotNull())
        .groupBy(
            col("state").alias("from_state"),
            col("next.state").alias("to_state"),
            "job_id",
        )
        .agg(
            F.count("*").alias("transitions"),
            F.sum(micros).alias("micros"),
            F.max(micros).alias("longest"),
        )
    )
    return per_job.groupBy("from_state", "to_state").agg(
        F.sum("transitions").alias("transitions"),
        F.count("*").alias("job_count"),
        (total_seconds(col("micros")) / F.sum("transitions")).alias("mean_seconds"),
        (F.max("longest") / MICROS_PER_SECOND).alias("max_seconds"),
    )


def daily_state_counts(
    jobs: DataFrame, job_state: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count unfinished jobs by day, organization and end-of-day state."""
    end_exclusive = date_add(lit(last_day), 1)
    # Earlier history is rolled into the first day, so a job has at most one row per reported day.
    end_of_day_states = (
        job_state.filter(col("sent_at") < utc_midnight(end_exclusive))
        .groupBy("job_id", greatest(utc_day("sent_at"), lit(first_day)).alias("since"))
        .agg(F.max(log_entry())["state"].alias("state"))
        .withColumn(
            "until", lead("since").over(Window.partitionBy("job_id").orderBy("since"))
        )
    )
    state_intervals = (
        end_of_day_states.filter(col("state").isin(states.UNFINISHED))
        .join(keyed_by_job_id(jobs), "job_id")
        .groupBy(
            "organization_id",
            "state",
            "since",
            coalesce("until", end_exclusive).alias("until"),
        )
        .count()
    )
    return (
        state_intervals.withColumn(
            "report_day", explode(sequence("since", date_sub("until", 1)))
        )
        .groupBy("report_day", "organization_id", "state")
        .agg(F.sum("count").alias("job_count"))
    )


def late_arrival_counts(
    job_state: DataFrame, late_after_seconds: float = 60
) -> DataFrame:
    """Count late rows and out-of-order rows (stored after a later-sent row of the same job) per day and state."""
    # Rows that tie on both timestamps can sort in any order, so a hash of the ID is a sufficient, smaller tiebreaker.
    state_rows = job_state.withColumn("id", xxhash64("id"))
    has_created_at = col("created_at").isNotNull()
    # Rows with the same created_at sort by sent_at, so they are never out of order relative to each other.
    with_running_max = ordered.with_window_measures_from_table(
        state_rows,
        ["job_id"],
        ["created_at", "sent_at", "id"],
        newest=ordered.max_before(when(has_created_at, col("sent_at"))),
    )
    lag = seconds_between("sent_at", "created_at")
    return with_running_max.groupBy(
        utc_day("sent_at").alias("report_day"), "state"
    ).agg(
        F.count("*").alias("row_count"),
        count_if(~has_created_at).alias("unstamped_rows"),
        count_if(lag > late_after_seconds).alias("late_rows"),
        count_if(col("newest") > col("sent_at")).alias("out_of_order_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def outcome_probabilities(job_state: DataFrame) -> DataFrame:
    """Estimate each end state's probability from each unfinished state, modeling past transitions as a Markov chain."""
    with_previous = ordered.with_window_measures_from_table(
        job_state.filter(col("state").isin(states.ALL)),
        ["job_id"],
        LOG_ORDER,
        previous=ordered.previous_row("state"),
        had_ended=ordered.max_before(col("state").isin(states.ENDED)),
    )
    transitions = with_previous.filter(
        ~col("had_ended") & (col("previous.state") != col("state"))
    )
    # Safe to collect: there is at most one row per pair of the eleven states.
    counts = transitions.groupBy("previous.state", "state").count().collect()
    return job_state.sparkSession.createDataFrame(_absorption_probabilities(counts))


def _absorption_probabilities(
    transition_counts: list[tuple[str, str, int]],
) -> pa.Table:
    state_index = {state: i for i, state in enumerate(states.ALL)}
    count_matrix = np.zeros((len(state_index), len(state_index)))
    for from_state, to_state, count in transition_counts:
        count_matrix[state_index[from_state], state_index[to_state]] = count
    has_outgoing = count_matrix.any(axis=1)
    # States with no outgoing transitions are absorbing. Squaring 64 times covers paths of up to 2**64
    # transitions and, unlike solving the linear system, also handles cycles with no exit.
    probabilities = count_matrix + np.diag(~has_outgoing)
    for _ in range(64):
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        probabilities = probabilities @ probabilities
    rows = [
        {
            "state": state,
            "end_state": end_state,
            "probability": min(
                1.0, probabilities[state_index[state], state_index[end_state]]
            ),
        }
        for state in states.UNFINISHED
        if has_outgoing[state_index[state]]
        for end_state in states.ENDED
    ]
    schema = pa.schema(
        {"state": pa.string(), "end_state": pa.string(), "probability": pa.float64()}
    )
    return pa.Table.from_pylist(rows, schema)
