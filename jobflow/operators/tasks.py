"""Reconcile the container task listing against jobs, in both directions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from jobflow import states
from jobflow.functions.columns import all_not_null, evaluate_once, first_match
from jobflow.functions.identifiers import as_integer, as_uuid
from jobflow.functions.tasks import (
    JOB_ID_ENV_VAR,
    PAYLOAD_ID_ENV_VAR,
    get_env_values,
    flatten_environment,
    valid_task_or_null,
)
from jobflow.functions.times import timestamp_literal
from jobflow.operators import ordered
from jobflow.operators.job_views import get_jobs_in_states
from jobflow.operators.keyed import (
    PACKAGE_KEYS,
    add_match_flag,
    last_per_key,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.payloads import APPEND, with_payload
from jobflow.operators.state_log import (
    keyed_by_job_id,
    build_job_lookup,
    log_entry,
    subset_with_current_state,
    with_current_state,
)
from jobflow.sources.scratch import materialize

# The ``started_by`` value of tasks launched by this service, and the task limit per cluster.
OWNER = "scheduler"
MAX_TASKS_PER_CLUSTER = 70


def _is_scheduler_task() -> Column:
    return col("started_by") == OWNER


def _is_running() -> Column:
    return col("desired_status") == "RUNNING"


def _is_stopped() -> Column:
    return col("desired_status").eqNullSafe("STOPPED")


def _scheduler_tasks_before(tasks: DataFrame, cutoff: datetime) -> DataFrame:
    return tasks.filter(
        _is_scheduler_task()
        & (col("created_at") < timestamp_literal(cutoff))
        & all_not_null("task_arn", "cluster_arn")
    )


def _tasks_with_job_id(tasks: DataFrame) -> DataFrame:
    """Return tasks whose first job ID environment value is a UUID, adding it as ``job_id``."""
    env_values = get_env_values(flatten_environment(col("overrides")), JOB_ID_ENV_VAR)
    with_first_entry = tasks.select("*", evaluate_once(first_entry=get(env_values, 0)))
    return with_first_entry.withColumn("job_id", as_uuid(col("first_entry"))).filter(
        col("job_id").isNotNull()
    )


def _live_tasks(tasks: DataFrame) -> DataFrame:
    return _tasks_with_job_id(
        tasks.filter(_is_scheduler_task() & _is_running() & col("task_arn").isNotNull())
    )


def _with_job_and_payload_ids(tasks: DataFrame) -> DataFrame:
    """Add ``job_id`` and ``payload_id``, identified by value format rather than environment variable name.

    ``job_id`` is set only if the task has at most two such values and exactly one of them is a UUID.
    """
    env_values = get_env_values(
        flatten_environment(col("overrides")), JOB_ID_ENV_VAR, PAYLOAD_ID_ENV_VAR
    )
    uuids = transform("entries", as_uuid)
    integers = transform("entries", as_integer)
    parsed = tasks.withColumn("entries", env_values).select(
        "*", evaluate_once(uuids=array_compact(uuids), payload_id=array_min(integers))
    )
    is_identifiable = (size("entries") <= 2) & (size("uuids") == 1)
    return parsed.withColumn("job_id", when(is_identifiable, get("uuids", 0)))


def cluster_capacity(
    tasks: DataFrame, max_tasks: int = MAX_TASKS_PER_CLUSTER
) -> DataFrame:
    """Return each cluster's running task count, how many of those this service started, and its spare capacity."""
    distinct_tasks = (
        tasks.filter(col("cluster_arn").isNotNull())
        .groupBy(
            "cluster_arn", when(_is_running(), col("task_arn")).alias("running_task")
        )
        .agg(bool_or(_is_scheduler_task()).alias("own"))
    )
    clusters = distinct_tasks.groupBy("cluster_arn").agg(
        count("running_task").alias("running_tasks"),
        count(when(col("own"), col("running_task"))).alias("own_tasks"),
    )
    return clusters.withColumn(
        "spare_tasks", greatest(max_tasks - col("running_tasks"), lit(0))
    )


def open_in_flight_jobs(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return incomplete in-flight jobs, i.e. those that need or occupy a cluster slot."""
    open_jobs = subset_with_current_state(jobs.filter(~col("completed")), job_state)
    return open_jobs.filter(col("state").isin(states.IN_FLIGHT)).select(
        "job_id",
        "organization_id",
        "payload_id",
        "task_id",
        "state",
        "state_sent_at",
        "last_stored_at",
    )


def jobs_awaiting_launch(
    in_flight_jobs: DataFrame, job_state: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Filter ``open_in_flight_jobs`` to SUBMITTED jobs with no evidence of a launch, adding their ``submission`` time.

    A submission is a job's trailing sequence of SUBMITTED rows, of any length. The first row records the
    scheduler's pick, and a later one confirms the launch if the job has a task.
    """
    submitted = in_flight_jobs.filter(col("state") == states.SUBMITTED).drop("state")
    submitted = submitted.join(
        _live_tasks(tasks).select("job_id").distinct(), "job_id", "left_anti"
    )
    state_rows = lookup_join(
        prefilter_by_keys(job_state, submitted, "job_id"),
        submitted,
        "job_id",
        "left_semi",
    )
    last_non_submitted = (
        state_rows.filter(col("state") != states.SUBMITTED)
        .groupBy("job_id")
        .agg(F.max(log_entry()).alias("last_break"))
    )
    submissions = (
        lookup_join(state_rows, last_non_submitted, "job_id")
        .filter(col("last_break").isNull() | (log_entry() > col("last_break")))
        .groupBy("job_id")
        .agg(F.min("sent_at").alias("submission"))
    )
    is_confirmed = (col("state_sent_at") > col("submission")) & valid_task_or_null(
        col("task_id")
    ).isNotNull()
    return submitted.join(submissions, "job_id").filter(~is_confirmed).drop("task_id")


def find_unlisted_reservations(
    reservations: DataFrame, in_flight_jobs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return the active slot ``reservations`` (job_id, run_at, ...) not yet reflected in the task listing.

    Only a job's latest reservation counts, and only while the job is in flight and has no task that is
    running or was created at or after the reservation.
    """
    tasks_per_job = (
        _tasks_with_job_id(
            tasks.filter(_is_scheduler_task() & all_not_null("task_arn", "cluster_arn"))
        )
        .groupBy("job_id")
        .agg(bool_or(_is_running()).alias("runs"), F.max("created_at").alias("newest"))
    )
    active = lookup_join(
        prefilter_by_keys(reservations, in_flight_jobs, "job_id"),
        in_flight_jobs,
        "job_id",
        "left_semi",
    )
    latest = last_per_key(active, ["job_id"], ["run_at"]).join(
        tasks_per_job, "job_id", "left"
    )
    is_listed = coalesce(col("runs") | (col("newest") >= col("run_at")), lit(False))
    return latest.filter(~is_listed).select(reservations.columns)


def with_starting_tasks(clusters: DataFrame, launches: DataFrame) -> DataFrame:
    """Adjust ``cluster_capacity`` to count the given launches as running tasks."""
    starting_count = zeroifnull("count")
    return clusters.join(
        launches.groupBy("cluster_arn").count(), "cluster_arn", "left"
    ).select(
        "cluster_arn",
        (col("running_tasks") + starting_count).alias("running_tasks"),
        greatest(col("spare_tasks") - starting_count, lit(0)).alias("spare_tasks"),
    )


def assign_clusters(pending_jobs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign each job, in submission order, to the least-loaded cluster, or null once all are full."""
    loads = sequence(
        col("running_tasks") + 1, col("running_tasks") + col("spare_tasks")
    )
    slots = clusters.filter(col("spare_tasks") > 0).select(
        "cluster_arn", explode(loads).alias("load")
    )
    return ordered.with_global_row_number(
        pending_jobs, ["submission", "job_id"], "launch_number"
    ).join(
        ordered.with_global_row_number(
            slots, ["load", "cluster_arn"], "launch_number"
        ).drop("load"),
        "launch_number",
        "left",
    )


def stale_jobs(
    jobs: DataFrame,
    job_state: DataFrame,
    tasks: DataFrame,
    payloads: DataFrame,
    packages: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return RUNNING jobs submitted by ``cutoff``, marked LOST if they have no task or FAILED if all have stopped."""
    tasks_per_job = (
        _tasks_with_job_id(_scheduler_tasks_before(tasks, cutoff))
        .groupBy("job_id")
        .agg(
            bool_and(_is_stopped()).alias("stopped"),
            F.min(struct("task_arn", "cluster_arn")).alias("task"),
        )
    )
    stale = get_jobs_in_states(
        jobs.filter(col("submitted_at") <= timestamp_literal(cutoff)),
        job_state,
        [states.RUNNING],
    )
    enriched = with_payload(stale.join(tasks_per_job, "job_id", "left"), payloads)
    new_state = first_match(
        {states.LOST: col("stopped").isNull(), states.FAILED: col("stopped")}
    )
    should_update_package = (
        col("valid") & (col("payload_type") != APPEND) & col("registered")
    )
    return add_match_flag(enriched, packages, PACKAGE_KEYS, "registered").select(
        "job_id",
        *PACKAGE_KEYS,
        new_state.alias("new_state"),
        when(col("stopped"), col("task")).alias("task"),
        when(new_state.isNotNull() & should_update_package, "PROCESSING_FAILED").alias(
            "package_state"
        ),
        "state_sent_at",
        "last_stored_at",
    )


def orphan_tasks(
    tasks: DataFrame, jobs: DataFrame, job_state: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return scheduler tasks created before ``cutoff`` whose job is unknown. Only stopped tasks are acted on."""
    identified_tasks = materialize(
        _with_job_and_payload_ids(_scheduler_tasks_before(tasks, cutoff))
        .filter(col("job_id").isNotNull())
        .groupBy("task_arn", "cluster_arn", "job_id")
        .agg(
            F.min("payload_id").alias("payload_id"),
            bool_or(_is_stopped()).alias("stopped"),
        )
    )
    outcome = first_match({"stop": col("stopped")}, "left_running")
    orphans = lookup_join(
        identified_tasks,
        build_job_lookup(identified_tasks, jobs, job_state),
        "job_id",
        "left_anti",
    )
    return orphans.select(
        "task_arn", "cluster_arn", "job_id", "payload_id", outcome.alias("outcome")
    )


def find_unidentified_tasks(tasks: DataFrame) -> DataFrame:
    """Return scheduler tasks that no watchdog can act on, with row counts per task and ``problem``."""
    problem = first_match(
        {
            "no_arn": ~all_not_null("task_arn", "cluster_arn"),
            "no_creation_time": col("created_at").isNull(),
            "no_job_id": zeroifnull(array_size("uuids")) == 0,
            "ambiguous_ids": col("job_id").isNull(),
        }
    )
    return (
        _with_job_and_payload_ids(tasks.filter(_is_scheduler_task()))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .groupBy("task_arn", "cluster_arn", "problem")
        .agg(count("*").alias("listings"))
    )


def reconcile_jobs_and_tasks(
    jobs: DataFrame, job_state: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Report whether each job that is in flight or has a running task is consistent with the task listing."""
    live_tasks = _live_tasks(tasks).select("job_id", "task_arn").distinct()
    stored_tasks = keyed_by_job_id(jobs).select("job_id", "task_id.task_arn")
    tasks_per_job = (
        add_match_flag(
            live_tasks, stored_tasks, ["job_id", "task_arn"], "is_stored", hot=False
        )
        .groupBy("job_id")
        .agg(count("*").alias("live_tasks"), bool_or("is_stored").alias("is_stored"))
    )
    is_in_flight = col("state").isin(states.IN_FLIGHT)
    live_task_count = zeroifnull("live_tasks")
    finding = first_match(
        {
            "unknown_job": col("state").isNull(),
            "not_in_motion": ~is_in_flight,
            "no_task": live_task_count == 0,
            "several_tasks": live_task_count > 1,
            "other_task": ~col("is_stored"),
        },
        "matched",
    )
    return (
        with_current_state(jobs, job_state)
        .join(tasks_per_job, "job_id", "full")
        .filter(is_in_flight | (live_task_count > 0))
        .select(
            "job_id",
            "state",
            live_task_count.alias("live_tasks"),
            finding.alias("finding"),
        )
    )
