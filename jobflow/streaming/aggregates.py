"""Tables maintained from streaming aggregations.

All aggregations are independent of arrival order and have no watermark, so late data is never dropped.
Partial aggregation reduces hot keys before the shuffle, and each batch upserts only the changed rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from jobflow import states
from jobflow.functions.times import elapsed_seconds
from jobflow.operators import messages, service_log, state_log
from jobflow.operators.keyed import first_per_key
from jobflow.streaming.runner import StreamRun

ALARMS = "alarms"
CURRENT_STATES = "current_states"
DISTINCT_MESSAGES = "distinct_messages"
TASK_RUNTIMES = "task_runtimes"


def watch_alarms(
    run: StreamRun,
    log_lines: DataFrame,
    rules: Sequence[service_log.AlarmRule] = service_log.ALARM_RULES,
) -> None:
    """Maintain one row per fired alarm. Late log lines increase its count."""
    run.keep_table(
        service_log.evaluate_alarm_rules(log_lines, rules),
        ALARMS,
        ["rule_name", "window_start"],
    )


def track_current_states(run: StreamRun, job_state: DataFrame) -> None:
    """Maintain each job's current state and state log row count."""
    current_states = state_log.current_state(
        job_state, count("*").alias("row_count")
    ).select("job_id", "state", col("state_sent_at").alias("sent_at"), "row_count")
    run.keep_table(current_states, CURRENT_STATES, ["job_id"])


def deduplicate_messages(run: StreamRun, status_messages: DataFrame) -> None:
    """Deduplicate by ``message_id``, keeping each message's first delivery and its delivery count."""
    delivery_count = count("*").alias("deliveries")
    first_deliveries = first_per_key(
        status_messages, ["message_id"], ["received_at", "receipt"], delivery_count
    )
    deduplicated = first_deliveries.select(
        "message_id", "receipt", "received_at", "body", "deliveries"
    )
    run.keep_table(deduplicated, DISTINCT_MESSAGES, ["message_id"])


def track_task_runtimes(run: StreamRun, status_messages: DataFrame) -> None:
    """Maintain each task's earliest start and latest stop. If stop timestamps tie, a failure takes precedence."""
    state = col("state")
    stop_event = struct("sent_at", (state == states.FAILED).alias("failed"), "state")
    runtimes = (
        messages.get_valid_reports(status_messages)
        .filter(state != states.PENDING)
        .groupBy("job_id", "task_arn")
        .agg(
            state_log.first_sent(states.RUNNING).alias("started_at"),
            F.max(when(state != states.RUNNING, stop_event)).alias("stop"),
        )
        .select(
            "job_id",
            "task_arn",
            "started_at",
            col("stop.sent_at").alias("stopped_at"),
            col("stop.state").alias("end_state"),
            elapsed_seconds("started_at", "stop.sent_at").alias("run_seconds"),
        )
    )
    run.keep_table(runtimes, TASK_RUNTIMES, ["job_id", "task_arn"])
