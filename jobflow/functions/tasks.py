"""Column expressions for container task IDs and environment variables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    flatten,
    get,
    reverse,
    size,
    sort_array,
    when,
)

# Environment variables set when a task is launched.
JOB_ID_ENV_VAR = "IMPORT_ID"
PAYLOAD_ID_ENV_VAR = "PAYLOAD_ID"
MANIFEST_ENV_VAR = "PARAMS_FILE"


def valid_task_or_null(task: Column) -> Column:
    """Return the task ID if both ARNs are present, otherwise null."""
    return when(task["task_arn"].isNotNull() & task["cluster_arn"].isNotNull(), task)


def flatten_environment(overrides: Column) -> Column:
    """Flatten the environment variables of a task's containers into one array, preserving order."""
    return flatten(array_compact(overrides["container_overrides"]["environment"]))


def get_env_values(environment: Column, *names: str) -> Column:
    """Return the values of the environment variables matching ``names``, preserving order."""
    return F.filter(environment, lambda entry: entry["name"].isin(*names))["value"]


def get_last_env_value(environment: Column, name: str) -> Column:
    """Return the value of the last environment variable called ``name``."""
    position_from_end = array_position(reverse(environment["name"]), name).cast("int")
    return get(environment, size(environment) - position_from_end)["value"]


def is_valid_environment(environment: Column) -> Column:
    """Check that the environment is non-empty and has no null names or values. Relies on nulls sorting first."""
    min_name, min_value = [
        get(sort_array(environment[field]), 0) for field in ("name", "value")
    ]
    return min_name.isNotNull() & min_value.isNotNull()
