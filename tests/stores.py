"""Test helpers for inspecting a store and injecting failures during a commit."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from jobflow import Store
from jobflow.operators.state_log import LOG_ORDER
from tests.comparison import collect_sorted_rows

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped(
    store: Store, at_change: int = 1, published: bool = False
) -> Iterator[None]:
    """Fail commit number ``at_change`` after all its writes: before publishing them, or after if ``published``."""
    original_publish = store._publish
    commit_counter = count(1)

    def publish_with_failure(tables) -> None:
        should_fail = next(commit_counter) == at_change
        if published or not should_fail:
            original_publish(tables)
        if should_fail:
            raise RuntimeError(STOP_MESSAGE)

    with patch.object(store, "_publish", publish_with_failure), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


def get_state_histories(store: Store) -> dict[str, list[str]]:
    """Return each job's states in log order."""
    histories = {}
    for *_, job_id, state in collect_sorted_rows(
        store.read("job_state"), *LOG_ORDER, "job_id", "state"
    ):
        histories.setdefault(job_id, []).append(state)
    return histories


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = collect_sorted_rows(df, key, *columns)
    values_by_key = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def parse_json_rows(df: DataFrame) -> list[dict]:
    return [json.loads(text) for (text,) in collect_sorted_rows(df)]
