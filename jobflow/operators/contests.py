"""Resolve package lock contention between users in the same organization.

Users are scheduled round-robin, and the first to reach a package acquires its lock. The others advance to their
next claim, which can affect other contended packages, so competing users must be processed sequentially. To limit
that work, ranking prunes claims that cannot get a free slot, and each user without contention forms a separate
group. The work per task therefore depends on the quota, not on the queue length.
"""

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, unix_micros, when

from jobflow.operators import ordered
from jobflow.operators.eligibility import LOCK_KEYS
from jobflow.operators.keyed import USER_KEYS, lookup_join

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIRST_ROUND_ORDER = ["last_submitted", "available_at", "job_id"]
_PICKS_SCHEMA = pa.schema(
    {
        "job_id": pa.string(),
        "turn": pa.int64(),
        "first_at": pa.int64(),
        "first_job_id": pa.string(),
    }
)


def select_winning_claims(claims: DataFrame, max_rows: int) -> DataFrame:
    """Return the claims that acquire a lock, with their round (``turn``) and the sort key of the user's first pick.

    A claim is a user's oldest job on a package, with the user's ``last_submitted`` and the organization's
    ``free_slots``. ``max_rows`` is an upper bound on the number of claims. The result includes every pick that
    fits in the free slots.
    """
    free_slots = col("free_slots")
    # A user's nth claim is considered only after n - 1 packages have been locked.
    user_queues = ordered.with_window_measures_bounded(
        claims,
        max_rows,
        USER_KEYS,
        ["available_at", "job_id"],
        place=ordered.row_number(),
    )
    user_queues = user_queues.filter(col("place") <= free_slots)
    picks = (
        lookup_join(
            user_queues,
            _find_candidate_users(user_queues, max_rows),
            USER_KEYS,
            "inner",
        )
        .withColumn(
            "group",
            concat_ws("/", "organization_id", when(~col("has_rivals"), col("user_id"))),
        )
        .repartition("group")
        .sortWithinPartitions("group", *_FIRST_ROUND_ORDER)
        .select(
            "group",
            free_slots,
            "user_id",
            "package_lock",
            unix_micros("available_at").alias("at"),
            "job_id",
        )
        .mapInArrow(
            _schedule_groups,
            "job_id string, turn bigint, first_at bigint, first_job_id string",
        )
    )
    return user_queues.join(picks, "job_id")


def _find_candidate_users(user_queues: DataFrame, max_rows: int) -> DataFrame:
    """Return the users who may be scheduled in the first round, flagging those with lock contention.

    A user who misses the first round is not scheduled in later ones. With s slots, only the first s claims on a
    package can acquire it in that round. Each pick eliminates fewer than 2s of those claims (those of its user and
    its package), so the slots are exhausted within the first 2s * s claims.
    """
    free_slots = col("free_slots")
    package_queues = ordered.with_window_measures_bounded(
        user_queues,
        max_rows,
        LOCK_KEYS,
        _FIRST_ROUND_ORDER,
        rank=ordered.row_number(),
        behind=ordered.next_row("user_id"),
    )
    is_top_ranked = col("rank") <= free_slots
    with_position = ordered.with_window_measures_bounded(
        package_queues,
        max_rows,
        ["organization_id"],
        _FIRST_ROUND_ORDER,
        position=ordered.running_total(is_top_ranked.cast("int")),
    )
    users = with_position.groupBy(USER_KEYS).agg(
        bool_or(is_top_ranked & (col("position") <= 2 * free_slots * free_slots)).alias(
            "is_reached"
        ),
        bool_or((col("rank") > 1) | col("behind").isNotNull()).alias("has_rivals"),
    )
    return users.filter("is_reached").drop("is_reached")


def _schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Schedule each group's claims round-robin, stopping once its free slots are filled."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    picks = (
        dict(zip(_PICKS_SCHEMA.names, pick))
        for (_, free_slots), claims in groupby(rows, itemgetter(0, 1))
        for pick in islice(_pick_round_robin(claim[2:] for claim in claims), free_slots)
    )
    while chunk := list(islice(picks, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _PICKS_SCHEMA)


def _pick_round_robin(claims: Iterable[tuple]) -> Iterator[tuple]:
    """Yield round-robin picks from claims sorted in first-round order. Later rounds keep the same user order."""
    locked_packages = set()
    user_queues = {}
    rotation = deque()
    for user_id, package, available_at, job_id in claims:
        if package in locked_packages:
            continue
        if user_id in user_queues:
            user_queues[user_id].append((package, job_id))
        else:
            locked_packages.add(package)
            user_queues[user_id] = []
            rotation.append((iter(user_queues[user_id]), 2, (available_at, job_id)))
            yield job_id, 1, available_at, job_id
    while rotation:
        queue, round_number, first_pick = rotation.popleft()
        for package, job_id in queue:
            if package not in locked_packages:
                locked_packages.add(package)
                rotation.append((queue, round_number + 1, first_pick))
                yield job_id, round_number, *first_pick
                break
