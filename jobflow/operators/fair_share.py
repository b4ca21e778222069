"""Compute the full fair-share scheduling order by ranking instead of picking jobs iteratively.

Picking a job uses a slot, locks its package and may move its user to the back of the queue. These effects
are local to an organization, so each organization's sequence is computed independently. The sort key is
monotonically increasing within each sequence, so one global sort merges them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from jobflow.operators import ordered
from jobflow.operators.contests import select_winning_claims
from jobflow.operators.eligibility import (
    FAIR_SHARE_ORDER,
    LOCK_KEYS,
    get_last_submissions,
)
from jobflow.operators.keyed import (
    USER_KEYS,
    first_per_key,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.state_log import keyed_by_job_id
from jobflow.sources.scratch import materialize_with_count


def _used_share_before_slot() -> Column:
    return (col("in_motion_jobs") + col("seat") - 1) / col("slots_allowed")


def _assign_slots(claims: DataFrame, max_rows: int, order_by: list[str]) -> DataFrame:
    """Keep the claims that fit in their organization's free slots, with a 1-based slot number in ``seat``."""
    ranked_claims = ordered.with_window_measures_bounded(
        claims, max_rows, ["organization_id"], order_by, seat=ordered.row_number()
    )
    return ranked_claims.filter(col("seat") <= col("free_slots"))


def pick_in_fixed_order(candidates: DataFrame) -> DataFrame:
    """Return all picks with a ``pick_number``, assuming a pick does not update ``last_submitted``.

    Job order within an organization is fixed, so the first job per package is picked until no slots remain.
    """
    queue_order = ["last_submitted", "available_at", "job_id"]
    claims, claim_count = materialize_with_count(
        first_per_key(candidates, LOCK_KEYS, queue_order)
    )
    picks = _assign_slots(claims, claim_count, queue_order).withColumn(
        "used_share", _used_share_before_slot()
    )
    return ordered.with_global_row_number(
        picks, FAIR_SHARE_ORDER, "pick_number", at_most=claim_count
    )


def pick_round_robin(
    eligible_jobs: DataFrame, jobs: DataFrame, job_state: DataFrame, capacity: int
) -> DataFrame:
    """Pick up to ``capacity`` jobs from the output of ``get_eligible_jobs``, round-robin across users.

    The first round orders users by last submission, their organization's used share and job age.
    Later rounds repeat that order.
    """
    user_jobs = prefilter_by_keys(keyed_by_job_id(jobs), eligible_jobs, USER_KEYS)
    last_submissions = get_last_submissions(
        user_jobs, prefilter_by_keys(job_state, user_jobs, "job_id")
    )
    claims, claim_count = materialize_with_count(
        lookup_join(
            first_per_key(
                eligible_jobs, [*USER_KEYS, "package_lock"], ["available_at", "job_id"]
            ),
            last_submissions.select(
                *USER_KEYS, col("logged_at").alias("last_submitted")
            ),
            USER_KEYS,
            "inner",
        ).withColumn("free_slots", least("free_slots", lit(capacity)))
    )
    first_job_order = ["first_at", "first_job_id"]
    picks = _assign_slots(
        select_winning_claims(claims, claim_count),
        claim_count,
        ["turn", "last_submitted", *first_job_order],
    )
    picks = ordered.with_window_measures_bounded(
        picks,
        claim_count,
        USER_KEYS,
        ["turn"],
        earlier=ordered.min_before(_used_share_before_slot()),
    )
    picks = picks.withColumn(
        "first_share", coalesce("earlier", _used_share_before_slot())
    )
    pick_order = ["turn", "last_submitted", "first_share", *first_job_order]
    return ordered.with_global_row_number(
        picks, pick_order, "pick_number", at_most=claim_count
    ).filter(col("pick_number") <= capacity)
