"""Batch processing of read and write API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobflow.operators import answers, paging
from jobflow.operators.requests import apply_quota_updates, latest_payload_updates
from jobflow.plans import exports, requests
from jobflow.queries.common import read, create_sandbox_store


def create_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and route the requested jobs, skipping IDs that already exist."""
    outcomes = requests.create_jobs(
        create_sandbox_store(spark, data_dir), *read(spark, data_dir, "api_requests")
    )
    return outcomes.select(
        "request_id",
        "outcome",
        "job_id",
        "organization_id",
        "user_id",
        "state",
        "route",
    )


def complete_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upload results to their jobs and packages, completing each job at most once."""
    outcomes = requests.complete_uploads(
        create_sandbox_store(spark, data_dir), *read(spark, data_dir, "api_requests")
    )
    return outcomes.select(
        "request_id", "job_id", "outcome", "new_state", "package_action"
    )


def set_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested quotas and return every quota with how it changed."""
    api_requests, quotas = read(spark, data_dir, "api_requests", "organization_quota")
    return apply_quota_updates(
        quotas, requests.set_quotas(create_sandbox_store(spark, data_dir), api_requests)
    )


def update_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply payload updates and return every payload with the request that last updated it, if any."""
    store = create_sandbox_store(spark, data_dir)
    latest_updates = latest_payload_updates(
        requests.update_payloads(store, store.read("api_requests"))
    )
    updated = store.read("payloads").join(
        latest_updates.select("id", "request_id"), "id", "left"
    )
    return updated.select(
        col("id").alias("payload_id"),
        "payload",
        "package_id",
        "updated_at",
        "request_id",
    )


def replay_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay mixed API requests in arrival order and return the point-in-time response to each."""
    return requests.replay_requests(
        create_sandbox_store(spark, data_dir), *read(spark, data_dir, "api_requests")
    )


def answer_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job lookup to the public job record or a not-found reason."""
    return answers.resolve_job_requests(
        *read(
            spark, data_dir, "api_requests", "jobs", "job_state", "organization_quota"
        )
    )


def export_organization_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all jobs of each requesting organization as public JSON records."""
    return exports.export_organization_jobs(
        create_sandbox_store(spark, data_dir), *read(spark, data_dir, "api_requests")
    )


def answer_package_state_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each package state request using the package's most recently recorded job."""
    tables = read(
        spark,
        data_dir,
        "api_requests",
        "jobs",
        "job_state",
        "payloads",
        "organization_quota",
    )
    return answers.resolve_package_state_requests(*tables)


def answer_package_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested page of a package's jobs, along with the next-page cursor."""
    return paging.build_page_responses(
        *read(spark, data_dir, "api_requests", "jobs", "job_state", "payloads")
    )
