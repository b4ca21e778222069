"""Queries over package states, job listings and export lineage."""

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators import lineage, outcomes, packages
from jobflow.plans import exports
from jobflow.queries.common import read, create_sandbox_store


def package_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each package's state from its most recently recorded job, excluding append jobs."""
    return packages.infer_package_states(
        *read(spark, data_dir, "jobs", "job_state", "payloads", "organization_quota")
    )


def package_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each package's paginated job listing, and return an index of the pages with their cursors."""
    return exports.export_package_pages(create_sandbox_store(spark, data_dir)).drop(
        "page_json"
    )


def package_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages whose state in the registry is inconsistent with their jobs."""
    return packages.find_state_drift(
        *read(spark, data_dir, "packages", "jobs", "job_state", "payloads")
    )


def package_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive job failures per package, and whether a success followed each."""
    return outcomes.failure_streaks(
        *read(spark, data_dir, "jobs", "job_state", "payloads")
    )


def export_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each exported package's lineage back to its root package."""
    return lineage.find_root_packages(
        lineage.get_export_links(*read(spark, data_dir, "jobs", "payloads"))
    )


def failed_source_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages exported, directly or transitively, from a failed or deleted package."""
    jobs, payloads, registry = read(spark, data_dir, "jobs", "payloads", "packages")
    return lineage.find_tainted_packages(
        lineage.get_export_links(jobs, payloads), registry
    )
