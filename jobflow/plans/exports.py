"""Export JSON documents for other systems. Reruns overwrite them; use ``Tables.find_documents`` for lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobflow.operators import answers, events, manifests, paging
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Store

ORGANIZATION_JOBS = "organization_jobs"
ORGANIZATIONS_NOT_FOUND = "organizations_not_found"
PACKAGE_PAGES = "package_pages"
REBUILT_MANIFESTS = "rebuilt_manifests"
PUBLISHED_EVENTS = "published_events"


def export_organization_jobs(store: Store, requests: DataFrame) -> DataFrame:
    """Export the public record of every job in the requested organizations, keyed by organization."""
    with store.change() as change:
        jobs, job_state, quotas = change.before.read_all(
            "jobs", "job_state", "organization_quota"
        )
        requested_orgs = answers.get_requested_organizations(requests, quotas)
        change.replace(
            ORGANIZATIONS_NOT_FOUND, requested_orgs.filter(~col("found")).drop("found")
        )
        records = materialize(
            answers.organization_jobs(requested_orgs.filter("found"), jobs, job_state)
        )
        change.export(
            ORGANIZATION_JOBS,
            records,
            "job_json",
            ("organization_id", "organizationId"),
        )
    return records


def export_package_pages(
    store: Store, page_size: int = paging.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Export all pages of each package's job listing, keyed by package."""
    with store.change() as change:
        listed_jobs = paging.listed_jobs(
            *change.before.read_all("jobs", "job_state", "payloads")
        )
        pages = materialize(paging.build_all_pages(listed_jobs, page_size))
        change.export(PACKAGE_PAGES, pages, "page_json", ("package_id", "packageId"))
    return pages


def rebuild_manifests(store: Store, bucket: str) -> DataFrame:
    """Export every dispatch manifest that can be built, keyed by job ID."""
    with store.change() as change:
        build_results = materialize(
            manifests.build_dispatch_manifests(
                *change.before.read_all("jobs", "payloads"), bucket
            )
        )
        change.export(
            REBUILT_MANIFESTS,
            build_results.filter(col("outcome") == "built"),
            "manifest",
            ("job_id", "importId"),
        )
    return build_results


def publish_events(store: Store, job_events: DataFrame) -> DataFrame:
    """Export events as JSON Lines, keyed by job ID."""
    with store.change() as change:
        encoded = materialize(events.encode_events(job_events))
        change.export(PUBLISHED_EVENTS, encoded, "event_json", ("job_id", "importId"))
    return encoded
