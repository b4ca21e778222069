"""Ingest external data into a store and quarantine invalid rows. Reruns overwrite the output."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from jobflow.operators import integrity, manifests, service_log
from jobflow.plans import current_states
from jobflow.sources.schemas import read_validated
from jobflow.sources.store import Change, Store

SERVICE_LOG = "service_log"
TYPED_MANIFESTS = "typed_manifests"


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds rows rejected from ``table``."""
    return f"{table}_quarantine"


def load_job_store(store: Store, source_dir: str) -> DataFrame:
    """Load the four core tables from a directory, enforcing referential integrity.

    Returns the number of rows per table and verdict.
    """
    table_names = ["payloads", "jobs", "job_state", "organization_quota"]
    payloads, jobs, job_state, quotas = [
        read_validated(store.spark, source_dir, name) for name in table_names
    ]
    is_loaded = col("verdict") == integrity.LOADED
    validation_results = []

    def load_table(change: Change, name: str, validated: DataFrame) -> DataFrame:
        written = change.divide(
            validated, is_loaded, name, quarantine_table_name(name)
        ).result()
        validation_results.append(
            written.select(lit(name).alias("table_name"), "verdict")
        )
        return written.filter(is_loaded)

    with store.change() as change:
        current_states.invalidate_last_entries(change)
        loaded_payloads = load_table(
            change, "payloads", integrity.validate_payloads(payloads)
        )
        loaded_jobs = load_table(
            change, "jobs", integrity.validate_jobs(jobs, loaded_payloads)
        )
        load_table(
            change, "job_state", integrity.validate_state_rows(job_state, loaded_jobs)
        )
        load_table(
            change,
            "organization_quota",
            quotas.withColumn("verdict", lit(integrity.LOADED)),
        )
    return (
        reduce(DataFrame.union, validation_results)
        .groupBy("table_name", "verdict")
        .agg(count("*").alias("row_count"))
    )


def load_listing(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Replace the store's copy of a table that another system owns, such as the task listing."""
    with store.change() as change:
        return change.replace(table, df).result()


def ingest_service_log(store: Store, log_lines: DataFrame) -> DataFrame:
    """Store JSON log lines as typed rows and quarantine unparseable lines as raw text. Returns both sets of rows."""
    is_parsed = col("parsed")
    df = service_log.parse_lines(log_lines).withColumn(
        "line", when(~is_parsed, col("line"))
    )
    with store.change() as change:
        written = change.divide(
            df,
            is_parsed,
            SERVICE_LOG,
            quarantine_table_name(SERVICE_LOG),
            ["organization_id", "job_id"],
        )
        return written.result().drop("line")


def ingest_manifests(store: Store, documents: DataFrame) -> DataFrame:
    """Store readable manifests as typed rows and quarantine the rest as raw text. Returns both sets of rows."""
    is_readable = col("readable")
    df = manifests.typed_manifests(documents).withColumn(
        "body", when(~is_readable, col("body"))
    )
    with store.change() as change:
        return change.divide(
            df, is_readable, TYPED_MANIFESTS, quarantine_table_name(TYPED_MANIFESTS)
        ).result()
