"""Shared query helpers: default timestamps and sandbox stores for dry runs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from jobflow.sources.feeds import replay_table
from jobflow.sources.scratch import scratch_folder
from jobflow.sources.store import Store, open_tables
from jobflow.streaming.runner import StreamRun

# Queries never read the system clock. These defaults assume a table snapshot from the end of February 2025,
# with feeds that cover one more day.
SNAPSHOT = datetime(2025, 3, 1, tzinfo=UTC)
END_OF_FEEDS = datetime(2025, 3, 2, tzinfo=UTC)
FIRST_DAY = date(2025, 2, 1)
LAST_DAY = date(2025, 2, 28)
MANIFEST_BUCKET = "example-etl"

REPLAY_BATCHES = 3


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables from a folder or store."""
    return open_tables(spark, data_dir).read_all(*table_names)


def create_sandbox_store(spark: SparkSession, data_dir: str | None) -> Store:
    """Create a store seeded from the tables in ``data_dir``, leaving the source tables unmodified."""
    return Store(spark, scratch_folder(spark, "store"), source=data_dir)


def create_sandbox_stream(
    spark: SparkSession, data_dir: str, table: str, batches: int = REPLAY_BATCHES
) -> tuple[StreamRun, DataFrame]:
    """Return a ``StreamRun`` on a new sandbox store, and a stream that replays ``table``."""
    store = create_sandbox_store(spark, data_dir)
    return StreamRun(store, f"{store.root}/_checkpoint"), replay_table(
        store.tables(), table, batches
    )
