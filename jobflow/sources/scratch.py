"""Helpers that materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobflow.session import is_local
from jobflow.sources.files import Location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="jobflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/jobflow/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputing a result that is read multiple times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized = materialize(rows)
    return materialized, materialized.count()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet: costlier to write than a checkpoint, but cheaper to reread and of known size.

    Use this in iterative algorithms. A checkpoint retains its plan's size estimate, which every self-join squares.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_table``, but delete the files on exit. Use for large results read only within the block."""
    spark = rows.sparkSession
    with Location(
        spark, f"{shared_folder(spark)}/jobflow"
    ).temporary_folder() as folder:
        yield _write_and_read(rows, f"{folder}/rows")


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, deleting the now redundant shuffle files without waiting for GC."""
    spark = rows.sparkSession
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(folder)
    finally:
        if cleanup_was_disabled:
            spark.conf.unset(_SHUFFLE_CLEANUP)
    return spark.read.schema(rows.schema).parquet(folder)
