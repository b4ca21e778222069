"""Batch and streaming readers for feeds: landing folders for messages, requests, events, state rows or log lines."""

import math
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object
from pyspark.sql.streaming import DataStreamReader

from jobflow.functions.times import parse_iso_time
from jobflow.sources.files import Location
from jobflow.sources.schemas import SCHEMAS
from jobflow.sources.scratch import scratch_folder
from jobflow.sources.store import Tables

# "parquet" and "json" files contain table rows. "text" files contain raw service log lines.
FileFormat = Literal["parquet", "json", "text"]

DEFAULT_FILES_PER_BATCH = 1000

# Use several files per core in each replayed micro-batch so that they pack into evenly sized tasks.
_FILES_PER_CORE = 3
_MIN_ROWS_PER_FILE = 10_000


def read_files(
    spark: SparkSession, path: str, table: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read the files at ``path`` as a batch DataFrame with the schema of ``table``."""
    return _load(spark.read, path, table, file_format)


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Stream the files in ``folder`` with the schema of ``table``, at most ``files_per_batch`` per micro-batch."""
    return _load(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        folder,
        table,
        file_format,
    )


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: str,
    file_format: FileFormat,
) -> DataFrame:
    if file_format != "text":
        return reader.load(
            path, file_format, SCHEMAS[table], mode="FAILFAST", timeZone="UTC"
        )
    if table != "log_lines":
        raise ValueError(f"{table} cannot be read from plain text")
    logged_at = parse_iso_time(get_json_object("value", "$.timestamp"))
    return reader.text(path).select(
        coalesce(logged_at, "_metadata.file_modification_time").alias("ts"),
        col("value").alias("line"),
    )


def replay_table(tables: Tables, table: str, num_batches: int) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` micro-batches to run a streaming job on historical data.

    A table with enough files in one folder is read in place. Otherwise its rows are first split, unchanged,
    into files in a scratch folder.
    """
    spark = tables.spark
    layout = tables.layouts[table]
    df = tables.read(table)
    path = layout.folders[0]
    file_count = len(df.inputFiles())
    if file_count < num_batches or layout.folder_count > 1:
        rows_per_batch = math.ceil(df.count() / num_batches)
        files_per_batch = min(
            _FILES_PER_CORE * spark.sparkContext.defaultParallelism,
            rows_per_batch // _MIN_ROWS_PER_FILE + 1,
        )
        path = scratch_folder(spark, f"{table}-feed")
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
        file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    elif not Location(spark, path).is_folder():
        # The streaming file source requires a folder or glob, so use a glob that matches only this file.
        parent, file_name = path.rsplit("/", 1)
        path = f"{parent}/{{{file_name}}}"
    return read_feed(spark, path, table, max(1, math.ceil(file_count / num_batches)))
