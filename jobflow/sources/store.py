"""Versioned, transactional tables backed by plain Parquet directories and shared by several jobs.

Every write goes to a new directory, and a small version manifest lists the directories of each table. Publishing
the manifest commits all of a job's writes atomically; until then readers see the previous version.
Nothing is overwritten or deleted, so an interrupted run leaves at most some orphaned directories.
A store supports one writer at a time. Each stored row has a ``_version`` column with the version that wrote it.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get_json_object, lit, pmod

from jobflow.session import configure
from jobflow.sources.files import Location
from jobflow.sources.schemas import SCHEMAS

_VERSIONS = "_versions"
_DOCUMENT_COLUMNS = "document string"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and storage layout. The table is the union of the rows in its ``folders``.

    A table with ``shards`` instead holds documents exported for other systems: JSON lines,
    hash-partitioned into that many subdirectories by the lookup field ``key``.
    """

    schema: str
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    shards: int = 0

    @property
    def folder_count(self) -> int:
        return len(self.folders)


@dataclass(frozen=True)
class Tables:
    """An immutable snapshot of all tables and of each job's progress at one version."""

    spark: SparkSession
    version: int
    layouts: dict[str, TableLayout]
    progress: dict[str, int]

    def has(self, name: str) -> bool:
        return name in self.layouts

    def read(self, name: str, with_version: bool = False) -> DataFrame:
        """Read a table with its declared schema, optionally including the ``_version`` column."""
        layout = self._layout(name)
        return self._rows_in(
            _with_version_column(layout) if with_version else layout, layout.folders
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it does not exist yet."""
        return self.read(name) if self.has(name) else like.filter(lit(False))

    def added_since(self, name: str, baseline: "Tables") -> DataFrame:
        """Return the rows written after the ``baseline`` snapshot, or all rows if the table has since been replaced."""
        layout = self._layout(name)
        baseline_folders = set(
            baseline.layouts[name].folders if baseline.has(name) else []
        )
        new_folders = [
            folder for folder in layout.folders if folder not in baseline_folders
        ]
        if layout.shards or not baseline_folders:
            return self._rows_in(layout, new_folders)
        return (
            self._rows_in(_with_version_column(layout), new_folders)
            .filter(col("_version") > baseline.version)
            .drop("_version")
        )

    def find_documents(self, name: str, value: str | int) -> DataFrame:
        """Return the documents whose lookup field equals ``value``. Only one shard is scanned."""
        layout = self._layout(name)
        shard = (
            self.spark.range(1).select(_shard_id(lit(value), layout.shards)).first()[0]
        )
        folders = [f"{folder}/shard={shard}" for folder in layout.folders]
        documents = self._rows_in(
            layout,
            [folder for folder in folders if Location(self.spark, folder).exists()],
        )
        return documents.filter(
            get_json_object("document", f"$.{layout.key[0]}") == str(value)
        )

    def describe(self) -> DataFrame:
        """Return the number of directories a read opens per table. ``change_folders`` (unmerged changes) is always 0."""
        rows = [
            (name, self.version, len(layout.folders), 0)
            for name, layout in self.layouts.items()
        ]
        return self.spark.createDataFrame(
            sorted(rows),
            "table string, version bigint, folders int, change_folders int",
        )

    def _layout(self, name: str) -> TableLayout:
        if not self.has(name):
            raise LookupError(
                f"there is no table {name}, only: {', '.join(sorted(self.layouts))}"
            )
        return self.layouts[name]

    def _rows_in(self, layout: TableLayout, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(layout.schema)
        return (
            reader.text(folders, recursiveFileLookup=True)
            if layout.shards
            else reader.parquet(*folders)
        )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a read-only snapshot of a store's latest version, or of a directory of ``<table>.parquet`` datasets."""
    configure(spark)
    snapshot = _read_version(spark, folder)
    if snapshot:
        return snapshot
    base_path = Location(spark, folder).absolute()
    layouts = {
        name: TableLayout(schema, [f"{base_path}/{name}.parquet"])
        for name, schema in SCHEMAS.items()
    }
    return Tables(spark, 0, layouts, {})


class Store:
    """A writable set of versioned tables at ``root``.

    A new store is initialized with the input tables of ``source``, a plain directory or another store. They are
    referenced rather than copied, and the source files are never modified.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = configure(spark)
        self.root = Location(spark, root).absolute()
        if _read_version(spark, self.root) is None:
            source_snapshot = (
                open_tables(spark, source) if source else Tables(spark, 0, {}, {})
            )
            input_layouts = {
                name: layout
                for name, layout in source_snapshot.layouts.items()
                if name in SCHEMAS
            }
            # Continue from the source's version number, because the higher version wins between changes to a row.
            self._publish(Tables(spark, source_snapshot.version, input_layouts, {}))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Store":
        """Open the store at ``root``. Raise if there is none, so that a mistyped path does not create an empty store."""
        if _read_version(spark, root) is None:
            raise LookupError(f"there is no store at {root}")
        return cls(spark, root)

    def tables(self, version: int | None = None) -> Tables:
        """Return the snapshot at ``version``, defaulting to the latest."""
        snapshot = _read_version(self.spark, self.root, version)
        if snapshot is None:
            raise LookupError(f"{self.root} has no version {version}")
        return snapshot

    def read(self, name: str) -> DataFrame:
        return self.tables().read(name)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit it as one version if the block and all of its writes succeed."""
        with ThreadPoolExecutor() as thread_pool:
            change = Change(self.tables(), self.root, thread_pool)
            yield change
            new_snapshot = change.finish()
        if new_snapshot != change.before:
            self._publish(replace(new_snapshot, version=new_snapshot.version + 1))

    def _publish(self, snapshot: Tables) -> None:
        layouts = {name: asdict(layout) for name, layout in snapshot.layouts.items()}
        manifest_json = json.dumps(
            {
                "version": snapshot.version,
                "layouts": layouts,
                "progress": snapshot.progress,
            }
        )
        Location(self.spark, f"{self.root}/{_VERSIONS}").publish(
            _version_file(snapshot.version), manifest_json
        )


class Change:
    """A transaction holding one job's writes, at most one per table. ``before`` is its base snapshot.

    Writes start immediately and run concurrently. A returned future resolves to the rows read back from
    the new directory, so that downstream writes can reuse them without recomputation.
    """

    def __init__(self, before: Tables, root: str, thread_pool: ThreadPoolExecutor):
        self.before = before
        self.progress = dict(before.progress)
        self._root = root
        self._writers = thread_pool
        self._layouts: dict[str, TableLayout] = {}
        self._writes: list[Future] = []

    def advance(self, job: str, position: int) -> bool:
        """Advance the progress of ``job`` to ``position``, a batch ID or run time. Return False if already reached."""
        if job in self.progress and self.progress[job] >= position:
            return False
        self.progress[job] = position
        return True

    def append(
        self, name: str, df: DataFrame, also_to: Sequence[str] = ()
    ) -> "Future[DataFrame]":
        """Append rows to a table, creating it if needed. Tables in ``also_to`` share the same data files."""
        folder = self._new_folder(name)
        for table in (name, *also_to):
            layout = self.before.layouts.get(table) or TableLayout(_schema(table, df))
            self._declare(table, replace(layout, folders=[*layout.folders, folder]))
        return self._write(df, folder)

    def replace(self, name: str, df: DataFrame) -> "Future[DataFrame]":
        """Replace the table's contents with ``df``."""
        folder = self._new_folder(name)
        self._declare(name, TableLayout(_schema(name, df), [folder]))
        return self._write(df, folder)

    def consolidate(self, name: str) -> None:
        """Compact a table into a single directory without changing its rows."""
        layout = self.before.layouts[name]
        folder = self._new_folder(name)
        self._declare(name, TableLayout(layout.schema, [folder]))
        self._write(self.before.read(name, with_version=True), folder)

    def divide(
        self,
        df: DataFrame,
        condition: Column,
        accepted_table: str,
        rejected_table: str,
        sort_columns: Sequence[str] = (),
    ) -> "Future[DataFrame]":
        """Replace two tables in one pass: one with the rows matching ``condition``, the other with the rest.

        Each file is sorted by ``sort_columns``, so that filters on those columns can skip most of its data.
        """
        folder = self._new_folder(accepted_table)
        partition_paths = {
            accepted_table: f"{folder}/accepted=true",
            rejected_table: f"{folder}/accepted=false",
        }
        for name, path in partition_paths.items():
            self._declare(name, TableLayout(_schema(name, df), [path]))

        def write() -> DataFrame:
            flagged = self._stamped(df).withColumn(
                "accepted", condition.eqNullSafe(True)
            )
            flagged.sortWithinPartitions("accepted", *sort_columns).write.partitionBy(
                "accepted"
            ).parquet(folder)
            for path in partition_paths.values():
                Location(self.before.spark, path).make_folder()
            return self.before.spark.read.schema(df.schema).parquet(
                *partition_paths.values()
            )

        return self._start(write)

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        key_columns: list[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert one row per key and delete the keys in ``removed``.

        The table is rewritten as two directories: ``updates``, and the unchanged rows with their original ``_version``.
        """
        if not self.before.has(name):
            self.append(name, updates)
            return
        unchanged_folder = self._new_folder(name)
        updates_folder = self._new_folder(name)
        self._declare(
            name,
            TableLayout(
                self.before.layouts[name].schema, [unchanged_folder, updates_folder]
            ),
        )

        def write() -> None:
            self._stamped(updates).write.parquet(updates_folder)
            # Read the updates back to avoid recomputing them and to give the join planner their size.
            affected_keys = (
                self.before.spark.read.schema(updates.schema)
                .parquet(updates_folder)
                .select(key_columns)
            )
            if removed is not None:
                affected_keys = affected_keys.unionByName(removed.select(key_columns))
            stored = self.before.read(name, with_version=True).alias("stored")
            join_condition = [
                col(f"stored.{column}").eqNullSafe(col(f"touched.{column}"))
                for column in key_columns
            ]
            stored.join(
                affected_keys.alias("touched"), join_condition, "left_anti"
            ).write.parquet(unchanged_folder)

        self._start(write)

    def export(
        self,
        name: str,
        df: DataFrame,
        json_column: Column | str,
        shard_key: tuple[str, str],
        keep: bool = False,
    ) -> None:
        """Write ``json_column`` as a sharded document table, replacing existing documents unless ``keep`` is set.

        ``shard_key`` names a column of ``df`` and the JSON field that holds the same value.
        """
        key_column, json_field = shard_key
        new_layout = TableLayout(
            _DOCUMENT_COLUMNS,
            key=[json_field],
            shards=df.sparkSession.sparkContext.defaultParallelism,
        )
        layout = self.before.layouts.get(name, new_layout) if keep else new_layout
        folder = self._new_folder(name)
        self._declare(name, replace(layout, folders=[*layout.folders, folder]))
        documents = df.select(
            json_column, _shard_id(col(key_column), layout.shards)
        ).toDF("document", "shard")
        # Rebalance to write few files per shard while still splitting a shard skewed by a hot key.
        self._start(
            lambda: documents.hint("rebalance", "shard")
            .write.partitionBy("shard")
            .text(folder)
        )

    def finish(self) -> Tables:
        """Wait for all writes and return the resulting snapshot."""
        for future in self._writes:
            future.result()
        return replace(
            self.before,
            layouts=self.before.layouts | self._layouts,
            progress=self.progress,
        )

    def _new_folder(self, name: str) -> str:
        return f"{self._root}/{name}/{self.before.version + 1}-{uuid4().hex}"

    def _declare(self, name: str, layout: TableLayout) -> None:
        if name in self._layouts:
            raise ValueError(f"table {name} is written twice in one change")
        self._layouts[name] = layout

    def _stamped(self, df: DataFrame) -> DataFrame:
        version = lit(self.before.version + 1).cast("bigint")
        return df if "_version" in df.columns else df.withColumn("_version", version)

    def _write(self, df: DataFrame, folder: str) -> "Future[DataFrame]":
        def write() -> DataFrame:
            self._stamped(df).write.parquet(folder)
            return self.before.spark.read.schema(df.schema).parquet(folder)

        return self._start(write)

    def _start(self, write: Callable) -> Future:
        self._writes.append(
            self._writers.submit(inheritable_thread_target(self.before.spark)(write))
        )
        return self._writes[-1]


def _schema(name: str, df: DataFrame) -> str:
    declared_schema = SCHEMAS.get(name)
    return declared_schema or ", ".join(
        f"{column} {data_type}" for column, data_type in df.dtypes
    )


def _with_version_column(layout: TableLayout) -> TableLayout:
    return replace(layout, schema=f"{layout.schema}, _version bigint")


def _shard_id(value: Column, num_shards: int) -> Column:
    return pmod(crc32(value.cast("string")), num_shards)


def _version_file(version: int) -> str:
    return f"{version:012d}.json"


def _read_version(
    spark: SparkSession, root: str, version: int | None = None
) -> Tables | None:
    pattern = "*.json" if version is None else _version_file(version)
    manifest_json = Location(spark, f"{root}/{_VERSIONS}").read_last(pattern)
    if manifest_json is None:
        return None
    manifest = json.loads(manifest_json)
    for name, layout in manifest["layouts"].items():
        # Reading a table without its unmerged changes would bring back overwritten and deleted rows.
        if layout.pop("changes", None):
            raise ValueError(
                f"table {name} has unmerged changes; consolidate {root} with the release that wrote it"
            )
    layouts = {
        name: TableLayout(**layout) for name, layout in manifest["layouts"].items()
    }
    return Tables(spark, manifest["version"], layouts, manifest["progress"])
