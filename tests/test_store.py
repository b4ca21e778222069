"""Tests for the versioned store and its atomic commits."""

import json

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from jobflow import Store, open_tables
from jobflow.functions.documents import json_object
from jobflow.plans.maintenance import consolidate_tables
from jobflow.sources import scratch
from jobflow.sources.files import Location
from tests.comparison import collect_sorted_rows
from tests.stores import parse_json_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *keys, value: spark.range(1).select(
        explode(lit(list(keys))).alias("k"), lit(value).alias("v")
    )


def test_failed_write_aborts_entire_commit(store, pairs):
    with pytest.raises(Exception, match="made-up fault"), store.change() as txn:
        txn.append("sound", pairs(1, value="a"))
        txn.append(
            "broken",
            pairs(1, value="a").filter(raise_error(lit("made-up fault")).isNull()),
        )
    assert not store.tables().has("sound")


def test_earlier_versions_stay_readable(store, pairs):
    for value in "ab":
        with store.change() as txn:
            txn.replace("table", pairs(1, value=value))
    assert collect_sorted_rows(store.tables(1).read("table")) == [(1, "a")]
    assert collect_sorted_rows(open_tables(store.spark, store.root).read("table")) == [
        (1, "b")
    ]


def test_second_concurrent_commit_fails(store, pairs):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.append("table", pairs(1, value="slower"))
        with store.change() as fast_txn:
            fast_txn.append("table", pairs(1, value="faster"))
    assert collect_sorted_rows(store.read("table")) == [(1, "faster")]


def test_merge_and_compaction_preserve_upserts_and_deletes(store, pairs):
    steps = [((1, 2, 3, 4), "a", 9), ((2, 5), "b", 3), ((2,), "c", 4), ((4,), "d", 5)]
    for keys, value, deleted_key in steps:
        with store.change() as txn:
            txn.upsert(
                "table",
                pairs(*keys, value=value),
                ["k"],
                removed=pairs(deleted_key, value=""),
            )
    expected = [(1, "a"), (2, "c"), (4, "d")]
    assert collect_sorted_rows(store.read("table")) == expected
    assert consolidate_tables(store, max_folders=1) == ["table"]
    assert collect_sorted_rows(store.read("table")) == expected
    assert collect_sorted_rows(store.tables().describe()) == [("table", 5, 1, 0)]


def test_upserted_table_is_readable_as_plain_parquet(store, pairs):
    for keys, value in [((1, 2, 3), "a"), ((2, 4), "b")]:
        with store.change() as txn:
            txn.upsert(
                "table", pairs(*keys, value=value), ["k"], removed=pairs(3, value="")
            )
    parquet_df = store.spark.read.parquet(*store.tables().layouts["table"].folders)
    assert collect_sorted_rows(parquet_df) == [(1, "a", 1), (2, "b", 2), (4, "b", 2)]


def test_deleted_key_can_be_appended_again(store, pairs):
    with store.change() as txn:
        txn.append("table", pairs(1, 2, value="a"))
    with store.change() as txn:
        txn.upsert("table", pairs(2, value="b"), ["k"], removed=pairs(1, value=""))
    with store.change() as txn:
        txn.append("table", pairs(1, value="c"))
    assert collect_sorted_rows(store.read("table")) == [(1, "c"), (2, "b")]


def test_rejects_version_with_unmerged_changes(store):
    for version, changes in [(1, []), (2, ["folder"])]:
        metadata = {
            "version": version,
            "layouts": {"table": {"schema": "k int", "changes": changes}},
            "progress": {},
        }
        Location(store.spark, f"{store.root}/_versions").publish(
            f"{version:012d}.json", json.dumps(metadata)
        )
    assert store.tables(1).has("table")
    with pytest.raises(ValueError, match="unmerged changes"):
        store.tables(2)


def test_incremental_read_returns_only_new_rows(store, pairs):
    for key in (1, 2):
        with store.change() as txn:
            txn.append("outbox", pairs(key, value="a"))
    new_rows = [
        collect_sorted_rows(
            store.tables().added_since("outbox", store.tables(version)), "k"
        )
        for version in (0, 1, 2)
    ]
    assert new_rows == [[(1,), (2,)], [(2,)], []]


def test_incremental_read_does_not_duplicate_or_skip_rows_after_compaction(
    store, pairs
):
    def append_key(key: int):
        with store.change() as txn:
            txn.append("outbox", pairs(key, value="a"))
        return store.tables()

    snapshots = [append_key(1), append_key(2)]
    for key in (3, 4, 5):
        consolidate_tables(store, max_folders=1)
        snapshots += [store.tables(), append_key(key)]
    new_keys = [
        [
            key
            for (key,) in collect_sorted_rows(
                store.tables().added_since("outbox", snapshot), "k"
            )
        ]
        for snapshot in snapshots
    ]
    assert new_keys == [
        [2, 3, 4, 5],
        [3, 4, 5],
        [3, 4, 5],
        [4, 5],
        [4, 5],
        [5],
        [5],
        [],
    ]


def test_derived_store_overrides_rows_without_modifying_source(world):
    def set_slots(target: Store, slots: int) -> None:
        with target.change() as txn:
            quotas_df = txn.before.read("organization_quota").withColumn(
                "slots_allowed", lit(slots)
            )
            txn.upsert("organization_quota", quotas_df, ["organization_id"])
            txn.append("report", quotas_df)

    world.quota()
    source_store = world.store()
    set_slots(source_store, 1)
    set_slots(source_store, 2)
    derived_store = Store(
        world.spark, str(world.root / "trial"), source=source_store.root
    )
    set_slots(derived_store, 3)
    assert collect_sorted_rows(
        derived_store.read("organization_quota"), "slots_allowed"
    ) == [(3,)]
    assert collect_sorted_rows(derived_store.read("report"), "slots_allowed") == [(3,)]
    assert collect_sorted_rows(
        source_store.read("organization_quota"), "slots_allowed"
    ) == [(2,)]


def test_document_lookup_reads_single_shard(store, pairs):
    with store.change() as txn:
        txn.export(
            "documents",
            pairs(*range(50), value="é"),
            json_object(id=col("k"), v=col("v")),
            ("k", "id"),
        )
    matched_df = store.tables().find_documents("documents", 7)
    assert parse_json_rows(matched_df) == [{"id": 7, "v": "é"}]
    assert len(matched_df.inputFiles()) == 1
    assert parse_json_rows(store.tables().find_documents("documents", 70)) == []


def test_lookup_error_names_missing_store_or_table(store, tmp_path):
    with pytest.raises(LookupError, match="no store at .*elsewhere"):
        Store.existing(store.spark, str(tmp_path / "elsewhere"))
    with pytest.raises(LookupError, match="no table tasks"):
        store.read("tasks")


def test_scratch_folder_is_under_configured_directory(spark):
    configured_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.shared_folder(spark)
    assert configured_dir.rstrip("/") in scratch.scratch_folder(spark, "test")
