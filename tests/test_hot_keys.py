"""Tests for the skew-handling operators, which spread a hot key holding a third of the rows across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, spark_partition_id, when, zeroifnull

from jobflow import configure
from jobflow.operators import keyed, ordered
from tests.comparison import sort_rows, collect_sorted_rows


@pytest.fixture
def session(spark) -> SparkSession:
    isolated_session = configure(spark.newSession())
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return isolated_session


def create_skewed_df(session: SparkSession, num_rows: int) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(num_rows, numPartitions=8).select(
        "id", key.alias("key"), md5(F.hex("id")).alias("text")
    )


@pytest.mark.parametrize("slice_rows", [3, 40, 10_000])
def test_window_measures_match_sequential_reference(session, slice_rows):
    choice = random.Random(slice_rows).choice
    group_keys = ["hot", "hot", "hot", None, None, *"abcdefgh"]
    rows = [
        (
            choice(group_keys),
            choice([None, 1, 1, 1, 2]),
            n,
            choice([None, *range(-50, 50)]),
        )
        for n in range(600)
    ]
    rows += [(f"single {n}", 1, n, n) for n in range(20)]
    session.conf.set(ordered.SLICE_ROWS_SETTING, slice_rows)
    value_col = col("value")
    result_df = ordered.with_window_measures(
        session.createDataFrame(rows, "key string, time int, id int, value int"),
        ["key"],
        ["time", "id"],
        place=ordered.row_number(),
        total=ordered.running_total(zeroifnull(value_col)),
        most_before=ordered.max_before(value_col),
        least_before=ordered.min_before(value_col),
        least_after=ordered.min_after(value_col),
        previous=ordered.previous_row("value"),
        next=ordered.next_row("value"),
    )

    expected = []
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group_rows = list(group)
        for index, row in enumerate(group_rows):
            preceding, following = [
                [r[3] for r in frame if r[3] is not None]
                for frame in (group_rows[:index], group_rows[index + 1 :])
            ]
            extremes = (
                max(preceding, default=None),
                min(preceding, default=None),
                min(following, default=None),
            )
            adjacent_rows = [
                {"value": group_rows[i][3]} if 0 <= i < len(group_rows) else None
                for i in (index - 1, index + 1)
            ]
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(preceding) + (row[3] or 0),
                    *extremes,
                    *adjacent_rows,
                )
            )
    assert collect_sorted_rows(result_df) == expected


def test_window_measures_distribute_hot_key_across_partitions(session):
    session.conf.set(ordered.SLICE_ROWS_SETTING, 200)
    numbered_df = ordered.with_window_measures_from_table(
        create_skewed_df(session, 90_000), ["key"], ["id"], place=ordered.row_number()
    )
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    max_partition_rows, max_row_number = partition_stats_df.agg(
        F.max("rows"), F.max("last")
    ).first()
    assert max_row_number == 30_000
    assert max_partition_rows < 18_000


def test_global_row_numbers_are_contiguous(session):
    session.conf.set(ordered.SLICE_ROWS_SETTING, 50)
    numbered_df = ordered.with_global_row_number(
        create_skewed_df(session, 2000), ["text"], "place"
    )
    assert [
        row_number
        for _, row_number in collect_sorted_rows(numbered_df, "text", "place")
    ] == list(range(1, 2001))


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(session):
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = create_skewed_df(session, 60_000)
    joined_df = keyed.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.sum("count").alias("total"), F.max("text"))
        .filter("total > 1")
    )
    assert [row[:2] for row in totals_df.collect()] == [(0, 20_000**2)]
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_prefilter_keeps_all_matches_with_few_false_positives(strained_spark):
    df = strained_spark.range(200_000)
    keys_df = df.filter("id % 10 = 0").select(col("id").cast("int"))
    filtered_df = keyed.prefilter_by_keys(df, keys_df, "id")
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_200


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_NARROWING_KEYS", 4)
    assert (
        keyed.prefilter_by_keys(
            strained_spark.range(5000), strained_spark.range(5), "id"
        ).count()
        == 5000
    )
