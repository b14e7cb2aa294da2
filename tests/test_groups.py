"""Tests that group operations match plain Python results regardless of the plan they choose."""

import random
import statistics

import pytest
from pyspark.sql.functions import desc_nulls_last

from panelrank.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    deduplicate_by_key,
    find_hot_keys,
    lookup,
    number_rows,
    top_n_per_group,
    with_median,
    with_prefix_sum,
)
from panelrank.session import create_local_dataframe
from panelrank.sizes import fits_broadcast_threshold
from panelrank.storage import materialize

SCHEMA = "grp string, id bigint, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows with one hot key and one dominant value. Keys and values may be NULL."""
    rng = random.Random(1)
    groups = rng.choices(["hot", "a", "b", None], [12, 3, 2, 1], k=600) + [
        "single",
        "blank",
    ]
    values = [rng.choice([0.5, 0.5, None, rng.random()]) for _ in range(600)] + [
        1.0,
        None,
    ]
    return list(zip(groups, range(602), values))


def order_by_value_desc():
    return [desc_nulls_last("value"), "id"]


def ids_by_value_desc(rows: list[tuple]) -> list[int]:
    return [
        r[1] for r in sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
    ]


@pytest.mark.parametrize("by", [["grp"], []])
def test_rows_are_numbered_within_their_group(either_spark, rows, by):
    df = create_local_dataframe(either_spark, rows, SCHEMA)
    numbered_rows = number_rows(
        df, by, order_by_value_desc(), "position", "size"
    ).collect()
    assert len(numbered_rows) == len(rows)
    for row in numbered_rows:
        sorted_ids = ids_by_value_desc([r for r in rows if not by or r[0] == row.grp])
        assert (row.position, row.size) == (sorted_ids.index(row.id), len(sorted_ids))


def test_number_rows_handles_empty_input(either_spark):
    numbered_df = number_rows(
        create_local_dataframe(either_spark, [], SCHEMA), ["grp"], ["id"], "position"
    )
    assert numbered_df.columns == ["grp", "id", "value", "position"]
    assert numbered_df.count() == 0


def test_group_exceeding_row_limit_is_split_across_partitions(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def get_partition_sizes(max_group_rows: int) -> list[int]:
        session.conf.set(MAX_GROUP_ROWS_SETTING, str(max_group_rows))
        df = create_local_dataframe(session, rows, SCHEMA)
        numbered_df = number_rows(df, ["grp"], order_by_value_desc(), "position")
        return [session.read.parquet(path).count() for path in numbered_df.inputFiles()]

    n_hot_rows = sum(row[0] == "hot" for row in rows)
    assert get_partition_sizes(n_hot_rows) == []
    assert max(get_partition_sizes(n_hot_rows - 1)) < n_hot_rows / 4


@pytest.mark.parametrize("by", [["grp"], []])
@pytest.mark.parametrize("fan_in", [2, 512])
@pytest.mark.parametrize("count", [0, 3, 5_000])
def test_top_n_returns_first_rows_of_each_group(wide_spark, rows, by, fan_in, count):
    df = create_local_dataframe(wide_spark, rows, SCHEMA)
    top_df = top_n_per_group(df, by, order_by_value_desc(), count, "position", fan_in)
    groups = (
        [[r for r in rows if r[0] == key] for key in {r[0] for r in rows}]
        if by
        else [rows]
    )
    expected = [
        pair for group in groups for pair in enumerate(ids_by_value_desc(group)[:count])
    ]
    assert sorted((row.position, row.id) for row in top_df.collect()) == sorted(
        expected
    )


def test_median_is_exact(either_spark, rows):
    df = create_local_dataframe(either_spark, rows, SCHEMA)
    actual = with_median(df, ["grp"], "value", "median", "id").collect()
    assert len(actual) == len(rows)
    for row in actual:
        values = [r[2] for r in rows if r[0] == row.grp and r[2] is not None]
        assert row.median == (statistics.median(values) if values else None)


def test_lookup_is_a_left_join(either_spark, rows):
    lookup_df = create_local_dataframe(
        either_spark, [("hot", 1), ("a", 2), ("unused", 3)], "grp string, n int"
    )
    joined_df = lookup(
        create_local_dataframe(either_spark, rows, SCHEMA), lookup_df, ["grp"], "id"
    )
    expected = [(r[1], {"hot": 1, "a": 2}.get(r[0])) for r in rows]
    assert sorted((row.id, row.n) for row in joined_df.collect()) == expected


def test_deduplicate_keeps_first_row_per_key_including_nulls(spark):
    df = create_local_dataframe(
        spark, [("a", 2, 1.0), ("a", 1, None), ("b", 3, 2.0)], SCHEMA
    )
    assert sorted(deduplicate_by_key(df, ["grp"], "id").collect()) == [
        ("a", 1, None),
        ("b", 3, 2.0),
    ]


def test_hot_keys_are_returned_unless_limit_is_exceeded(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, id % 2, id) AS key")
    assert find_hot_keys(df, "key", min_rows=2_000) == [0, 1]
    assert find_hot_keys(df, "key", min_rows=2_000, limit=1) is None


def test_only_inputs_of_known_small_size_fit_broadcast_threshold(spark):
    materialized_df = materialize(spark.range(1_000))
    assert fits_broadcast_threshold(materialized_df.join(materialized_df, "id"))
    assert not fits_broadcast_threshold(materialized_df.join(spark.range(10**9), "id"))
    assert not fits_broadcast_threshold(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    )


@pytest.mark.parametrize(
    ("threshold", "small"),
    [("8000", True), ("7999b", False), ("7k", False), ("8KB", True)],
)
def test_broadcast_threshold_accepts_size_units(spark, threshold, small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert fits_broadcast_threshold(session.range(1_000)) == small


def test_prefix_sum_accumulates_across_partitions_of_a_group(either_spark, rows):
    df = create_local_dataframe(either_spark, rows, SCHEMA)
    prefix_sum_df = with_prefix_sum(df, ["grp"], order_by_value_desc(), "id", "before")
    expected = {}
    for key in {row[0] for row in rows}:
        ids = ids_by_value_desc([row for row in rows if row[0] == key])
        expected |= {row_id: sum(ids[:position]) for position, row_id in enumerate(ids)}
    assert dict(prefix_sum_df.select("id", "before").collect()) == expected
