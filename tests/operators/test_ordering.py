import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from recordloom.operators.ordering import (
    split_into_ranges,
    number_rows,
    with_preceding_max,
    with_previous,
    with_running_maxima,
    with_running_sums,
)
from recordloom.operators.ranking import last_per_key, top_per_key
from recordloom.operators.timeseries import trailing_average
from tests.comparison import assert_same_rows
from tests.tables import (
    create_dataframe,
    get_physical_plan,
    collect_sorted_tuples,
    when,
)

ORDER = ["time", "id"]
START = when("2025-03-09")


@pytest.fixture(scope="module")
def values():
    """Return skewed rows with two hot keys (one null) and a timestamp shared by a third of them."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            START
            + timedelta(minutes=rng.choice([33, rng.randrange(600), rng.random()])),
            row_id,
            rng.choice([None, rng.randrange(-50, 50), rng.randrange(1000)]),
        )
        for row_id in range(1500)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return create_dataframe(
        spark, values, "key string, time timestamp_ntz, id bigint, value bigint"
    )


def brute_force_window(values, window_fn) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(values, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return sorted(
        (row[2], *window_fn([group_row[3] for group_row in group], index))
        for group in groups.values()
        for index, row in enumerate(group)
    )


def known(numbers: list) -> list:
    return [number for number in numbers if number is not None]


def test_row_numbers_within_groups(rows, values):
    expected = brute_force_window(values, lambda _, index: [index + 1])
    assert (
        collect_sorted_tuples(number_rows(rows, "key", ORDER, "n"), "id", "n")
        == expected
    )


def test_global_row_numbers_avoid_single_partition(rows, values):
    numbered_df = number_rows(rows, [], ORDER, "n")
    sorted_rows = sorted(values, key=lambda row: row[1:3])
    assert collect_sorted_tuples(numbered_df, "n", "id") == [
        (n, row[2]) for n, row in enumerate(sorted_rows, start=1)
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_with_previous_returns_lagged_values(rows, values):
    expected = brute_force_window(
        values, lambda group, i: [{"value": group[i - 1]} if i else None]
    )
    assert (
        collect_sorted_tuples(
            with_previous(rows, "key", ORDER, "value", "p"), "id", "p"
        )
        == expected
    )


def test_preceding_max_excludes_current_row(rows, values):
    expected = brute_force_window(
        values, lambda group, i: [max(known(group[:i]), default=None)]
    )
    assert (
        collect_sorted_tuples(
            with_preceding_max(rows, "key", ORDER, "value", "m"), "id", "m"
        )
        == expected
    )


def test_running_max_includes_current_row(rows, values):
    expected = brute_force_window(
        values, lambda group, i: [max(known(group[: i + 1]), default=None)]
    )
    assert (
        collect_sorted_tuples(
            with_running_maxima(rows, "key", ORDER, {"m": "value"}), "id", "m"
        )
        == expected
    )


def test_forward_and_reverse_running_sums(rows, values):
    sums_df = with_running_sums(
        rows, "key", ORDER, up_to={"a": "value"}, onward={"b": "value"}
    )
    expected = brute_force_window(
        values, lambda group, i: [sum(known(group[: i + 1])), sum(known(group[i:]))]
    )
    assert collect_sorted_tuples(sums_df, "id", "a", "b") == expected


def test_hot_key_is_spread_across_partitions(spark, values):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = create_dataframe(
        session, values, "key string, time timestamp_ntz, id bigint, value bigint"
    )
    numbered_df = number_rows(df, "key", ORDER, "n").withColumn(
        "task", spark_partition_id()
    )
    partition_ids = [
        partition_id
        for key, _, partition_id in collect_sorted_tuples(
            numbered_df, "key", "n", "task"
        )
        if key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.7 * len(partition_ids)


def test_empty_input(rows):
    assert number_rows(rows.limit(0), [], ORDER, "n").count() == 0
    assert split_into_ranges(rows.limit(0), ORDER, 3) == []


@pytest.mark.parametrize("order", [["time", "id"], ["key", "id"]])
def test_range_splits_cover_all_rows_in_order(rows, order):
    splits = [
        collect_sorted_tuples(split_df, *order)
        for split_df in split_into_ranges(rows, order, 4)
    ]
    assert len(splits) == 4 and all(splits)
    assert [row for split in splits for row in split] == collect_sorted_tuples(
        rows, *order
    )


@pytest.mark.parametrize("minutes", [1, 33, 10**7])
def test_trailing_average_window_bounds_are_inclusive(rows, values, minutes):
    window_duration = timedelta(minutes=minutes)

    def compute_expected_mean(key, time):
        window_values = known(
            [
                row[3]
                for row in values
                if row[0] == key and time - window_duration <= row[1] <= time
            ]
        )
        return sum(window_values) / len(window_values) if window_values else None

    averages_df = trailing_average(
        rows, "key", "time", "value", window_duration, row_id="id", name="mean"
    )
    expected = [
        (row_id, compute_expected_mean(key, time)) for key, time, row_id, _ in values
    ]
    assert_same_rows(collect_sorted_tuples(averages_df, "id", "mean"), expected)


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_rows_per_key(spark, limit):
    df = spark.range(4000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    top_df = top_per_key(df, "key", [desc("id")], limit, "rank")
    assert collect_sorted_tuples(top_df, "id", "rank") == [
        (n, 2000 - n // 2) for n in range(4000 - 2 * limit, 4000)
    ]


def test_window_group_limit_is_applied_before_shuffle(rows):
    pre_shuffle_plan = get_physical_plan(last_per_key(rows, "key", ORDER)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
