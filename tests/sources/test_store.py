from pathlib import Path

import pytest

from recordloom.operators.merging import MergeRule
from recordloom.sources.store import INCREMENTS_PER_GENERATION, Store
from tests.tables import create_dataframe, collect_sorted_tuples


def make_numbers_df(spark, *values):
    return create_dataframe(spark, [(value,) for value in values], "n int")


def test_previous_snapshot_stays_readable_after_replace(spark, output):
    store = Store(spark, output)
    original_df = store.replace("t", make_numbers_df(spark, 1))
    store.replace("t", original_df.selectExpr("n + 1 AS n"))
    assert collect_sorted_tuples(original_df) == [(1,)]
    assert collect_sorted_tuples(Store(spark, output).read("t")) == [(2,)]
    (unused_folder,) = store.unused_folders()
    assert collect_sorted_tuples(spark.read.parquet(unused_folder)) == [(1,)]


def test_failed_transaction_rolls_back(spark, output):
    store = Store(spark, output)
    store.replace("a", make_numbers_df(spark, 1))
    failing_df = spark.range(1).selectExpr("int(raise_error('lost an executor')) AS n")
    with pytest.raises(Exception, match="lost an executor"), store.transaction(
        batch_id=4
    ):
        store.append("a", make_numbers_df(spark, 2))
        assert collect_sorted_tuples(Store(spark, output).read("a")) == [(1,)]
        store.replace_all({"b": make_numbers_df(spark, 3), "c": failing_df})
    for reader in (store, Store(spark, output)):
        assert (
            reader.tables(),
            reader.last_batch,
            collect_sorted_tuples(reader.read("a")),
        ) == (["a"], -1, [(1,)])


def test_increments_are_merged_and_compacted(spark, output):
    store = Store(spark, output)
    rule = MergeRule(["key"], summed=["n"])
    num_batches = INCREMENTS_PER_GENERATION + 1
    for batch_id in range(num_batches):
        rows = [("all", batch_id, 1), (f"only{batch_id}", batch_id, 1)]
        store.merge(
            "t", create_dataframe(spark, rows, "key string, batch int, n bigint"), rule
        )
    merged_df = Store(spark, output).read("t")
    assert collect_sorted_tuples(merged_df) == [
        ("all", num_batches - 1, num_batches),
        *[(f"only{b}", b, 1) for b in range(num_batches)],
    ]
    assert len({Path(file).parent for file in merged_df.inputFiles()}) == 2
    keys_df = create_dataframe(spark, [("all",)], "key string")
    assert collect_sorted_tuples(store.read("t", matching=keys_df)) == [
        ("all", num_batches - 1, num_batches)
    ]


def test_dropped_partitions_are_removed_from_table_and_listed_as_unused(spark, output):
    def make_daily_df(*rows):
        return create_dataframe(spark, rows, "n int, day string")

    store = Store(spark, output)
    store.exchange_partitions(
        "t", "day", lambda day: False, make_daily_df((1, "a"), (2, "b"), (3, "c"))
    )
    store.exchange_partitions(
        "t", "day", lambda day: day < "c", make_daily_df((4, "b"))
    )
    assert collect_sorted_tuples(Store(spark, output).read("t")) == [(3, "c"), (4, "b")]
    assert [Path(path).name for path in store.unused_folders()] == ["day=a", "day=b"]


def test_rejects_conflicting_write_from_second_writer(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.replace("t", make_numbers_df(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.replace("t", make_numbers_df(spark, 2))
    assert collect_sorted_tuples(second_writer.read("t")) == [(1,)]


def test_schema_mismatch_and_missing_table_raise_descriptive_errors(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name] *"))
    assert collect_sorted_tuples(store.append("t", make_numbers_df(spark, 1))) == [(1,)]
    with pytest.raises(ValueError, match="holds struct<n:int>"):
        store.append("t", spark.range(1))
    with pytest.raises(LookupError, match="no table u"):
        store.read("u")
