import pytest
from pyspark.sql.functions import col, spark_partition_id

from recordloom.operators.filtering import find
from recordloom.operators.joins import join_dimension
from recordloom.operators.merging import MergeRule, merge_rows
from recordloom.operators.nesting import embed_many, shred
from recordloom.operators.sampling import sample_exactly, sample_fraction
from tests.tables import create_dataframe, get_physical_plan, collect_sorted_tuples


def make_skewed_tables(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    fact_df = spark.range(3000).selectExpr("id", key_expr)
    return fact_df, spark.range(0, 2000, 7).selectExpr("int(id) AS key", "-id AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how):
    fact_df, dimension_df = make_skewed_tables(unbroadcast)
    salted_df = join_dimension(fact_df, dimension_df, "key", spread_by="id", how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        fact_df.join(dimension_df, "key", how), *salted_df.columns
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(unbroadcast):
    session = unbroadcast.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = join_dimension(
        *make_skewed_tables(session), "key", spread_by="id"
    ).withColumn("task", spark_partition_id())
    for key in (7, None):
        partition_ids = [
            partition_id
            for row_key, partition_id in collect_sorted_tuples(joined_df, "key", "task")
            if row_key == key
        ]
        assert max(map(partition_ids.count, set(partition_ids))) < 0.7 * len(
            partition_ids
        )


def test_small_dimension_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        join_dimension(*make_skewed_tables(spark), "key", spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_incremental_merge_matches_single_merge(spark):
    rule = MergeRule(
        ["key"], order=["seq"], summed=["n"], greatest=["peak"], unioned=["tags"]
    )
    schema = "key string, seq int, text string, n bigint, peak int, tags array<int>"
    first_df, second_df, third_df = (
        create_dataframe(spark, rows, schema)
        for rows in (
            [("x", 5, "old", 1, 9, [3]), (None, 1, "a", 1, None, [])],
            [("x", 2, "late", 1, None, [1, 3])],
            [("x", 5, None, 1, 4, [2]), (None, 2, "b", 1, None, None)],
        )
    )
    expected = [(None, 2, "b", 2, None, []), ("x", 5, None, 3, 9, [1, 2, 3])]
    assert (
        collect_sorted_tuples(merge_rows(rule, first_df, second_df, third_df))
        == expected
    )
    assert (
        collect_sorted_tuples(
            merge_rows(rule, first_df, merge_rows(rule, second_df, third_df))
        )
        == expected
    )


def test_embed_many_paginates_children(spark):
    parents_df = create_dataframe(spark, [("big",), ("none",)], "key string")
    children_df = create_dataframe(
        spark, [*[("big", n) for n in (4, 2, 5, 1, 3)], ("lost", 1)], "of string, n int"
    )
    paginated_df = embed_many(
        parents_df,
        children_df,
        "ns",
        key="key",
        child_key="of",
        item="n",
        order="n",
        page_size=2,
    )
    assert collect_sorted_tuples(paginated_df) == [
        ("big", 1, [1, 2]),
        ("big", 2, [3, 4]),
        ("big", 3, [5]),
        ("none", 1, []),
    ]


def test_shred_creates_tables_for_all_nesting_levels(spark):
    document = (
        "d",
        {"name": "o"},
        [{"n": 1, "tags": ["x", None]}, None, {"n": 3, "tags": []}],
    )
    parts_type = "array<struct<n: int, tags: array<string>>>"
    schema = f"id string, owner struct<name: string>, parts {parts_type}"
    tables = shred(
        create_dataframe(spark, [document, ("e", None, None)], schema), "doc", col("id")
    )
    assert {name: collect_sorted_tuples(df) for name, df in tables.items()} == {
        "doc": [("d", None, "d"), ("e", None, "e")],
        "doc_owner": [("d/1", "d", "o")],
        "doc_parts": [("d/1", "d", 1), ("d/2", "d", None), ("d/3", "d", 3)],
        "doc_parts_tags": [("d/1/1", "d/1", "x"), ("d/1/2", "d/1", None)],
    }


def test_find_filters_sorts_and_paginates(spark):
    df = spark.range(10).selectExpr(
        "id", "struct(if(id < 6, 'a b', NULL) AS kind) AS meta"
    )
    assert collect_sorted_tuples(
        find(df, "meta.kind=a+b", ["id"], ["id:desc"], skip=1, limit=2)
    ) == [(3,), (4,)]
    assert collect_sorted_tuples(
        find(df, "", ["id"], ["id"], limit=2, start_after="7")
    ) == [(8,), (9,)]
    assert collect_sorted_tuples(find(df, "id=01&id=7.0&id=x&id=2.5", ["id"])) == [
        (1,),
        (7,),
    ]
    assert find(df, "meta.kind=' OR '1'='1").count() == 0
    for query in ("missing=1", "meta=1", "id"):
        with pytest.raises(ValueError):
            find(df, query)


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(10_000)
    fraction_sample = collect_sorted_tuples(sample_fraction(df, "id", 0.1, seed=1))
    assert abs(len(fraction_sample) - 1000) < 150
    assert fraction_sample == collect_sorted_tuples(
        sample_fraction(df.repartition(3), "id", 0.1, seed=1)
    )
    assert (
        len(
            set(fraction_sample)
            & set(collect_sorted_tuples(sample_fraction(df, "id", 0.1, seed=2)))
        )
        < 200
    )
    exact_sample = collect_sorted_tuples(sample_exactly(df, "id", 400, seed=1))
    assert (
        len(set(exact_sample)) == 400
        and 150 < sum(n < 5000 for (n,) in exact_sample) < 250
    )
