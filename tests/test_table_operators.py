import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, least, lit, md5, shiftright, spark_partition_id

from answerloom.columns import spelling
from answerloom.operators.dedup import deduplicate_rows
from answerloom.operators.identity import assign_row_ids
from answerloom.operators.lookup import join_lookup
from answerloom.operators.numbering import hash_ranges, number_rows
from answerloom.operators.salting import cluster_by, salt_count
from answerloom.operators.union import stack
from answerloom.session import create_local_dataframe, session_settings
from tests.compare import assert_same_rows
from tests.support import (
    TRICKY_TEXTS,
    digest,
    collect_ordered,
    get_executed_plan,
    make_text_source,
    collect_tuples,
)

NAN = float("nan")


def get_deduplicated_ids(spark, values, ddl):
    df = create_local_dataframe(
        spark, enumerate(values), f"id int, value {ddl}"
    ).repartition(3)
    return sorted(
        row.id for row in deduplicate_rows(df, order_by="id").select("id").collect()
    )


def test_deduplication_keeps_first_row_per_exact_text(spark):
    texts = [None, "", *TRICKY_TEXTS]
    deduplicated_df = deduplicate_rows(
        make_text_source(spark, texts + texts[::-1]).rows, ["text"]
    )
    assert collect_ordered(deduplicated_df) == list(enumerate(texts))
    assert deduplicate_rows(deduplicated_df, ["text"]).count() == len(texts)


@pytest.mark.parametrize(
    ("ddl", "values", "expected"),
    [
        ("double", [-0.0, 0.0, NAN, None, NAN, None], [0, 2, 3]),
        (
            "array<string>",
            [None, [], [None], ["a", "b"], ["b", "a"], ["a", "b"], []],
            [0, 1, 2, 3, 4],
        ),
        (
            "struct<x: double>",
            [None, {"x": None}, {"x": 0.0}, {"x": -0.0}, None],
            [0, 1, 2],
        ),
        (
            "map<string, int>",
            [[("a", 1), ("b", 2)], [("b", 2), ("a", 1)], [("a", 2)], None],
            [0, 2, 3],
        ),
        (
            "array<struct<m: map<int, int>>>",
            [[{"m": [(1, 1), (2, 2)]}], [{"m": [(2, 2), (1, 1)]}], [None]],
            [0, 2],
        ),
    ],
)
def test_full_row_deduplication_compares_by_value(spark, ddl, values, expected):
    assert get_deduplicated_ids(spark, values, ddl) == expected


def test_deduplication_rejects_unknown_column(spark):
    with pytest.raises(KeyError):
        deduplicate_rows(make_text_source(spark, ["a"]).rows, ["Text"])


def test_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(100).withColumn("text", col("id").cast("string"))
    plan = get_executed_plan(deduplicate_rows(df, ["text"], "id"))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_rows_are_numbered_without_gaps(spark, n_rows):
    ids = random.Random(n_rows).sample(
        [*range(-1000, 1000), *range(2**60, 2**60 + 1000)], n_rows
    )
    numbered_df = number_rows(
        create_local_dataframe(spark, [(id_,) for id_ in ids], "id bigint"), ["id"]
    )
    assert sorted(collect_tuples(numbered_df)) == [
        (id_, row_no) for row_no, id_ in enumerate(sorted(ids))
    ]
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_numbering_supports_composite_and_string_sort_keys(spark):
    keys = [(text, number) for text in TRICKY_TEXTS[:-1] for number in range(20)]
    numbered_df = number_rows(
        create_local_dataframe(spark, keys, "text string, number int"),
        ["text", "number"],
    )
    assert_same_rows(
        numbered_df.collect(),
        [(*key, row_no) for row_no, key in enumerate(sorted(keys))],
    )


def test_numbering_supports_predefined_hash_ranges(spark):
    df = spark.range(500).select(md5(col("id").cast("string")).alias("key"))
    numbered_df = number_rows(df, ["key"], ranges=hash_ranges(spark, col("key")))
    assert [key for key, _ in collect_tuples(numbered_df.orderBy("row_no"))] == sorted(
        digest(str(id_)) for id_ in range(500)
    )


def test_weighted_numbering_computes_running_total_per_group(spark):
    groups = {"hot": range(0, 1200, 2), None: range(1, 100, 2), "tiny": [5001]}
    rows = [(name, id_, id_ % 5) for name, ids in groups.items() for id_ in ids]
    df = create_local_dataframe(spark, rows, "name string, id int, size bigint")
    expected = [
        (name, id_, id_ % 5, offset)
        for name, ids in groups.items()
        for id_, offset in zip(ids, accumulate((id_ % 5 for id_ in ids), initial=0))
    ]
    assert_same_rows(
        number_rows(df, ["id"], within=["name"], weight=col("size")).collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_broadcast_and_salted_joins_return_same_rows(spark, how, max_broadcast_bytes):
    keys = ["hot"] * 300 + [None] * 100 + ["rare", "unknown"]
    values = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    df = create_local_dataframe(spark, enumerate(keys), "id int, key string")
    lookup_df = create_local_dataframe(spark, values.items(), "key string, value int")
    joined_df = join_lookup(
        df,
        lookup_df,
        ["key"],
        how,
        max_broadcast_bytes=max_broadcast_bytes,
        rows_per_salt=10,
    )
    expected = [
        (id_, key, values.get(key))
        for id_, key in enumerate(keys)
        if how == "left" or key in values
    ]
    assert ("Broadcast" in get_executed_plan(joined_df)) == (max_broadcast_bytes > 0)
    assert_same_rows(joined_df.collect(), expected)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(8000).withColumn("key", least("id", lit(100)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(
            df,
            spark.range(101).toDF("key"),
            ["key"],
            max_broadcast_bytes=0,
            rows_per_salt=100,
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 8000 / 3


def test_clustering_splits_only_skewed_keys_across_partitions(spark):
    df = spark.range(8000).withColumn("key", least(shiftright("id", 3), lit(20)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        clustered_df = cluster_by(
            df, ["key"], salt_count(df, ["key"], rows_per_salt=100)
        )
        partitions_per_key = Counter(
            key
            for key, _ in set(
                collect_tuples(clustered_df.select("key", spark_partition_id()))
            )
        )
    assert partitions_per_key.pop(20) > 4
    assert set(partitions_per_key.values()) == {1}


def test_union_matches_column_names_exactly_and_widens_types(spark):
    first_df = create_local_dataframe(
        spark,
        [(1, "x", 1, True), (0, None, 2, None)],
        "b bigint, a string, n int, flag boolean",
    )
    second_df = create_local_dataframe(
        spark,
        [(2**53 + 1, "k", 0.5, "no")],
        "a bigint, A_ string, n double, flag string",
    )
    third_df = create_local_dataframe(spark, [("upper",)], "A string")
    union_df = stack(
        [
            assign_row_ids(first_df, "n"),
            assign_row_ids(second_df, "A_"),
            assign_row_ids(third_df, "A"),
        ]
    )
    assert [spelling(field) for field in union_df.schema][:-2] == [
        "b",
        "a",
        "n",
        "flag",
        "A_",
        "A",
    ]
    assert collect_ordered(union_df) == [
        (1, "x", 1.0, "True", None, None),
        (0, None, 2.0, None, None, None),
        (None, "9007199254740993", 0.5, "no", "k", None),
        (None, None, None, None, None, "upper"),
    ]
