from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import col, greatest, lit

from answerloom.columns import ROW_ID
from answerloom.functions.seeding import random_sort_key
from answerloom.operators.identity import assign_row_ids
from answerloom.operators.sampling import (
    cap_source,
    sample_per_group,
    find_cutoff,
    sample_unkeyed_rows,
    sample_rows,
    sample_until_distinct,
)
from answerloom.session import create_local_dataframe, session_settings
from tests.support import (
    digest,
    collect_ordered,
    get_executed_plan,
    make_text_source,
    collect_tuples,
)


def sort_by_salted_hash(ids, salt):
    return sorted(ids, key=lambda id_: digest(f"{salt}:{id_}"))


def make_range_df(spark, n_rows, n_partitions=3):
    return assign_row_ids(spark.range(0, n_rows, 1, n_partitions), "id")


@pytest.mark.parametrize("limit", [None, 0, 100, 101])
def test_sampling_preserves_rows_and_order_when_limit_is_disabled_or_not_exceeded(
    spark, limit
):
    assert collect_ordered(sample_rows(make_range_df(spark, 100), limit, seed=1)) == [
        (id_,) for id_ in range(100)
    ]


@pytest.mark.parametrize(
    ("limit", "n_partitions"), [(1, 1), (10, 7), (500, 2), (999, 13)]
)
def test_sampling_selects_lowest_sort_keys_in_order(spark, limit, n_partitions):
    sample_df = sample_rows(make_range_df(spark, 1000, n_partitions), limit, seed=7)
    assert [id_ for (id_,) in collect_ordered(sample_df)] == sort_by_salted_hash(
        range(1000), "gen:7"
    )[:limit]


def test_source_cap_uses_separate_seed(spark):
    assert [
        id_ for (id_,) in collect_ordered(cap_source(make_range_df(spark, 100), 10))
    ] == sort_by_salted_hash(range(100), "src:42")[:10]


def test_rejects_negative_limits(spark):
    df = make_range_df(spark, 3)
    for sample_fn in (
        lambda: cap_source(df, -1),
        lambda: sample_per_group(df, ["id"], -1, "salt"),
        lambda: sample_unkeyed_rows(df, -1, 0),
    ):
        with pytest.raises(ValueError, match="-1 rows"):
            sample_fn()


def test_sampling_avoids_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        sample_rows(make_range_df(spark, 1000), 500, seed=1)
    )


def test_small_sample_prunes_files_without_sampled_rows(spark, tmp_path):
    spark.range(0, 400, 1, 40).write.parquet(str(tmp_path / "many files"))
    source_df = spark.read.parquet(str(tmp_path / "many files"))
    expected = [
        (id_,)
        for id_ in sort_by_salted_hash(
            sort_by_salted_hash(range(400), "src:42")[:9], "gen:1"
        )[:3]
    ]

    def cap_and_sample(df):
        return sample_rows(cap_source(assign_row_ids(df, "id"), 9), 3, seed=1)

    assert collect_ordered(cap_and_sample(source_df)) == expected
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        assert cap_and_sample(source_df).rdd.getNumPartitions() == len(
            {id_ // 10 for (id_,) in expected}
        )
    for derived_df in (
        source_df.distinct(),
        source_df.filter("id < 100").union(spark.range(100, 400)),
        source_df.join(source_df, "id"),
    ):
        assert collect_ordered(cap_and_sample(derived_df)) == expected


@pytest.mark.parametrize("n", [1, 2500, 5999, 6000])
@pytest.mark.parametrize("n_copies_of_one_id", [1, 2000])
def test_cutoff_is_exact_across_multiple_passes(spark, n, n_copies_of_one_id):
    df = spark.range(6000).select(
        greatest("id", lit(n_copies_of_one_id - 1)).alias(ROW_ID)
    )
    keys = sorted(
        digest(f"s:{max(id_, n_copies_of_one_id - 1)}") for id_ in range(6000)
    )
    cutoff_key = keys[n - 1]
    cutoff = find_cutoff(df, random_sort_key("s", col(ROW_ID)), n, 6000, max_keys=150)
    assert cutoff == (cutoff_key, keys.count(cutoff_key), n - keys.index(cutoff_key))


def test_sample_size_is_exact_with_duplicate_ids(spark):
    df = assign_row_ids(
        spark.range(90).select((col("id") / 30).cast("int").alias("id")), "id"
    )
    assert sample_rows(df, 40, seed=3).count() == 40


def test_groups_are_sampled_independently(spark):
    groups = {
        "hot": range(900),
        None: range(900, 960),
        "full": range(960, 980),
        "small": range(980, 983),
    }
    df = create_local_dataframe(
        spark,
        [(name, id_) for name, ids in groups.items() for id_ in ids],
        "name string, id bigint",
    )
    sampled = collect_ordered(
        sample_per_group(assign_row_ids(df.repartition(5), "id"), ["name"], 20, "salt")
    )
    for name, ids in groups.items():
        expected = sort_by_salted_hash(ids, "salt")[:20] if len(ids) > 20 else list(ids)
        assert [id_ for group, id_ in sampled if group == name] == expected


def test_unkeyed_duplicate_rows_are_sampled_individually(spark):
    population = [("hot", "x")] * 3000 + [(None, None)] * 1000 + [("", None)] * 500
    population += [(str(number), "y") for number in range(1500)]
    df = create_local_dataframe(spark, population, "text string, label string")
    sample_counts = Counter(
        collect_tuples(sample_unkeyed_rows(df, 600, seed=42, copies_per_slice=700))
    )
    assert sample_counts.total() == 600
    for row, n_copies in Counter(population).items():
        assert sample_counts[row] <= n_copies
        assert abs(sample_counts[row] - n_copies / 10) <= 1.5 * sqrt(n_copies)
    reordered_df = create_local_dataframe(
        spark, reversed(population), "text string, label string"
    ).repartition(5)
    assert (
        Counter(collect_tuples(sample_unkeyed_rows(reordered_df, 600, seed=42)))
        == sample_counts
    )
    assert (
        Counter(collect_tuples(sample_unkeyed_rows(df, 600, seed=43))) != sample_counts
    )


@pytest.mark.parametrize("n_texts", [0, 1, 12, 99])
def test_sampling_stops_at_target_distinct_count(spark, n_texts):
    texts = [
        None if id_ % 7 == 0 else "hot" if id_ % 2 else str(id_ % 40)
        for id_ in range(120)
    ]
    first_by_text = {}
    for draw_no, id_ in enumerate(sort_by_salted_hash(range(120), "gen:5"), start=1):
        if len(first_by_text) < n_texts:
            first_by_text.setdefault(texts[id_], (id_, texts[id_], draw_no))
    sample_size = max((draw_no for *_, draw_no in first_by_text.values()), default=0)
    sample_df = sample_until_distinct(
        make_text_source(spark, texts).rows, "text", n_texts, seed=5
    )
    assert collect_ordered(sample_df) == [
        (*row, sample_size) for row in first_by_text.values()
    ]
