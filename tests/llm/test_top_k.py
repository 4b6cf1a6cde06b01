import math
import random
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from answerloom.llm import queries
from answerloom.llm.top_k import SortedLists, no_random_access, top_k_search
from tests.compare import assert_matches_sql, assert_same_rows, data_dir
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@settings(deadline=None, max_examples=200)
@given(
    st.data(), st.integers(1, 40), st.integers(1, 5), st.sampled_from([2, 1000, 2**30])
)
def test_no_random_access_finds_top_k_and_breaks_ties_by_row_index(
    data, n_rows, k, max_magnitude
):
    components = st.integers(-max_magnitude, max_magnitude)
    query_vectors, vectors = (
        data.draw(arrays(np.int64, (n, 3), elements=components)) for n in (4, n_rows)
    )
    candidate_mask = ~data.draw(arrays(bool, (4, n_rows)))
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate((query_vectors @ vectors.T).tolist())
        for row in sorted(
            np.flatnonzero(candidate_mask[query]), key=lambda row: -scores[row]
        )[:k]
    ]
    assert sorted(
        zip(*no_random_access(query_vectors, vectors, candidate_mask, k))
    ) == sorted(expected)


def test_scan_terminates_early_when_top_k_rows_lead_every_list(monkeypatch):
    depths, original_read_on = [], SortedLists.read_on
    monkeypatch.setattr(
        SortedLists,
        "read_on",
        lambda lists: original_read_on(lists) or depths.append(lists.depth),
    )
    vectors = np.arange(1000)[:, None] * np.array([1, -1, 2])
    _, top_indices, _ = no_random_access(
        np.array([[1, -1, 1]]), vectors, np.ones((1, 1000), bool), 3
    )
    assert top_indices.tolist() == [997, 998, 999] and max(depths) < 20


def test_score_bounds_hold_at_every_depth_and_converge():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (200, 6)) * [1, 1, 9, 30, 0, 2] + [
        0,
        500,
        -70,
        0,
        3,
        0,
    ]
    lists = SortedLists(vectors, 9)
    for query in rng.integers(-9, 10, (30, 6)):
        lists.begin(query)
        while lists.depth < len(vectors):
            lists.read_on()
            lower, upper = lists.bounds(np.arange(len(vectors)))
            assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()
        np.testing.assert_array_equal(lower, upper)


def test_threshold_from_earlier_shards_shortens_scan_without_pruning_higher_scores(
    monkeypatch,
):
    depths, original_read_on = [], SortedLists.read_on
    monkeypatch.setattr(
        SortedLists,
        "read_on",
        lambda lists: original_read_on(lists) or depths.append(lists.depth),
    )
    vectors = np.random.default_rng(0).normal(0, 100, (1000, 64)).astype(np.int64)
    vectors[7] = 2 * vectors[0]
    search_args = vectors[:1], vectors, np.ones((1, 1000), bool), 5
    no_random_access(*search_args)
    baseline_depth = depths[-1]
    _, top_indices, _ = no_random_access(
        *search_args, {0: int(vectors[0] @ vectors[0])}
    )
    assert 7 in top_indices and depths[-1] <= 750 < baseline_depth


def test_sorted_lists_are_reusable_across_many_queries():
    rng = np.random.default_rng(0)
    query_vectors, vectors = (rng.integers(-9, 9, (n_rows, 6)) for n_rows in (700, 300))
    _, top_indices, _ = no_random_access(
        query_vectors, vectors, np.ones((700, 300), bool), 4
    )
    expected = np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :4]
    np.testing.assert_array_equal(
        top_indices.reshape(700, 4), np.sort(expected, axis=1)
    )


@pytest.mark.parametrize(("k", "rows_per_shard"), [(3, 40), (500, 40), (3, 6), (9, 6)])
def test_sharded_search_with_query_blocks_matches_brute_force(spark, k, rows_per_shard):
    rng = random.Random(0)
    valid_vectors = {
        id_ * 7 - 99: rng.choices([-0.5, -0.0004, 0.0, 0.25, 0.3], k=3)
        for id_ in range(120)
    }
    valid_vectors |= {1000: [], 1001: [0.5], 1002: [1e6, -1e6, 0.1, 0.2]}
    edge_case_rows = [
        (2000, None),
        (2001, [1.0, None]),
        (2002, [math.nan]),
        (2003, [-math.inf]),
        (None, [9.0]),
        (1001, [0.6]),
    ]
    vectors_df = documents(
        spark, [*valid_vectors.items(), *edge_case_rows, (1000, [])], VECTOR_SCHEMA
    )
    quantized = {
        id_: [math.floor(1024 * value) for value in vector]
        for id_, vector in valid_vectors.items()
    }
    expected = []
    for query_id in (id_ for id_ in valid_vectors if id_ > 600):
        scored = [
            (-sum(map(mul, quantized[query_id], vector)), id_)
            for id_, vector in quantized.items()
            if id_ != query_id
        ]
        expected += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scored)[:k], start=1)
        ]
    actual_df = top_k_search(
        vectors_df.filter("vec_id > 600"),
        vectors_df,
        k,
        rows_per_shard=rows_per_shard,
        queries_per_block=2,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_empty_input_returns_no_rows_and_scores_saturate_at_int64_max(spark):
    vectors_df = documents(spark, [(1, [1e300]), (2, [-1e300])], VECTOR_SCHEMA)
    assert (
        top_k_search(vectors_df.limit(0), vectors_df).collect()
        == top_k_search(vectors_df, vectors_df.limit(0)).collect()
        == []
    )
    actual_df = top_k_search(vectors_df, vectors_df, 1, exclude_own=False)
    assert_same_rows(actual_df.collect(), [(1, 1, 1, 2**63 - 1), (2, 1, 2, 2**63 - 1)])


def test_full_table_neighbours_match_sql_reference(spark):
    input_dir = data_dir("sf0.1")
    assert_matches_sql(
        queries.best_inner_products(spark, input_dir),
        queries.BEST_INNER_PRODUCTS_SQL,
        input_dir,
    )
