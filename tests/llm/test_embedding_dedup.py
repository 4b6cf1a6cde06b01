import math

import numpy as np

from answerloom.llm import embedding_dedup
from answerloom.llm.embedding_dedup import IndexSettings, cluster_embeddings
from answerloom.llm.flat_graph import NO_NODE, FlatGraph, robust_prune
from answerloom.llm.queries import near_duplicate_embeddings
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, smallest_reachable

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(n_base, n_pairs, n_clustered):
    """Generate random unit vectors, some with a neighbour near the similarity threshold, plus one dense cluster."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(n_base, 32)))
    neighbours = base[:n_pairs] + rng.normal(size=(n_pairs, 32)) * 0.06
    return normalize_vectors(
        np.vstack(
            [base, neighbours, base[-1] + rng.normal(size=(n_clustered, 32)) * 0.02]
        )
    )


def make_single_label_df(spark, vectors):
    return documents(
        spark,
        [(id_, vector, 0) for id_, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )


def expected_adjacency_matrix(vectors, labels=0):
    return (
        (vectors @ vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.array([[2, 3, 0, 1, NO_NODE]])
    assert robust_prune(points, np.array([0]), candidates, 3, 1.2).tolist() == [
        [1, 3, NO_NODE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, 2.5).tolist() == [
        [1, 3, 2]
    ]


def test_range_search_covers_cluster_larger_than_beam_width():
    points = make_clustered_vectors(500, 100, 300).astype(np.float32)
    actual = np.zeros((len(points),) * 2, bool)
    actual[
        tuple(FlatGraph.build(points, 16, 16, 1.2).range_search(points, 0.93, 16))
    ] = True
    expected = expected_adjacency_matrix(points)
    assert (
        actual[expected].mean() > 0.99
        and (actual | actual.T)[:100][expected[:100]].mean() > 0.9
    )


def test_per_label_dedup_meets_recall_target_without_false_positives(spark, tmp_path):
    vectors = make_clustered_vectors(1500, 300, 400)
    labels = np.where(np.arange(len(vectors)) % 7 == 0, 1, 0)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    documents(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = near_duplicate_embeddings(spark, str(tmp_path)).orderBy("vec_id").toArrow()
    expected = expected_adjacency_matrix(vectors, labels)
    n_found = result["n_links"].to_numpy()
    n_true = expected.sum(axis=1)
    roots = np.array(
        list(
            smallest_reachable(
                range(len(vectors)), np.argwhere(expected).tolist()
            ).values()
        )
    )
    assert (n_found <= n_true).all() and (n_found / np.maximum(n_true, 1))[
        n_true > 0
    ].mean() >= 0.95
    components = result["component_id"].to_numpy()
    assert (roots[components] == roots).all() and (components == roots).mean() > 0.99
    assert result["audited_recall"][0].as_py() >= 0.95


def test_low_recall_index_is_widened_until_audit_passes(spark, caplog):
    vectors = make_clustered_vectors(200, 120, 60)
    df = documents(
        spark,
        [(id_, vector, None) for id_, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    low_recall = IndexSettings(
        cell_size=24, overlap=1, block_size=40, max_centroids=5, max_fitted=100, beam=4
    )
    result = (
        cluster_embeddings(df, index=low_recall, min_recall=0.99, label_column=None)
        .orderBy("vec_id")
        .toArrow()
    )
    n_found = result["n_links"].to_numpy()
    n_true = expected_adjacency_matrix(vectors).sum(axis=1)
    assert "recall of only" in caplog.text
    assert (n_found <= n_true).all() and (n_found / np.maximum(n_true, 1))[
        n_true > 0
    ].mean() >= 0.99


def test_full_audit_reports_exact_recall(spark):
    vectors = make_clustered_vectors(400, 30, 0)
    low_recall = IndexSettings(cell_size=24, overlap=1, max_fitted=100)
    result = (
        cluster_embeddings(
            make_single_label_df(spark, vectors), index=low_recall, min_recall=0
        )
        .orderBy("vec_id")
        .toArrow()
    )
    recall = (
        result["n_links"].to_numpy().sum() / expected_adjacency_matrix(vectors).sum()
    )
    assert recall < 1 and math.isclose(result["audited_recall"][0].as_py(), recall)


def test_input_without_duplicates_scans_twice_and_estimates_recall_from_probes(
    spark, monkeypatch
):
    scans = []
    count_links = embedding_dedup._count_links_exactly
    monkeypatch.setattr(
        embedding_dedup,
        "_count_links_exactly",
        lambda *args: scans.append(1) or count_links(*args),
    )
    low_recall = IndexSettings(cell_size=24, overlap=1)
    result = cluster_embeddings(
        make_single_label_df(spark, make_clustered_vectors(2000, 0, 0)),
        index=low_recall,
        min_recall=0,
        n_audited=50,
    ).collect()
    assert_same_rows(
        [row[:4] for row in result], [(id_, 0, id_, True) for id_ in range(2000)]
    )
    assert len(scans) == 2 and 0.2 < result[0].audited_recall < 1


def test_low_probe_recall_widens_index_to_find_rare_duplicates(spark, caplog):
    vectors = make_clustered_vectors(2000, 20, 0)
    result = cluster_embeddings(
        make_single_label_df(spark, vectors),
        index=IndexSettings(cell_size=24, overlap=1),
        n_audited=100,
    )
    assert "recall of only" in caplog.text
    assert (
        result.orderBy("vec_id").toArrow()["n_links"].to_pylist()
        == expected_adjacency_matrix(vectors).sum(axis=1).tolist()
    )


def test_falls_back_to_exact_search_after_max_attempts(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    vectors = make_clustered_vectors(2000, 400, 50)
    result = cluster_embeddings(
        make_single_label_df(spark, vectors),
        index=IndexSettings(cell_size=24, overlap=1),
    )
    expected = expected_adjacency_matrix(vectors)
    roots = smallest_reachable(range(len(vectors)), np.argwhere(expected).tolist())
    assert_same_rows(
        result.collect(),
        [
            (id_, expected[id_].sum(), root, id_ == root, 1.0)
            for id_, root in roots.items()
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    df = make_single_label_df(spark, np.array([[1.0, 0, 0, 0], [1, 1, 1, 1]]))
    for index in (IndexSettings(), None):
        assert [
            row.n_links for row in cluster_embeddings(df, 0.5, index).collect()
        ] == [1, 1]


def test_audited_recall_is_null_without_similar_pairs(spark, caplog):
    result = cluster_embeddings(
        documents(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], VECTOR_SCHEMA)
    )
    assert [row.audited_recall for row in result.collect()] == [None, None]
    assert (
        dict(result.dtypes)["audited_recall"] == "double"
        and "recall of only" not in caplog.text
    )


def test_duplicates_cluster_and_invalid_or_unmatched_vectors_are_singletons(spark):
    chain = [
        (9, [1.0, 0.0], 1),
        (8, [1.0, 0.0], 1),
        (7, [1e300, 3e299], 1),
        (6, [1e-300, 7e-301], 1),
    ]
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    singletons = [
        *((10 + i, vector, 1) for i, vector in enumerate(vectors)),
        (1, [1.0, 0.0], 2),
    ]
    singletons += [(2, [1.0, 0.0], None), (3, [1.0, 0.0], None)]
    result = cluster_embeddings(
        documents(
            spark, [*chain, *chain, *singletons, (None, [1.0, 0.0], 1)], VECTOR_SCHEMA
        )
    )
    linked = [(9, 2, 6, False), (8, 2, 6, False), (7, 3, 6, False), (6, 1, 6, True)]
    assert_same_rows(
        result.drop("audited_recall").collect(),
        [*linked, *((id_, 0, id_, True) for id_, *_ in singletons)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(documents(spark, [], VECTOR_SCHEMA)).collect() == []
