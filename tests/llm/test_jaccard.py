import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerloom.llm import jaccard, parcels, queries, set_trie
from answerloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from answerloom.llm.set_trie import SetTrie
from tests.compare import assert_matches_sql, assert_same_rows, data_dir
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    smallest_reachable,
)


def reference_jaccard_join(texts, n, threshold):
    sets = {}
    for id_, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[id_] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + bool(words))
        }
    pairs = combinations(sets, 2)
    links = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) > 0
    ]
    roots = smallest_reachable(sets, links)
    return [
        (id_, len(shingles), roots[id_], sum(id_ in link for link in links))
        for id_, shingles in sets.items()
    ]


def make_near_duplicates(rng, n_texts):
    """Generate texts from two seed texts, each by applying up to two random word edits to an earlier one."""
    texts = [random_words(rng, 80), random_words(rng, 30)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, rng.randrange(len(words)), len(words) - 1])
            words[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(2))
        texts.append(words)
    return [" ".join(words) for words in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.integers(1, 4), min_size=8, max_size=8).map(np.array),
    st.lists(st.booleans(), min_size=8, max_size=8).map(np.array),
    st.sampled_from([Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
    st.sampled_from([10, 1000]),
)
def test_trie_finds_similar_pairs_whose_first_common_token_is_owned(
    input_sets, weights, owned, threshold, max_cells
):
    sets = [np.array(sorted(tokens)) for tokens, _ in input_sets]
    sizes = np.array(
        [
            weights[tokens].sum() + n_unique
            for tokens, (_, n_unique) in zip(sets, input_sets)
        ]
    )
    expected = []
    for a, b in combinations(range(len(sets)), 2):
        common = np.intersect1d(sets[a], sets[b])
        overlap = int(weights[common].sum())
        if (
            Fraction(overlap, int(sizes[a] + sizes[b]) - overlap) >= threshold
            and owned[common[0]]
        ):
            expected.append([a, b])
    all_indices = np.arange(len(sets))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_trie, "MAX_PROBE_CELLS", max_cells)
        actual = SetTrie(sets, sizes, weights, all_indices).similar_pairs(
            all_indices, threshold, owned
        )
    assert sorted(actual.T.tolist()) == expected


@pytest.mark.parametrize(
    ("n", "threshold", "sets_per_block", "n_frequent"),
    [(5, 0.8, 1024, 1000), (2, 0.9, 4, 20)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, n, threshold, sets_per_block, n_frequent
):
    monkeypatch.setattr(jaccard, "MAX_FREQUENT_SHINGLES", n_frequent)
    rng = random.Random(n)
    long_text = " ".join(random_words(rng, 30_000))
    boundary_texts = ["1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7"]
    case_variants = [
        "Short TEXT",
        "short\x0b\ttext",
        "\N{GREEK CAPITAL LETTER OMEGA}",
        "\N{GREEK SMALL LETTER OMEGA}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *case_variants,
        *boundary_texts,
        long_text,
        f"{long_text} end",
        *make_near_duplicates(rng, 150),
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    duplicates = [
        *list(texts.items())[-5:],
        (None, long_text),
        (next(reversed(texts)), "\N{ROCKET} sorts last"),
    ]
    docs = documents(spark, [*texts.items(), *duplicates])
    result = cluster_by_jaccard(
        docs, shingle_words=n, threshold=threshold, sets_per_block=sets_per_block
    )
    assert_same_rows(
        result.collect(), reference_jaccard_join(texts, n, Fraction(str(threshold)))
    )


@pytest.mark.parametrize(
    ("max_copied_sets", "max_direct_buckets"), [(1000, 1000), (2, 1)]
)
def test_skipping_duplicate_postings_preserves_clusters(
    spark, monkeypatch, max_copied_sets, max_direct_buckets
):
    monkeypatch.setattr(jaccard, "MAX_COPIED_SETS", max_copied_sets)
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", max_direct_buckets)
    captured = []
    shared_tokens = jaccard._shared_tokens
    monkeypatch.setattr(
        jaccard,
        "_shared_tokens",
        lambda *args: captured.append(shared_tokens(*args)) or captured[0],
    )
    variants = make_near_duplicates(random.Random(0), 40)
    texts = dict(
        enumerate(
            [
                *variants,
                *variants,
                None,
                "",
                *[variants[0], variants[0].replace(" ", "\n")] * 25,
            ]
        )
    )
    result = cluster_by_jaccard(documents(spark, texts.items()))
    assert_same_rows(result.collect(), reference_jaccard_join(texts, 5, Fraction(4, 5)))
    max_indexed_id = max(row.doc_id for row in captured[0].collect())
    assert max_indexed_id in (range(40) if max_copied_sets > 40 else range(40, 80))


def test_drop_near_duplicates_keeps_first_row_per_cluster_with_all_columns(spark):
    retained_rows = [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
        (None, "a b"),
        (None, "a b"),
    ]
    result = drop_near_duplicates(
        documents(spark, [*retained_rows, (2, "A B"), (5, "c"), (5, "d")])
    )
    assert_same_rows(
        result.collect(), [(*row, *CLASHING_NAMES) for row in retained_rows]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_near_duplicate_documents_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_documents(spark, input_dir),
        queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
        input_dir,
    )
