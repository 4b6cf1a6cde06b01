import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from answerloom.llm.components import connected_components, summarize_links
from answerloom.session import create_local_dataframe
from tests.llm.corpus import smallest_reachable
from tests.support import collect_tuples


@settings(deadline=None)
@given(
    st.permutations(range(-5, 5)),
    st.sets(st.frozensets(st.integers(0, 9), min_size=2, max_size=2), max_size=12),
)
def test_summarize_links_returns_weighted_degree_and_min_reachable_id(ids, links):
    ids, n_copies = np.array(ids), np.arange(1, 11)
    left, right = np.array(list(map(sorted, links)), np.int64).reshape(-1, 2).T
    roots = smallest_reachable(ids, zip(ids[left], ids[right]))
    counts = [
        n_copies[right[left == node]].sum() + n_copies[left[right == node]].sum()
        for node in range(10)
    ]
    expected = [
        {"id": id_, "n_links": count, "root": roots[id_]}
        for id_, count in zip(ids, counts)
        if count
    ]
    assert (
        summarize_links(
            ids, n_copies, [(left[:4], right[:4]), (left[4:], right[4:])]
        ).to_pylist()
        == expected
    )


def test_connected_components_labels_chains_and_stars_with_min_id(spark):
    shuffled = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(100, 160)),
        *((999, leaf) for leaf in range(200, 300)),
        (5000, 5000),
    ]
    roots = smallest_reachable({id_ for edge in edges for id_ in edge}, edges)
    result = connected_components(
        create_local_dataframe(spark, edges * 2, "left long, right long")
    )
    assert sorted(collect_tuples(result)) == sorted(
        (id_, root) for id_, root in roots.items() if id_ != root
    )
