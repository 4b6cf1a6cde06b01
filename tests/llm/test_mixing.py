import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg

from answerloom.llm import mixing
from answerloom.llm.mixing import mix_sources, plan_mix
from answerloom.llm.queries import source_mix
from answerloom.storage.scratch import materialize
from tests.compare import assert_same_rows, connect, data_dir
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def assert_meets_targets(plan, rows):
    sizes = {id_: len((text or "").encode().split()) for id_, text, _ in rows}
    totals = Counter()
    for id_, _, source in rows:
        totals[source] += sizes[id_]
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(sorted(totals, key=lambda name: (name is None, name)))
    }
    low, high = 0, totals.total()
    for _ in range(100):
        targets = {
            name: min(weight * (low + high) / 2, 3 * totals[name])
            for name, weight in weights.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < totals.total()
            else (low, (low + high) / 2)
        )

    assert sorted((row.doc_id, row["size"]) for row in plan) == sorted(sizes.items())
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.n_copies - row.target / max(row.source_size, 1)) < 1
            and row.n_copies <= 3
        )
    for source, group in by_source.items():
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row["size"] for row in group) / 2 + 1e-6
        )


def test_plan_is_within_half_a_document_of_targets_and_independent_of_partitioning(
    spark,
):
    rng = random.Random(0)
    sources = ["hot"] * 20 + [
        "b",
        "B",
        "B",
        "",
        None,
        "\N{ROCKET}",
        "\N{REPLACEMENT CHARACTER}",
    ]
    texts = [*EDGE_CASE_TEXTS, *("word " * rng.randrange(1, 200) for _ in range(600))]
    rows = [
        *((id_, text, rng.choice(sources)) for id_, text in enumerate(texts)),
        (-1, None, "wordless"),
    ]
    docs = documents(spark, rows, DOCUMENT_SCHEMA)
    plan = plan_mix(docs, (1, 2, 3), fan_in=8).collect()
    assert_meets_targets(plan, rows)
    assert_same_rows(
        plan_mix(docs.repartition(5, "text"), (1, 2, 3), fan_in=8).collect(), plan
    )


def test_sampling_rate_is_independent_of_document_size(spark):
    rows = [(id_, "word " * (1, 10, 100)[id_ % 3], "only") for id_ in range(9000)]
    plan = plan_mix(documents(spark, rows, DOCUMENT_SCHEMA), {"only": 1}, share=1.3)
    means = [row[1] for row in plan.groupBy("size").agg(avg("n_copies")).collect()]
    assert means == [pytest.approx(1.3, abs=0.03)] * 3


def test_mix_sources_upsamples_full_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df, _: plans.append(get_executed_plan(df)) or materialize(df, "mix"),
    )
    included_rows = [(1, "a", None), (1, "a", None), (None, "b", None), (2, None, None)]
    docs = documents(
        spark, [*included_rows, (3, "long " * 100_000, "unlisted")], DOCUMENT_SCHEMA
    )
    mixed = mix_sources(docs, {None: 1, "absent": 5})
    assert_same_rows(
        mixed.collect(), [(*row, *CLASHING_NAMES) for row in included_rows * 3]
    )
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(mixed)]),
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, [], DOCUMENT_SCHEMA), (1, 2, 3)).collect() == []


def test_source_mix_meets_targets_on_full_table(spark):
    rows = (
        connect(data_dir("sf0.01"))
        .sql("SELECT doc_id, text, source FROM documents")
        .fetchall()
    )
    assert_meets_targets(source_mix(spark, data_dir("sf0.01")).collect(), rows)


def test_copy_count_rounds_half_down(spark):
    plan = plan_mix(
        documents(
            spark, [(1, "one two", "a"), (2, "three four", "b")], DOCUMENT_SCHEMA
        ),
        {"a": 1, "b": 3},
    )
    assert_same_rows(
        plan.select("doc_id", "target", "n_copies").collect(),
        [(1, 1.0, 0), (2, 3.0, 1)],
    )
