import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from answerloom.llm.quality import N_FEATURES, fit_hinge, train_quality_model
from answerloom.llm.queries import document_quality, held_out
from answerloom.queries.common import read_table
from tests.compare import data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, random_sentences

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(rng):
    """Generate synthetic low-quality text: all caps with exclamation marks, or repeated words."""
    words = random_words(rng, 40)
    return rng.choice(["!! ".join(words).upper(), " ".join(sorted(words[:3] * 15))])


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(spark, col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_dual_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    examples = [rng.choice(12, 4, replace=False) for _ in range(60)]
    signs = np.array([1.0 if features.min() < 2 else -1.0 for features in examples])
    ratios = rng.normal(size=12)
    inputs = (
        np.array(
            [[*(np.isin(range(12), features) * ratios / 2), 1] for features in examples]
        )
        * signs[:, None]
    )

    def compute_loss(weights):
        return weights @ weights / 2 + np.maximum(1 - inputs @ weights, 0).sum()

    subgradient_weights = np.zeros(13)
    for step in range(1, 20_000):
        subgradient_weights -= (
            subgradient_weights - inputs[inputs @ subgradient_weights < 1].sum(axis=0)
        ) / step
    model = fit_hinge(examples, signs, ratios, cost=1.0)
    assert compute_loss(np.append(model.weights / ratios, model.bias)) == pytest.approx(
        compute_loss(subgradient_weights), rel=0.02
    )


def test_model_trained_in_blocks_generalizes_to_unseen_words(spark):
    rng = random.Random(0)
    rows = [
        (id_, random_sentences(rng, 4) if id_ % 3 else make_low_quality_text(rng))
        for id_ in range(150)
    ]
    labels = [
        *((id_, int(id_ % 3 > 0)) for id_ in range(160)),
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (-1, 1),
    ]
    docs_df = documents(spark, [*rows, *rows[:9], (None, "no id"), (-1, None)])
    model = train_quality_model(
        docs_df,
        documents(spark, labels, LABEL_SCHEMA),
        max_examples=140,
        features_per_task=5000,
    )
    positives = [random_sentences(rng, n) for n in (2, 4, 8)]
    negatives = [make_low_quality_text(rng) for _ in range(6)]
    actual = scores(
        spark,
        model,
        [*positives, *negatives, *EDGE_CASE_TEXTS, random_sentences(rng, 10_000)],
    )
    assert min(actual[:3]) > 0.5 > 0.3 > max(actual[3:9])
    assert (
        all(0 <= score <= 1 for score in actual)
        and actual[9] == actual[10] == actual[11]
    )


@pytest.fixture(scope="module")
def noisy(spark):
    """Return documents, their labels (every seventh flipped) and a model trained on them in a single task."""
    rng = random.Random(1)
    rows = [
        (id_, random_sentences(rng, 2) if id_ % 3 else make_low_quality_text(rng))
        for id_ in range(80)
    ]
    labels = [(id_, int((id_ % 3 > 0) != (id_ % 7 == 0))) for id_, _ in rows]
    return (
        rows,
        labels,
        train_quality_model(
            documents(spark, rows), documents(spark, labels, LABEL_SCHEMA)
        ),
    )


def reference_ngram_features(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)

    def get_token_shape(i):
        uppercase_flags = ("A" <= char <= "Z" for char in (tokens[i][0], tokens[i][-1]))
        return (
            (*uppercase_flags, tokens[i] in tokens[max(i - 2, 0) : i])
            if tokens[i].isalnum()
            else tokens[i]
        )

    specs = enumerate(
        [
            (tokens, 1),
            (tokens, 2),
            *((list(map(get_token_shape, range(len(tokens)))), n) for n in (2, 4)),
        ]
    )
    return {
        (feature_type, *items[i : i + n])
        for feature_type, (items, n) in specs
        for i in range(len(items) - n + 1)
    }


def test_classifier_matches_python_reference_up_to_sigmoid_calibration(spark, noisy):
    rows, labels, model = noisy
    train_ids = (
        spark.range(len(rows))
        .filter("pmod(xxhash64(id, 'calibration'), 5) > 0")
        .toArrow()["id"]
        .to_pylist()
    )
    feature_sets = [reference_ngram_features(text) for _, text in rows]
    signs = np.array([2.0 * labels[i][1] - 1 for i in train_ids])
    vocabulary = list(set().union(*feature_sets))
    has_feature = np.array(
        [
            [feature in doc_features for feature in vocabulary]
            for doc_features in feature_sets
        ]
    )
    counts_by_class = (
        has_feature[train_ids][signs == sign].sum(axis=0) for sign in (-1, 1)
    )
    negative_probs, positive_probs = (
        (counts + 1) / (counts.sum() + N_FEATURES) for counts in counts_by_class
    )
    scaled = (
        has_feature
        * np.log(positive_probs / negative_probs)
        / np.sqrt(has_feature.sum(axis=1, keepdims=True))
    )
    inputs = np.column_stack([scaled, np.ones(len(rows))])
    signed_inputs = inputs[train_ids] * signs[:, None]
    duals = np.zeros(len(train_ids))
    gram_matrix = signed_inputs @ signed_inputs.T
    for _ in range(20_000):
        duals = np.clip(duals - (gram_matrix @ duals - 1) / np.trace(gram_matrix), 0, 1)
    expected = inputs @ (duals @ signed_inputs)
    actual = np.array(scores(spark, model, [text for _, text in rows]))
    log_odds = np.log(actual / (1 - actual))
    assert np.polyval(np.polyfit(log_odds, expected, 1), log_odds) == pytest.approx(
        expected, abs=0.06
    )


def test_distributed_training_matches_single_task_training(spark, noisy):
    rows, labels, model = noisy
    distributed_model = train_quality_model(
        documents(spark, rows),
        documents(spark, labels, LABEL_SCHEMA),
        features_per_task=1600,
    )
    texts = [text for _, text in rows]
    assert not np.array_equal(distributed_model.weights, model.weights)
    assert scores(spark, distributed_model, texts) == pytest.approx(
        scores(spark, model, texts), abs=0.02
    )


def test_ignores_unmatched_labels_and_treats_conflicting_labels_as_negative(
    spark, noisy
):
    rows, labels, model = noisy
    extended_labels = [
        *labels,
        *((id_, 1) for id_, label in labels if not label),
        *((id_, 1) for id_ in range(100, 5000)),
    ]
    retrained = train_quality_model(
        documents(spark, rows),
        documents(spark, extended_labels, LABEL_SCHEMA),
        max_examples=len(rows),
    )
    assert np.allclose(
        retrained.weights, model.weights
    ) and retrained.bias == pytest.approx(model.bias)


def test_scores_are_defined_for_empty_or_single_class_training_data(spark):
    labels_df = documents(spark, [(id_, 1) for id_ in range(10)], LABEL_SCHEMA)
    assert scores(
        spark, train_quality_model(documents(spark, []), labels_df), ["any", None]
    ) == [0.5, 0.5]
    single_class_model = train_quality_model(
        documents(spark, enumerate("abcdefghij")), labels_df
    )
    assert min(scores(spark, single_class_model, ["any", None])) > 0.5
    assert scores(spark, single_class_model, []) == []


def test_held_out_recall_is_high_without_label_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    labels_df = read_table(spark, input_dir, "labels")
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    corrupted_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    predictions_df = (
        document_quality(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    assert dict(recall_df.collect()) == {
        0: pytest.approx(1, abs=0.1),
        1: pytest.approx(1, abs=0.02),
    }
