"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word n-grams and word-shape n-grams. Shapes let the model detect all-caps
text or repetition in unseen words. Each binary feature is scaled by its log-count ratio between the two classes, and
a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008). A sigmoid fitted on a held-out
calibration set converts margins to probabilities.

Training sets too large for one task are processed in sequential blocks, each warm-started from the previous block's
weights (Yu et al., 2010). This solves the same optimization problem for any number of blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    exp,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from answerloom.columns import column
from answerloom.llm.arrays import flatten_lists, mix
from answerloom.llm.texts import (
    ALPHANUMERIC,
    ALPHANUMERIC_OR_SYMBOLS,
    Words,
    distinct_per_text,
    select_ids_and_texts,
    split_batches_by_size,
    to_utf8_bytes,
)
from answerloom.storage.scratch import materialize_measured

WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (2, 4)
BITS_PER_KIND = 18
N_FEATURES = (len(WORD_GRAMS) + len(SHAPE_GRAMS)) << BITS_PER_KIND

_BATCH_BYTES = 1 << 20
_CALIBRATION_FOLDS = 5
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
_BLOCK_UPDATE_SCHEMA = (
    "weights array<double>, bias double, duals array<double>, kept boolean"
)
_DEFAULT_SIGMOID = np.array([3.0, 0.0])
# Character class of each byte: 0 for symbols, and distinct codes for uppercase letters, digits and other letters.
_BYTE_SHAPES = np.array(
    [
        ALPHANUMERIC[byte] + bytes([byte]).isupper() + 2 * bytes([byte]).isdigit()
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model over ``N_FEATURES`` binary features, which are L2-normalized per text."""

    weights: np.ndarray
    bias: float

    def margin(self, spark: SparkSession, text: Column) -> Column:
        weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def compute_margins(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _margin(weights.value, bias, features)
                    for features in _extract_features(texts)
                ],
                pa.float64(),
            )

        return compute_margins(text.cast("string"))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 from the full text alone. Null text is empty and scored by the bias."""
        return 1 / (1 + exp(-self.margin(spark, text)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    cost: float = 1.0,
    features_per_task: int = 16_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on at most ``max_examples`` labelled documents, sampled by the hash of their ids.

    This limit makes it safe to broadcast the labels. If the examples have more than ``features_per_task`` nonzero
    features, they are split into blocks that are fitted sequentially. ``cost`` is the weight of the hinge loss.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Duplicate rows count once, and an
    id with both labels is treated as 0. With a single class, every score is biased towards it; with no examples,
    every text scores 0.5. Null texts are treated as empty, texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    valid_labels = labels.filter(column(label_column).isin(0, 1)).select(
        column(id_column).cast("long").alias("doc_id"),
        column(label_column).cast("int").alias("label"),
    )
    texts = select_ids_and_texts(docs, id_column, text_column)
    doc_ids = texts.select("doc_id").distinct().hint("merge")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(doc_ids, "doc_id", "semi")
    )
    labelled = texts.join(
        broadcast(doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)),
        "doc_id",
    )

    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [features.tobytes() for features in _extract_features(texts)], pa.binary()
        )

    examples = labelled.select(
        "doc_id", "label", pack_features("text").alias("features")
    ).distinct()
    is_calibration = (
        pmod(xxhash64("doc_id", lit("calibration")), lit(_CALIBRATION_FOLDS)) == 0
    )
    n_train_features = F.sum(when(~is_calibration, octet_length("features") / 4))
    examples, metrics = materialize_measured(
        examples, "examples", n_features=n_train_features
    )
    train_examples = examples.filter(~is_calibration)
    n_blocks = ceil((metrics["n_features"] or 1) / features_per_task)
    model = _fit_in_blocks(
        train_examples, _log_count_ratios(train_examples), cost, n_blocks
    )
    slope, intercept = _fit_sigmoid(
        *_margins_and_labels(spark, examples.filter(is_calibration), model)
    )
    return QualityModel(model.weights * slope, model.bias * slope + intercept)


def fit_hinge(
    examples: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Run dual coordinate descent on features scaled by ``ratios``. The returned weights include that scaling."""
    return _run_coordinate_descent(
        examples,
        signs,
        ratios,
        cost,
        QualityModel(np.zeros(len(ratios)), 0.0),
        [0.0] * len(examples),
    )[0]


def _run_coordinate_descent(
    examples: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    init_model: QualityModel,
    duals: list,
) -> tuple[QualityModel, bool]:
    """Optimize these examples' ``duals`` in place. Return the model and whether ``init_model`` was already optimal."""
    sq_ratios = ratios**2
    scales = [_l2_scale(features) for features in examples]
    curvatures = [
        sq_ratios[features].sum() * scale**2 + 1
        for features, scale in zip(examples, scales, strict=True)
    ]
    weights = init_model.weights.copy()
    bias = init_model.bias
    rng = np.random.default_rng(0)
    for epoch in range(_MAX_EPOCHS):
        max_change = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, sign = examples[i], signs[i]
            gradient = sign * _margin(weights, bias, features) - 1
            step = min(max(duals[i] - gradient / curvatures[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * sign * scales[i] * sq_ratios[features]
                bias += step * sign
                max_change = max(max_change, abs(step) * curvatures[i])
        if max_change < _TOLERANCE:
            break
    return QualityModel(weights, float(bias)), epoch == 0


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct feature indices of each text. Each kind of n-gram has its own index range."""
    for batch in split_batches_by_size(
        [pa.record_batch({"text": texts})], _BATCH_BYTES
    ):
        words = Words.of(to_utf8_bytes(batch["text"]), ALPHANUMERIC_OR_SYMBOLS)
        word_hashes = words.hashes()
        shape_hashes = _word_shapes(words, word_hashes)
        kinds = [
            *((word_hashes, n) for n in WORD_GRAMS),
            *((shape_hashes, n) for n in SHAPE_GRAMS),
        ]
        by_kind = []
        for kind, (hashes, n) in enumerate(kinds):
            ngrams, counts = words.grams(hashes, n)
            indices, rows = distinct_per_text(
                (ngrams >> (64 - BITS_PER_KIND)).astype(np.int32), counts
            )
            by_kind.append(
                np.split(
                    indices + (kind << BITS_PER_KIND),
                    np.searchsorted(rows, np.arange(1, len(batch))),
                )
            )
        yield from map(np.concatenate, zip(*by_kind, strict=True))


def _word_shapes(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character classes, and whether it repeats one of the previous two words.

    Runs of symbols keep their original hash.
    """
    data = np.frombuffer(words.data, np.uint8)
    first_class = _BYTE_SHAPES[data[words.starts]]
    last_class = _BYTE_SHAPES[data[words.ends - 1]]
    salted_hashes = word_hashes + np.repeat(
        np.arange(len(words.firsts) - 1, dtype=np.uint64), np.diff(words.firsts)
    )
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    for lag in (1, 2):
        is_repeat[lag:] |= salted_hashes[lag:] == salted_hashes[:-lag]
    return np.where(
        first_class == 0,
        word_hashes,
        mix(first_class << 3 | last_class << 1 | is_repeat),
    )


def _l2_scale(features: np.ndarray) -> float:
    return max(len(features), 1) ** -0.5


def _margin(weights: np.ndarray, bias: float, features: np.ndarray) -> float:
    return weights.take(features).sum() * _l2_scale(features) + bias


def _unpack_features(features: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), np.int32) for packed in features]


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_FEATURES))
        for batch in batches:
            for label, features in zip(
                batch["label"].to_pylist(),
                _unpack_features(batch["features"]),
                strict=True,
            ):
                counts[label, features] += 1
        yield _to_sparse_batch(counts.ravel())

    partial_counts = examples.select("label", "features").mapInArrow(
        count_features, "slot long, value double"
    )
    smoothed = (
        _sum_sparse_vectors(partial_counts, 2 * N_FEATURES).reshape(2, N_FEATURES) + 1
    )
    negative, positive = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log(positive / negative)


def _fit_in_blocks(
    examples: DataFrame, ratios: np.ndarray, cost: float, n_blocks: int
) -> QualityModel:
    """Fit the blocks in round-robin order until the weights have converged on all of them."""
    sc = examples.sparkSession.sparkContext
    broadcast_ratios = sc.broadcast(ratios)
    keyed_examples = examples.select(
        xxhash64("doc_id", "features").alias("order"), "doc_id", "label", "features"
    )

    def fit_block(
        block_id: int, model: QualityModel, prev_duals: list[float] | None
    ) -> pa.Table:
        weights = sc.broadcast(model.weights)
        bias = model.bias

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (block_batches := list(batches)):
                return
            block = pa.Table.from_batches(block_batches)
            order = np.argsort(block["order"].to_numpy())
            features = _unpack_features(block["features"])
            signs = block["label"].to_numpy()[order] * 2.0 - 1
            init_model = QualityModel(weights.value, bias)
            duals = list(prev_duals or [0.0] * len(block))
            fitted, was_optimal = _run_coordinate_descent(
                [features[i] for i in order],
                signs,
                broadcast_ratios.value,
                cost,
                init_model,
                duals,
            )
            yield pa.record_batch(
                {
                    "weights": [fitted.weights],
                    "bias": [fitted.bias],
                    "duals": [duals],
                    "kept": [was_optimal],
                }
            )

        block_examples = keyed_examples.filter(
            pmod(xxhash64("doc_id"), lit(n_blocks)) == block_id
        )
        update = (
            block_examples.coalesce(1)
            .mapInArrow(fit_partition, _BLOCK_UPDATE_SCHEMA)
            .toArrow()
        )
        weights.destroy()
        return update

    model, duals, n_converged = QualityModel(np.zeros(N_FEATURES), 0.0), {}, 0
    for block_id in islice(cycle(range(n_blocks)), _MAX_EPOCHS * n_blocks):
        n_converged += 1
        if len(update := fit_block(block_id, model, duals.get(block_id))):
            model = QualityModel(
                flatten_lists(update["weights"])[0], update["bias"][0].as_py()
            )
            duals[block_id] = update["duals"][0].as_py()
            n_converged = n_converged if update["kept"][0].as_py() else 1
        if n_converged == n_blocks:
            break
    return model


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"slot": indices, "value": vector[indices]})


def _sum_sparse_vectors(entries: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task sparse vectors into a dense vector whose size does not depend on the input."""
    sums = entries.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["value"].to_numpy(), length)


def _margins_and_labels(
    spark: SparkSession, examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    weights = spark.sparkContext.broadcast(model.weights)
    bias = model.bias

    @arrow_udf("double")
    def compute_margins(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                _margin(weights.value, bias, features)
                for features in _unpack_features(packed)
            ],
            pa.float64(),
        )

    doc_margins = examples.groupBy("doc_id", "label").agg(
        avg(compute_margins("features")).alias("margin")
    )
    collected = doc_margins.toArrow().sort_by("doc_id")
    return collected["margin"].to_numpy(), collected["label"].to_numpy()


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit slope and intercept by logistic regression, regularized towards a default that dominates on small samples."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Using an upper bound on the Hessian gives small steps, but they can never overshoot.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = _DEFAULT_SIGMOID
    for _ in range(2000):
        errors = (1 + np.tanh(inputs @ params / 2)) / 2 - labels
        params = params - inv_hessian_bound @ (
            inputs.T @ errors + params - _DEFAULT_SIGMOID
        )
    return params
