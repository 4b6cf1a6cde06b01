"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones. Every stage processes full texts, breaks ties by the smallest ``doc_id``, and
returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from answerloom.llm import bpe
from answerloom.llm.identity import row_as_struct
from answerloom.llm.jaccard import drop_near_duplicates
from answerloom.llm.mixing import mix_sources
from answerloom.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    quality_score,
    load_default_ranks,
)
from answerloom.llm.repeated_spans import REMOVED_SPANS, remove_repeated_spans
from answerloom.llm.texts import BATCH_BYTES
from answerloom.queries.common import read_table
from answerloom.session import session_settings
from answerloom.storage.scratch import materialize_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to cap Arrow batches at a few megabytes, which is all the operators process at once.

    Arrow batches are stored off-heap, and Spark's default size adds hundreds of megabytes per executor.
    A stage's result is evaluated lazily, after the stage returns, so only :func:`run` can restore the setting.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop documents scoring below the threshold.

    Rows are scored on their text alone, with null treated as empty. If there are no usable labels, all rows are kept.
    """
    return docs.filter(quality_score(spark, docs, sf_dir) >= MIN_QUALITY)


@in_small_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are kept once. Rows with no words or no id are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that already occur earlier in the corpus, and update ``n_chars``.

    Documents emptied by the removal are dropped. Rows with no removed spans, including null and empty texts, are unchanged.
    """
    packed_df = docs.select("doc_id", "text", row_as_struct(docs))
    has_removed_spans = size(REMOVED_SPANS) > 0
    deduplicated_df = remove_repeated_spans(packed_df, drop_emptied=True)
    output_cols = {name: col("row")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in output_cols:
        output_cols["n_chars"] = when(has_removed_spans, length("text")).otherwise(
            output_cols["n_chars"]
        )
    return deduplicated_df.select(
        *(expr.alias(name) for name, expr in output_cols.items())
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the target source weights, including each document up to three times.

    Upsampled copies keep their ``doc_id``. Null is treated as a separate source, and null text counts as zero words.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


@in_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning packed token ids and a digest of the decoded text. Null text is treated as empty."""
    encoded_df = bpe.encode(docs, load_default_ranks(), round_trip=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet so failures don't rerun earlier ones."""
    steps = ((name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES)
    with session_settings(spark, {BATCH_SETTING: BATCH_BYTES}):
        return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
