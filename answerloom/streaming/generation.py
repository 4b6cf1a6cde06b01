"""Streaming response generation with exactly-once appends.

Each micro-batch adds one subdirectory to the job's experiment. A batch replayed after a restart finds its
existing output and skips the model calls. Caps and sampling need the full dataset, so they do not apply to streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from answerloom.columns import column, find_field
from answerloom.functions.text import as_text
from answerloom.operators.identity import assign_row_ids
from answerloom.plans.generation import GenerationJob
from answerloom.sources.json_lines import (
    filter_loaded_lines,
    filter_malformed_lines,
    parse_lines,
)
from answerloom.sources.json_records import to_columns
from answerloom.streaming.dedup import deduplicate_stream
from answerloom.streaming.runner import for_each_batch

_DIGEST = "__digest"


def generate_for_lines(
    lines_df: DataFrame, job: GenerationJob, schema: StructType
) -> DataStreamWriter:
    """Generate responses for a stream of ``line_id``, ``file_name`` and ``raw_line``, deduplicated by ``line_id``.

    Records are parsed with the declared ``schema``. Malformed lines are quarantined and blank lines are skipped.
    """
    lineage_cols = ["line_id", "file_name"]

    def append_batch(batch_df: DataFrame, n_lines: int, batch_id: int) -> None:
        job.append(
            to_columns(
                filter_loaded_lines(batch_df), ["line_id"], schema, keep=lineage_cols
            ),
            n_lines,
            batch_id,
        )
        job.outputs.quarantine.append(
            filter_malformed_lines(batch_df, *lineage_cols),
            job.rejected_name,
            "jsonl",
            batch_id,
        )

    deduplicated_df = deduplicate_stream(
        lines_df.select(*lineage_cols, "raw_line"), "line_id"
    )
    return for_each_batch(parse_lines(deduplicated_df, schema), append_batch)


def generate_for_new_texts(
    records_df: DataFrame, job: GenerationJob
) -> DataStreamWriter:
    """Generate responses only for previously unseen texts, deduplicating across restarts.

    The deduplication key is the text's SHA-256, so state size is independent of text length. The digest
    also serves as the row id, so the seed is the same whichever duplicate arrives first.
    """
    text_field = find_field(records_df, job.config.dataset.text_column, "text_column")
    digest = unhex(sha2(as_text(column(text_field.name), text_field.dataType), 256))

    def append_batch(batch_df: DataFrame, n_rows: int, batch_id: int) -> None:
        job.append(
            assign_row_ids(batch_df, F.hex(_DIGEST)).drop(_DIGEST), n_rows, batch_id
        )

    return for_each_batch(
        deduplicate_stream(records_df.withColumn(_DIGEST, digest), _DIGEST),
        append_batch,
    )
