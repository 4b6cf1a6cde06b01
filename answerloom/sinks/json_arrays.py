"""Write and read files that each contain one JSON array of records, which Spark has no built-in writer for.

Each record is on its own line, prefixed with an opening bracket or a comma, so the files are splittable.
Other tools load the whole array at once, so the number of records per file is capped.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, substr

from answerloom.sinks.part_files import set_part_file_extension

RECORDS_PER_FILE = 100_000


def write_json_arrays(lines: DataFrame, path: str, **options: str) -> None:
    """Write a DataFrame of JSON objects as JSON array files, partitioned by its second column if present."""
    records_per_file = RECORDS_PER_FILE
    partition_columns = lines.columns[1:]
    keyed_df = (
        lines.sortWithinPartitions(*partition_columns)
        if partition_columns
        else lines.withColumn("output", lit(""))
    )
    framed_df = keyed_df.mapInArrow(
        lambda batches: _frame_json_arrays(
            batches, records_per_file, not partition_columns
        ),
        "line string, output string",
    )
    if partition_columns:
        # The writer would otherwise sort by output alone, which may not preserve line order within an output.
        sorted_df = framed_df.withColumn(
            "place", monotonically_increasing_id()
        ).sortWithinPartitions("output", "place")
        writer = sorted_df.select(
            "line", col("output").alias(*partition_columns)
        ).write.partitionBy(*partition_columns)
    else:
        writer = framed_df.select("line").write
    # Allow one extra line for the closing bracket, so Spark rolls over to a new file right after each full array.
    writer.options(maxRecordsPerFile=records_per_file + 1, **options).text(path)
    set_part_file_extension(lines.sparkSession, [path], ".json")


def extract_array_records(lines: DataFrame) -> DataFrame:
    """Strip the array delimiters from the lines of JSON array files, leaving one JSON object per ``value``."""
    return lines.filter(~col("value").isin("]", "[]")).select(
        substr("value", lit(2)).alias("value")
    )


def _frame_json_arrays(
    batches: Iterator[pa.RecordBatch], records_per_file: int, emit_empty_array: bool
) -> Iterator[pa.RecordBatch]:
    def build_batch(lines: pa.Array, output: str) -> pa.RecordBatch:
        return pa.record_batch({"line": lines, "output": pa.repeat(output, len(lines))})

    current_output, remaining_capacity = None, 0
    for output, records in iter_output_runs(batches):
        while len(records):
            can_append = output == current_output and remaining_capacity > 0
            if not can_append:
                if current_output is not None:
                    yield build_batch(pa.array(["]"]), current_output)
                current_output = output
                remaining_capacity = records_per_file
            chunk = records[:remaining_capacity]
            records = records[remaining_capacity:]
            prefixes = pa.array(["," if can_append else "["] + [","] * (len(chunk) - 1))
            yield build_batch(pc.binary_join_element_wise(prefixes, chunk, ""), output)
            remaining_capacity -= len(chunk)
    if current_output is not None:
        yield build_batch(pa.array(["]"]), current_output)
    elif emit_empty_array and TaskContext.get().partitionId() == 0:
        # Spark writes a file for the first partition even when it is empty.
        yield build_batch(pa.array(["[]"]), "")


def iter_output_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(output, records)`` for each run of consecutive records with the same output within a batch."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch[1]), 0
        for output, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield output, batch[0][start:end].cast(pa.string())
            start = end
