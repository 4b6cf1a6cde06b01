"""Table readers and shared configuration for the example jobs."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from answerloom.backends.stand_ins import DigestModel
from answerloom.config import DatasetConfig, GenerationConfig, JobConfig
from answerloom.operators.inference import Backend
from answerloom.plans.generation import GenerationJob
from answerloom.presets import STANDARD_TEMPLATE
from answerloom.sinks.outputs import OutputFolder
from answerloom.sources.source import Source
from answerloom.storage.scratch import scratch_path

MAIN_DATASET = "velmurra/tasks"

# ID column of each source table, also used as its sort key.
ID_COLUMNS = {
    "hub_records": "record_id",
    "parquet_rows": "row_id",
    "documents": "doc_id",
    "saved_outputs": "saved_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_source(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Source:
    """Read a table as a source, selecting its ID column and ``columns``, or all columns if none are given."""
    df = read_table(spark, data_dir, name)
    return Source.from_table(
        df.select(ID_COLUMNS[name], *columns) if columns else df, ID_COLUMNS[name]
    )


def instructions_source(spark: SparkSession, data_dir: str) -> Source:
    """Read the IDs and instructions of all hub records as a single source."""
    return table_source(spark, data_dir, "hub_records", "instruction")


def scratch_outputs(spark: SparkSession) -> OutputFolder:
    return OutputFolder(spark, scratch_path(spark, "outputs"))


def make_stub_job(
    spark: SparkSession,
    text_column: str,
    backend: Backend | None = None,
    *,
    experiment_name: str = "experiment",
    output_dir: str | None = None,
    max_samples: int | None = None,
    id_columns: tuple[str, ...] = (),
    **generation: Any,
) -> GenerationJob:
    """Create a job for a caller-supplied source. It defaults to the standard template and quarantines invalid input."""
    config = JobConfig(
        dataset=DatasetConfig(
            text_column=text_column,
            max_samples=max_samples,
            id_columns=id_columns,
            strict=False,
        ),
        generation=GenerationConfig(
            **{"prompt_template": STANDARD_TEMPLATE, **generation}
        ),
        experiment_name=experiment_name,
        output_dir=output_dir or scratch_path(spark, "outputs"),
    )
    return GenerationJob(spark, config, backend or DigestModel())


def union_with_labels(name: str, dfs_by_label: dict[Any, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``name`` column that holds each DataFrame's label."""
    return reduce(
        DataFrame.union,
        (df.select(lit(label).alias(name), "*") for label, df in dfs_by_label.items()),
    )


def ceil_fraction(n_rows: int, numerator: int, denominator: int) -> int:
    """Return ``n_rows * numerator / denominator``, rounded up."""
    return -(-n_rows * numerator // denominator)
