"""Validate and run jobs submitted as rows of a table.

Each row has a unique ``run_id`` and the settings read by :func:`parse_job_config`. Null means the setting is unset.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, concat_ws, lit, struct
from pyspark.sql.types import StructType

from answerloom.config import HUB, GenerationConfig, JobConfig, JobError
from answerloom.operators.lookup import join_lookup
from answerloom.plans.generation import JobResult
from answerloom.plans.validation import check_job
from answerloom.session import (
    MAX_CONCURRENT_JOBS,
    create_local_dataframe,
    map_concurrently,
)
from answerloom.sinks.outputs import Output
from answerloom.storage.scratch import AppendOnlyTable

log = logging.getLogger(__name__)

OK = "ok"
SAVED = "saved"
SKIPPED = "skipped"
FAILED = "failed"
REPORTS_PER_PART = 10_000

_REPORT_SCHEMA = (
    "run_id long, status string, n_rows long, error string, kept_part string"
)


def parse_job_config(
    description: Mapping[str, Any], output_dir: str | None = None
) -> JobConfig:
    """Build a :class:`JobConfig` from one row of the job table."""
    return JobConfig.from_mapping(
        {
            "experiment_name": description["experiment_name"],
            "output_dir": output_dir,
            "seed": description["random_state"],
            "dataset": {
                "type": description["dataset_type"],
                "name": description["dataset_name"],
                "path": description["dataset_name"],
                "subset": description["subset_name"],
                "split": description["split_name"],
                "format": description["file_format"],
                "text_column": description["text_column"],
                "max_samples": description["max_samples"],
            },
            "generation": {
                "type": description["generation_type"],
                "prompt_template": description["prompt_template"],
                "num_samples": description["num_samples"],
                "deduplicate": description["deduplicate"],
                "output_format": description["output_format"],
            },
            "model": {"type": description["model_type"]},
        }
    )


def experiment_name() -> Column:
    return coalesce("experiment_name", lit(JobConfig.experiment_name))


def output_name() -> Column:
    return concat_ws(
        ".",
        experiment_name(),
        coalesce("output_format", lit(GenerationConfig.output_format)),
    )


def validate_jobs(jobs_df: DataFrame, hub_columns: Sequence[str]) -> DataFrame:
    """Add ``verdict``: ``ok``, or the first invalid setting. Hub datasets are validated against ``hub_columns``."""

    def validate_row(description: Mapping[str, Any]) -> str:
        config = parse_job_config(description)
        try:
            check_job(config, hub_columns if config.dataset.type == HUB else None)
        except JobError as error:
            return error.setting
        return OK

    def validate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(validate_row, batch.to_pylist()), pa.string())

    return jobs_df.withColumn(
        "verdict", arrow_udf(validate_batch, "string")(struct(*jobs_df.columns))
    )


@dataclass(frozen=True)
class RunReport:
    """The outcome of one submitted job.

    ``status`` is ``saved`` (``output`` gives the current location of its rows), ``skipped`` (invalid config or
    source) or ``failed`` (runtime error). ``kept_part`` is copied from the job's result.
    """

    run_id: int
    status: str
    output: Output | None = None
    error: str | None = None
    kept_part: str | None = None


def run_jobs(
    jobs_df: DataFrame, output_dir: str, run_job: Callable[[JobConfig], JobResult]
) -> Iterator[RunReport]:
    """Call ``run_job`` for every job, several at a time. A skipped or failed job does not stop the others.

    Jobs with the same output run sequentially in ``run_id`` order, so the last successful one provides the output.
    """
    job_rows = (
        jobs_df.withColumn("output_name", output_name())
        .orderBy("output_name", "run_id")
        .toLocalIterator()
    )
    job_groups = (
        list(group)
        for _, group in groupby(job_rows, lambda description: description.output_name)
    )
    while batch := list(islice(job_groups, 4 * MAX_CONCURRENT_JOBS)):
        for reports in map_concurrently(
            jobs_df.sparkSession,
            lambda group: _run_job_sequence(group, output_dir, run_job),
            batch,
        ):
            yield from reports


def store_reports(spark: SparkSession, reports: Iterable[RunReport]) -> DataFrame:
    """Incrementally write each report's ``run_id``, ``status``, ``n_rows``, ``error`` and ``kept_part``."""
    table = AppendOnlyTable(spark, "run-reports")
    rows = (
        (
            report.run_id,
            report.status,
            report.output and report.output.n_rows,
            report.error,
            report.kept_part,
        )
        for report in reports
    )
    while batch := list(islice(rows, REPORTS_PER_PART)):
        table.add(create_local_dataframe(spark, batch, _REPORT_SCHEMA).coalesce(1))
    return table.read(StructType.fromDDL(_REPORT_SCHEMA)).drop(table.PART)


def read_retained_responses(
    reports: DataFrame, kept: AppendOnlyTable, columns: StructType
) -> DataFrame:
    """Return ``run_id`` and ``columns`` for the responses retained in ``kept`` by successful runs in ``reports``."""
    successful_runs = reports.filter(col("status") == SAVED).select(
        col("kept_part").alias(kept.PART), "run_id"
    )
    return join_lookup(kept.read(columns), successful_runs, [kept.PART]).select(
        "run_id", *columns.names
    )


def _run_job_sequence(
    job_rows: Sequence[Row], output_dir: str, run_job: Callable[[JobConfig], JobResult]
) -> list[RunReport]:
    error_reports: list[RunReport] = []
    saved_reports: list[RunReport] = []
    for description in job_rows:
        try:
            result = run_job(parse_job_config(description.asDict(), output_dir))
        except (ValueError, OSError, PySparkException, Py4JJavaError) as error:
            status = (
                SKIPPED
                if isinstance(error, (ValueError, FileNotFoundError))
                else FAILED
            )
            log.warning("run %d %s: %s", description.run_id, status, error)
            error_reports.append(
                RunReport(description.run_id, status, error=str(error))
            )
            continue
        output = result.output
        log.info("run %d saved %d rows", description.run_id, output.n_rows)
        if saved_reports:
            saved_reports[-1] = replace(
                saved_reports[-1],
                output=replace(saved_reports[-1].output, path=output.replaced_path),
            )
        saved_reports.append(
            RunReport(description.run_id, SAVED, output, kept_part=result.kept_part)
        )
    return saved_reports + error_reports
