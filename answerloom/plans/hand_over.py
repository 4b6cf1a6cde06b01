"""Export completed experiments as prompt-completion pairs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from answerloom.operators.prompts import to_training_pairs
from answerloom.operators.salting import cluster_by
from answerloom.plans.generation import GenerationJob
from answerloom.reports.outputs import preferred_outputs, filter_by_outputs
from answerloom.sinks.outputs import Output, OutputFolder
from answerloom.sources.loader import load_output
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """An experiment's output and the training pairs exported from it."""

    found: Output
    pairs: Output
    status: str = "handed_over"


def hand_over(
    outputs: OutputFolder,
    name: str,
    target: OutputFolder,
    output_format: str | None = None,
) -> ExportResult:
    """Locate an experiment by name, and by format if given, and export its training pairs to ``target``."""
    source_output = outputs.locate(name, output_format)
    result = ExportResult(
        source_output,
        target.save(to_training_pairs(load_output(outputs.spark, source_output)), name),
    )
    log.info(
        "%s: %d pairs from %s are in %s",
        result.status,
        result.pairs.n_rows,
        source_output.path,
        result.pairs.path,
    )
    return result


def generate_and_export(
    job: GenerationJob, target: OutputFolder, source: Source | None = None
) -> ExportResult:
    """Run a job and export its training pairs. Nothing is exported if the job fails."""
    job.run(source)
    return hand_over(job.outputs, job.config.experiment_name, target)


def export_pairs(saved_records: DataFrame, target: OutputFolder) -> DataFrame:
    """Export training pairs for every experiment in ``saved_records`` and return the records used.

    The ``exported_pairs`` report in ``target`` lists the pair count per experiment. The count is null for
    experiments with no output in a known format.
    """
    selected_outputs = materialize(
        preferred_outputs(saved_records), "preferred-outputs"
    )
    records = filter_by_outputs(saved_records, selected_outputs)
    clustered = cluster_by(records, ["experiment_name"])
    target.save_each(to_training_pairs(clustered, "experiment_name"), "experiment_name")
    target.reports.save(
        selected_outputs.withColumnRenamed("n_rows", "n_pairs"), "exported_pairs"
    )
    return records
