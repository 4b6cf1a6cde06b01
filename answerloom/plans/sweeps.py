"""Parameter sweeps and chained experiments that reuse intermediate results."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lit

from answerloom.columns import RESPONSE, column
from answerloom.operators.dedup import deduplicate_rows
from answerloom.operators.inference import Backend
from answerloom.operators.sampling import cap_source, sample_rows, sample_size
from answerloom.plans.generation import GenerationJob, JobResult
from answerloom.session import map_concurrently
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize


def sweep_templates(
    job: GenerationJob, templates: Mapping[str, str], source: Source | None = None
) -> dict[str, JobResult]:
    """Run the job once per template, using each template's key as the experiment name.

    Each output stores every text twice (text column and prompt), so large sweeps should set ``compression``.
    """
    configs = (
        replace(
            job.config,
            experiment_name=name,
            generation=replace(job.config.generation, prompt_template=template),
        )
        for name, template in templates.items()
    )
    return _run_on_same_rows(
        job,
        [GenerationJob(job.spark, config, job.backend) for config in configs],
        source,
    )


def sweep_backends(
    job: GenerationJob, backends: Mapping[str, Backend], source: Source | None = None
) -> dict[str, JobResult]:
    """Run the job once per backend, using each backend's key as the experiment name."""
    variants = [
        GenerationJob(job.spark, replace(job.config, experiment_name=name), backend)
        for name, backend in backends.items()
    ]
    return _run_on_same_rows(job, variants, source)


def _run_on_same_rows(
    job: GenerationJob, variants: Sequence[GenerationJob], source: Source | None
) -> dict[str, JobResult]:
    selection = job.select(job.load(source))
    if job.config.generation.deduplicate or selection.n_sampled < selection.n_source:
        selection = replace(selection, rows=materialize(selection.rows, "selection"))

    def run_variant(variant: GenerationJob) -> JobResult:
        return variant.save(
            variant.answer(variant.prompt(selection), selection.n_sampled), selection
        )

    return {
        result.output.name: result
        for result in map_concurrently(job.spark, run_variant, variants)
    }


def sweep_seeds(
    source: Source,
    text_column: str,
    seeds: Sequence[int],
    max_samples: int | None,
    num_samples: int | None,
) -> DataFrame:
    """Return the sampled, deduplicated rows a job would select for each ``seed``, without running inference.

    ``n_runs`` is the number of seeds for which the row's text is selected.
    """
    n_source = source.count()
    n_capped = sample_size(max_samples, n_source)
    capped_df = materialize(cap_source(source.rows, max_samples, n_source), "capped")

    def sample_with_seed(seed: int) -> DataFrame:
        return sample_rows(capped_df, num_samples, seed, n_capped).withColumn(
            "seed", lit(seed)
        )

    samples_df = reduce(
        DataFrame.unionByName,
        map_concurrently(capped_df.sparkSession, sample_with_seed, seeds),
    )
    deduped_df = deduplicate_rows(samples_df, ["seed", text_column])
    # After deduplication a text has at most one row per seed.
    return deduped_df.withColumn(
        "n_runs", count("*").over(Window.partitionBy(column(text_column))).cast("int")
    )


def chain_generations(
    job: GenerationJob, n_steps: int, source: Source | None = None
) -> list[JobResult]:
    """Run the job ``n_steps`` times, using each step's responses as the next step's input.

    Step ``k`` is saved as ``<experiment_name>_<k>`` and read back by the next step to avoid recomputation. The
    job's ``dataset.id_columns`` identify rows across all steps.
    """
    dataset = job.config.dataset
    if not dataset.id_columns:
        raise ValueError("chained generations need dataset.id_columns")
    results = []
    for step in range(1, n_steps + 1):
        config = replace(
            job.config,
            dataset=dataset,
            experiment_name=f"{job.config.experiment_name}_{step}",
        )
        results.append(GenerationJob(job.spark, config, job.backend).run(source))
        source = replace(
            Source.from_table(results[-1].rows, *dataset.id_columns),
            n_rows=results[-1].counts.saved,
        )
        dataset = replace(dataset, text_column=RESPONSE)
    return results
