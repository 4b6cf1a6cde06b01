"""Long-running jobs that checkpoint their responses and process only the remaining prompts when resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from answerloom.columns import with_detail
from answerloom.config import JobConfig
from answerloom.operators.batches import form_batches
from answerloom.operators.inference import fixed_batch_size
from answerloom.plans.chunks import ChunkedRun, fingerprint
from answerloom.plans.generation import GenerationJob
from answerloom.sinks.outputs import Output
from answerloom.sources.source import Source
from answerloom.storage.scratch import materialize_with_count
from answerloom.storage.tables import CommitLog


def run_job(job: GenerationJob, source: Source | None = None) -> Output:
    """Run a job, with checkpointing if configured.

    With ``generation.save_intermediate``, resume the experiment's latest run if it is unfinished
    and used the same config; otherwise start a new resumable run.
    """
    if not job.config.generation.save_intermediate:
        return job.run(source).output
    runs_dir = job.outputs.progress.path_of(
        job.config.experiment_name, fingerprint(job.config)
    )
    return run_resumable(
        job, ChunkedRun.unfinished_or_new(job.spark, runs_dir).folder, source
    )


def run_resumable(
    job: GenerationJob,
    progress_dir: str,
    source: Source | None = None,
    *,
    min_chunks: int = 4,
    should_stop: Callable[[float], bool] = lambda fraction_started: False,
    record_attempts: bool = False,
) -> Output:
    """Run or resume a job, checkpointing all of its state in ``progress_dir``.

    The first attempt selects the rows and saves their prompts in chunks, so later attempts neither read the source
    nor see changes to it. Chunks run concurrently and are committed as they complete; interrupted chunks are rerun.
    Before each chunk, ``should_stop`` is called with the fraction started. The output is published only once all
    chunks are committed. With ``record_attempts``, an ``attempt`` column records which attempt generated each response.
    """
    run = ChunkedRun(job.spark, progress_dir)
    attempt = _start_attempt(job.config, run.log)
    if run.is_published():
        return job.outputs.locate(
            job.config.experiment_name, job.config.generation.output_format
        )
    if not run.is_planned():
        selection = job.select(job.load(source))
        prompts = job.prompt(selection)
        if batch_size := fixed_batch_size(job.backend):
            prompts = form_batches(prompts, batch_size, selection.n_sampled)
        prompts, n_prompts = materialize_with_count(prompts, "prompts")
        run.plan(prompts, n_prompts, max(chunk_count(job, n_prompts), min_chunks))

    def generate_chunk(
        chunk: DataFrame, previous_responses: DataFrame | None
    ) -> DataFrame:
        responses = job.answer_chunk(chunk, previous_responses)
        return (
            with_detail(responses, "attempt", lit(attempt))
            if record_attempts
            else responses
        )

    output = job.publish(run.answer(generate_chunk, job.window, should_stop))
    run.mark_published()
    return output


def chunk_count(job: GenerationJob, n_prompts: int) -> int:
    """Return the number of chunks needed to stay within the job's maximum chunk size."""
    return job.window.n_chunks(n_prompts)


def _start_attempt(config: JobConfig, commit_log: CommitLog) -> int:
    """Record this attempt and return its number. Raise if the config has changed, to avoid mixing responses."""
    previous_attempts = [
        key for key in commit_log.committed() if key.startswith("attempt-")
    ]
    if any(not key.endswith(fingerprint(config)) for key in previous_attempts):
        raise ValueError("the progress folder belongs to a job with other settings")
    commit_log.commit(f"attempt-{len(previous_attempts) + 1}-{fingerprint(config)}")
    return len(previous_attempts) + 1
