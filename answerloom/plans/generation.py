"""The generation job: load, cap, sample, deduplicate, prompt, generate and save."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from answerloom.backends.endpoint import Endpoint, Share
from answerloom.columns import (
    BATCH,
    DETAILS,
    FAILURE,
    PROMPT,
    ROW_ID,
    ROW_ORDER,
    column,
    find_field,
    with_detail,
)
from answerloom.config import JobConfig
from answerloom.functions.seeding import row_seed
from answerloom.functions.text import NULL_TEXT
from answerloom.functions.tokens import count_tokens, count_words
from answerloom.operators.batches import distribute_rows, form_batches
from answerloom.operators.dedup import to_comparable, deduplicate_by_text
from answerloom.operators.inference import (
    Backend,
    fixed_batch_size,
    generate,
    generate_with_token_limit,
    has_task_sizing,
    task_count,
    max_concurrent_tasks,
)
from answerloom.operators.prompts import finalize_results, build_prompts
from answerloom.operators.salting import balanced_partition_key
from answerloom.operators.sampling import (
    CAP_SALT,
    cap_source,
    sample_per_group,
    sample_rows,
    sample_salt,
    sample_size,
)
from answerloom.plans.chunks import ChunkedRun, ChunkWindow, fingerprint
from answerloom.plans.validation import check_job, choose_backend
from answerloom.session import shuffle_partitions
from answerloom.sinks.outputs import Output, OutputFolder, OutputSet
from answerloom.sources.json_records import cast_to_parquet_types
from answerloom.sources.loader import load_dataset
from answerloom.sources.source import Source
from answerloom.storage.filesystem import worker_uri
from answerloom.storage.scratch import (
    AppendOnlyTable,
    materialize,
    materialize_measured,
)

log = logging.getLogger(__name__)

# Part file numbers are padded to five digits, so file names only sort correctly up to this count.
MAX_ORDERED_FILES = 100_000


class StageCounts(NamedTuple):
    """The exact number of rows after each stage of a job."""

    source: int
    loaded: int
    sampled: int
    deduplicated: int
    prompted: int
    saved: int


@dataclass(frozen=True)
class Selection:
    """The rows selected for generation, with the row counts before deduplication."""

    rows: DataFrame
    null_text: str
    n_source: int
    n_loaded: int
    n_sampled: int


@dataclass(frozen=True)
class JobResult:
    """The result of a completed job. Rows are read from the saved output, so using them never reruns inference."""

    spark: SparkSession
    output: Output
    counts: StageCounts
    quarantined: Output | None = None
    kept_part: str | None = None

    @property
    def rows(self) -> DataFrame:
        return self.output.read(self.spark)

    @property
    def set_aside(self) -> DataFrame | None:
        """The quarantined rows with their ``failure``, or ``None`` if the job does not quarantine failures."""
        return self.quarantined and self.quarantined.read(self.spark)


class GenerationJob:
    """Runs one :class:`JobConfig`, which is validated on construction.

    :meth:`run` executes the whole pipeline. The individual steps are also public, for jobs that customize one
    of them. An explicit ``backend`` or ``source`` overrides the configured one.
    """

    def __init__(
        self, spark: SparkSession, config: JobConfig, backend: Backend | None = None
    ):
        check_job(
            config,
            own_source=config.dataset.type is None,
            own_backend=backend is not None,
        )
        self.spark = spark
        self.config = config
        self.backend = backend or choose_backend(config)
        self.outputs = OutputFolder(
            spark, config.output_dir, compression=config.generation.compression
        )
        self.window = ChunkWindow.of(spark, self.backend, config.generation)
        self.rejected_name = f"{config.experiment_name}.input"
        self._unpublished: list[ChunkedRun] = []

    def run(self, source: Source | None = None) -> JobResult:
        selection = self.select(self.load(source))
        return self.save(
            self.answer(self.prompt(selection), selection.n_sampled), selection
        )

    def run_and_keep(
        self, response_table: AppendOnlyTable, source: Source | None = None
    ) -> JobResult:
        """Like :meth:`run`, but also append the responses to ``response_table``, as the result's ``kept_part``.

        The table holds the values before conversion to the output format, which may be lossy: CSV, for example,
        cannot distinguish null from an empty string.
        """
        selection = self.select(self.load(source))
        part, responses = response_table.add(
            self.answer(self.prompt(selection), selection.n_sampled)
        )
        return replace(
            self.save(self._arrange(responses, None), selection), kept_part=part
        )

    def run_per_group(
        self, source: Source, group_by: Sequence[str], name_col: Column
    ) -> OutputSet:
        """Process each group as a separate dataset and save it as the experiment named by ``name_col``.

        All groups share the same few Spark stages, regardless of group count or skew.
        """
        config = self.config
        source = self.load(source)
        df = sample_per_group(
            source.rows, group_by, config.dataset.max_samples, CAP_SALT
        )
        df = sample_per_group(
            df, group_by, config.generation.num_samples, sample_salt(config.seed)
        )
        prompts = self._prompts(self._deduplicate(df, group_by), source.null_text)
        n_prompts, partition_key = 0, None
        if (
            has_task_sizing(self.backend)
            or fixed_batch_size(self.backend)
            or self._bounds_unsaved_work
        ):
            n_prompts = source.count() if df is source.rows else df.count()
        if has_task_sizing(self.backend):
            partition_key = balanced_partition_key(
                df, group_by, n_prompts, task_count(self.spark, self.backend, n_prompts)
            )
        responses = self.answer(prompts, n_prompts, group_by, shares=partition_key)
        members = source.members or (
            source.rows if FAILURE in responses.columns else None
        )
        expected_names = members and members.select(name_col.cast("string"))
        results = finalize_results(
            self._set_failures_aside(responses, group_by)[0]
        ).withColumn("__experiment", name_col)
        output_set = self.outputs.save_each(
            results, "__experiment", config.generation.output_format, expected_names
        )
        self.mark_published()
        return output_set

    def load(self, source: Source | None = None) -> Source:
        """Load the dataset, validate its text column and quarantine rejected input (or raise in strict mode)."""
        dataset = self.config.dataset
        source = source or load_dataset(self.spark, dataset)
        if dataset.strict:
            source.require_whole()
        if source.rejected is None:
            self.outputs.quarantine.retire(self.rejected_name)
        else:
            self.outputs.quarantine.save(source.rejected, self.rejected_name)
        find_field(source.rows, dataset.text_column, "text_column")
        if self.config.generation.output_format == "parquet":
            return replace(
                source, rows=cast_to_parquet_types(source.rows, dataset.text_column)
            )
        return source

    def select(self, source: Source) -> Selection:
        """Cap, sample and deduplicate, in that order, so fewer than ``num_samples`` rows may remain."""
        max_samples = self.config.dataset.max_samples
        num_samples = self.config.generation.num_samples
        n_source = source.count()
        n_loaded = sample_size(max_samples, n_source)
        loaded = cap_source(source.rows, max_samples, n_source)
        sampled = sample_rows(loaded, num_samples, self.config.seed, n_loaded)
        n_sampled = sample_size(num_samples, n_loaded)
        return Selection(
            self._deduplicate(sampled), source.null_text, n_source, n_loaded, n_sampled
        )

    def prompt(self, selection: Selection) -> DataFrame:
        return self._prompts(selection.rows, selection.null_text)

    def answer(
        self,
        prompts: DataFrame,
        n_prompts: int,
        group_by: Sequence[str] = (),
        where: Column | None = None,
        shares: Column | None = None,
    ) -> DataFrame:
        """Lazily generate responses for at most ``n_prompts`` rows, as in :meth:`answer_at_once`.

        If an endpoint's limit on tasks or unsaved prompts is too low for that, generation runs eagerly in separately
        committed chunks. A later run with the same rows resumes from them until :meth:`mark_published` is called.
        """
        window_capacity = self.window.n_open * self.window.chunk_size
        if not self._bounds_unsaved_work or n_prompts <= window_capacity:
            return self.answer_at_once(prompts, n_prompts, group_by, where, shares)

        needs_response = lit(True) if where is None else where.eqNullSafe(True)
        row_hash = xxhash64(
            *(
                to_comparable(column(field.name), field.dataType)
                for field in prompts.schema
            ),
            needs_response,
        )
        prompts, metrics = materialize_measured(
            prompts, "prompts", n=count_if(needs_response), content=bit_xor(row_hash)
        )
        if metrics["n"] <= window_capacity:
            responses = self.answer_at_once(
                prompts.filter(needs_response), metrics["n"], group_by, shares=shares
            )
            if where is None:
                return responses
            responses = materialize(responses, "answers")
        else:
            responses = self._answer_in_chunks(
                prompts.filter(needs_response), metrics["n"], metrics["content"]
            )
        if where is not None:
            responses = responses.union(
                self._generate(prompts.filter(~needs_response), where, Share())
            )
        return self._arrange(responses, None, group_by)

    def answer_at_once(
        self,
        prompts: DataFrame,
        n_prompts: int,
        group_by: Sequence[str] = (),
        where: Column | None = None,
        shares: Column | None = None,
    ) -> DataFrame:
        """Lazily generate responses in one stage. The partition key is ``shares`` if given, otherwise the row ID.

        All shuffles happen first, so the backend runs in the write tasks and losing an executor
        repeats only the calls of its unfinished tasks.
        """
        n_tasks = task_count(self.spark, self.backend, n_prompts)
        if task_limit := max_concurrent_tasks(self.backend):
            n_tasks = min(n_tasks, task_limit)
        if not (batch_size := fixed_batch_size(self.backend)):
            return self._generate(
                self._arrange(prompts, n_tasks, group_by, shares),
                where,
                Share(n_tasks or 1),
            )
        responses = self._generate(
            form_batches(prompts, batch_size, n_prompts, n_tasks, where), where
        )
        if self.config.generation.ordered:
            return self._arrange(materialize(responses, "answers"), None, group_by)
        return responses

    def answer_chunk(
        self, prompts: DataFrame, previous_responses: DataFrame | None
    ) -> DataFrame:
        """Lazily generate responses for one chunk, carrying over rate limiting from ``previous_responses``."""
        n_tasks, not_before = self.window.n_tasks, 0
        if n_tasks > 1:
            n_tasks = min(
                task_count(self.spark, self.backend, prompts.count()) or n_tasks,
                n_tasks,
            )
        if (
            previous_responses is not None
            and isinstance(self.backend, Endpoint)
            and self.backend.record_times
        ):
            not_before = (
                previous_responses.agg(F.max(col(DETAILS)["last_sent_ms"])).first()[0]
                or 0
            ) / 1000
        rate_share = Share(self.window.n_open * n_tasks, not_before, defers_abort=True)
        return self._generate(distribute_rows(prompts, n_tasks), None, rate_share)

    def save(self, responses: DataFrame, selection: Selection) -> JobResult:
        """Save the result of :meth:`answer` as the experiment's output and quarantine failed rows."""
        observation = Observation()
        responses = responses.observe(
            observation,
            count("*").alias("deduplicated"),
            count(PROMPT).alias("prompted"),
        )
        responses, quarantined = self._set_failures_aside(responses)
        output = self._write(responses)
        selection_counts = selection.n_source, selection.n_loaded, selection.n_sampled
        counts = StageCounts(*selection_counts, **observation.get, saved=output.n_rows)
        log.info("experiment %s is complete: %s", self.config.experiment_name, counts)
        return JobResult(self.spark, output, counts, quarantined)

    def publish(self, materialized_df: DataFrame) -> Output:
        """Like :meth:`save`, for responses that are already materialized and may be in any order."""
        return self._write(self._set_stored_failures_aside(materialized_df)[0])

    def append(self, df: DataFrame, n_rows: int, batch_id: int) -> None:
        """Generate responses for a batch with row IDs and append it to the experiment, unless already written.

        Failed rows remain in the batch, with their ``failure``.
        """
        batch_key = (
            self.config.experiment_name,
            self.config.generation.output_format,
            batch_id,
        )
        if not self.outputs.has_batch(*batch_key):
            self.outputs.append(
                finalize_results(self.answer(self._prompts(df, NULL_TEXT), n_rows)),
                *batch_key,
            )
            self.mark_published()

    def quarantine_failures(self, materialized_df: DataFrame) -> Output:
        """Write the rows with a non-null ``FAILURE`` to quarantine."""
        failed_df = finalize_results(materialized_df.filter(col(FAILURE).isNotNull()))
        return self.outputs.quarantine.save(
            failed_df, f"{self.config.experiment_name}.unanswered"
        )

    def mark_published(self) -> None:
        """Mark all responses so far as published, so the next run starts from scratch instead of resuming."""
        while self._unpublished:
            self._unpublished.pop().mark_published()

    def _write(self, responses: DataFrame) -> Output:
        config = self.config
        output = self.outputs.save(
            finalize_results(responses),
            config.experiment_name,
            config.generation.output_format,
        )
        self.mark_published()
        return output

    @property
    def _bounds_unsaved_work(self) -> bool:
        is_bounded = (
            max_concurrent_tasks(self.backend)
            or self.config.generation.max_unsaved_prompts
        )
        return isinstance(self.backend, Endpoint) and bool(is_bounded)

    def _answer_in_chunks(
        self, prompts: DataFrame, n_prompts: int, content_hash: int
    ) -> DataFrame:
        endpoint = self.backend
        generation = self.config.generation
        request_params = (
            endpoint.endpoint,
            endpoint.model,
            endpoint.max_tokens,
            endpoint.temperature,
        )
        run_options = (
            endpoint.set_failures_aside,
            endpoint.record_times,
            generation.max_prompt_tokens,
            generation.tokenizer,
        )
        run_fingerprint = fingerprint(
            (request_params, run_options, prompts.schema.json(), content_hash)
        )
        runs_dir = self.outputs.progress.path_of(
            self.config.experiment_name, run_fingerprint
        )
        run = ChunkedRun.unfinished_or_new(self.spark, runs_dir)
        if not run.is_planned():
            run.plan(prompts, n_prompts, self.window.n_chunks(n_prompts))
        responses = run.answer(self.answer_chunk, self.window)
        self._unpublished.append(run)
        return responses

    def _generate(
        self, prompts: DataFrame, where: Column | None, rate_share: Share | None = None
    ) -> DataFrame:
        token_limit = self.config.generation.max_prompt_tokens
        seed = self.config.seed
        backend = (
            replace(self.backend, share=rate_share)
            if isinstance(self.backend, Endpoint)
            else self.backend
        )
        if token_limit is None:
            responses = generate(prompts, backend, seed=seed, where=where)
        else:
            responses = generate_with_token_limit(
                prompts, backend, self._n_tokens(), token_limit, seed=seed, where=where
            )
        if BATCH in responses.columns and self.config.generation.record_batches:
            leader = col(BATCH)["leader"]
            slot = col(BATCH)["slot"]
            for name, value in {
                "batch_id": leader,
                "slot": slot,
                "batch_seed": row_seed(seed, leader),
            }.items():
                responses = with_detail(responses, name, value)
        return responses.drop(BATCH)

    def _deduplicate(self, df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        if not self.config.generation.deduplicate:
            return df
        return deduplicate_by_text(df, self.config.dataset.text_column, group_by)

    def _prompts(self, df: DataFrame, null_text: str) -> DataFrame:
        return build_prompts(
            df,
            self.config.dataset.text_column,
            self.config.generation.prompt_template,
            null_text,
        )

    def _n_tokens(self) -> Column:
        prompt = col(PROMPT)
        tokenizer = self.config.generation.tokenizer
        return (
            count_tokens(prompt, worker_uri(self.spark, tokenizer))
            if tokenizer
            else count_words(prompt)
        )

    def _arrange(
        self,
        df: DataFrame,
        n_tasks: int | None,
        group_by: Sequence[str] = (),
        shares: Column | None = None,
    ) -> DataFrame:
        group_cols = [column(name) for name in group_by]
        if self.config.generation.ordered:
            if (n_tasks or shuffle_partitions(self.spark)) > MAX_ORDERED_FILES:
                n_tasks = MAX_ORDERED_FILES
            return _repartition_by_range(
                df, n_tasks, *group_cols, col(ROW_ORDER)
            ).sortWithinPartitions(*group_cols, ROW_ORDER)
        return (
            df.repartition(n_tasks, ROW_ID if shares is None else shares)
            if n_tasks
            else df
        )

    def _set_failures_aside(
        self, responses: DataFrame, group_by: Sequence[str] = ()
    ) -> tuple[DataFrame, Output | None]:
        if FAILURE not in responses.columns:
            return responses, None
        return self._set_stored_failures_aside(
            materialize(responses, "answers"), group_by
        )

    def _set_stored_failures_aside(
        self, materialized_df: DataFrame, group_by: Sequence[str] = ()
    ) -> tuple[DataFrame, Output | None]:
        quarantined = None
        if FAILURE in materialized_df.columns:
            quarantined = self.quarantine_failures(materialized_df)
            materialized_df = materialized_df.filter(col(FAILURE).isNull()).drop(
                FAILURE
            )
        return self._arrange(materialized_df, None, group_by), quarantined


def _repartition_by_range(
    df: DataFrame, n_tasks: int | None, *keys: Column
) -> DataFrame:
    """Range-partition by ``keys``. Without ``n_tasks``, Spark picks the partition count from the data size."""
    return (
        df.repartitionByRange(n_tasks, *keys)
        if n_tasks
        else df.repartitionByRange(*keys)
    )
