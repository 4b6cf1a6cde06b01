"""Generate responses in a sliding window of chunks, committing each chunk independently as soon as it completes.

A slow chunk does not block the others, and the number of in-flight requests stays bounded. Regardless of run length,
a failure or stop loses at most the calls of the in-flight chunks. When scheduling and commit overhead would dominate,
fast chunks are merged, within the limit set by the job's ``max_unsaved_prompts``.
"""

import hashlib
import logging
import time
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from math import ceil
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5

from answerloom.columns import ABORT
from answerloom.config import GenerationConfig
from answerloom.operators.batches import call_id, call_slot
from answerloom.operators.inference import (
    DEFAULT_PROMPTS_PER_TASK,
    Backend,
    fixed_batch_size,
    max_concurrent_tasks,
)
from answerloom.operators.numbering import hash_ranges, number_rows
from answerloom.session import task_slots
from answerloom.storage.filesystem import FileSystem, list_partition_folders
from answerloom.storage.tables import CommitLog

log = logging.getLogger(__name__)

# Each in-flight chunk is a Spark job and uses one driver thread.
MAX_OPEN_CHUNKS = 64
# When one chunk can saturate the cluster, the next few use the slots freed by tasks that finish early.
_CLUSTER_WIDE_CHUNKS = 4
# Target maximum duration of a merged chunk, so chunks on a slow backend are not merged.
MERGED_CHUNK_TARGET_SECONDS = 30
# Above this many directories, Spark would launch a separate job just to list them.
MAX_MERGED_CHUNKS = 32

_ANSWERS_PREFIX = "answers-"
_RANGE_SEPARATOR = ".."
_NO_PROMPTS = "columns"
_PROMPTS = "prompts"
_PUBLISHED = "published"
_CHUNK = "answerloom_chunk"


class RunStopped(Exception):
    """The run was stopped on request. Rerun it with the same progress directory to resume."""


class RunAborted(RuntimeError):
    """Generation failed for a row. The other in-flight chunks are committed; rerun the job to resume."""


class ChunkWindow(NamedTuple):
    """Concurrency limits: at most ``n_open`` chunks, each with ``n_tasks`` tasks and up to ``chunk_size`` prompts.

    Up to ``max_joined`` fast chunks may be merged to share one window slot and its tasks.
    """

    n_open: int
    n_tasks: int
    chunk_size: int
    call_size: int = 1
    max_joined: int = 1

    @classmethod
    def of(
        cls, spark: SparkSession, backend: Backend, generation: GenerationConfig
    ) -> "ChunkWindow":
        """Size the window: one chunk per task for a concurrency-limited endpoint, one task per slot for a model."""
        task_limit = max_concurrent_tasks(backend)
        max_unsaved = generation.max_unsaved_prompts
        call_size = fixed_batch_size(backend) or 1
        n_open = (
            min(task_limit, MAX_OPEN_CHUNKS) if task_limit else _CLUSTER_WIDE_CHUNKS
        )
        n_open = (
            max(min(n_open, max_unsaved // call_size), 1) if max_unsaved else n_open
        )
        n_tasks = task_limit // n_open if task_limit else task_slots(spark)
        chunk_size = generation.prompts_per_chunk or n_tasks * (
            backend.prompts_per_task or DEFAULT_PROMPTS_PER_TASK
        )
        chunk_size = max(
            min(chunk_size, max_unsaved // n_open) if max_unsaved else chunk_size,
            call_size,
        )
        merge_limit = (
            max_unsaved // (n_open * chunk_size)
            if max_unsaved and not generation.prompts_per_chunk
            else 1
        )
        return cls(
            n_open,
            n_tasks,
            chunk_size,
            call_size,
            max(min(merge_limit, MAX_MERGED_CHUNKS), 1),
        )

    def n_chunks(self, n_prompts: int) -> int:
        """Return the number of chunks needed. Calls are never split, so each chunk has headroom for its last call."""
        return ceil(n_prompts / (self.chunk_size - self.call_size + 1))

    def n_joined(self, seconds_per_chunk: float) -> int:
        """Return how many chunks to merge into one commit, given the observed time per chunk."""
        if seconds_per_chunk * self.max_joined <= MERGED_CHUNK_TARGET_SECONDS:
            return self.max_joined
        return max(int(MERGED_CHUNK_TARGET_SECONDS / seconds_per_chunk), 1)


class _WindowSlot(NamedTuple):
    """A free window slot, with its last committed responses and the number of chunks to process next."""

    previous: DataFrame | None = None
    n_chunks: int = 1


class ChunkedRun:
    """The prompts and responses of one run, checkpointed in a progress directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)
        self.folder = folder
        self._spark = spark
        self._files = FileSystem(spark, folder)

    @classmethod
    def unfinished_or_new(cls, spark: SparkSession, parent_dir: str) -> "ChunkedRun":
        """Return the latest numbered run in ``parent_dir`` if it is unpublished, otherwise a new run."""
        n_runs = len(FileSystem(spark, parent_dir).list_names(parent_dir))
        latest_run = cls(spark, f"{parent_dir}/{n_runs}")
        return (
            latest_run
            if n_runs and not latest_run.is_published()
            else cls(spark, f"{parent_dir}/{n_runs + 1}")
        )

    def is_planned(self) -> bool:
        return _PROMPTS in self.log.committed()

    def plan(self, prompts: DataFrame, n_prompts: int, n_chunks: int) -> None:
        """Write the prompts as equal-sized chunks in hash order.

        ``prompts`` must be materialized, have row IDs and contain exactly ``n_prompts`` rows.
        """
        keyed = prompts.withColumns(
            {"__key": md5(call_id(prompts)), "__slot": call_slot(prompts)}
        )
        numbered = number_rows(
            keyed,
            ["__key", "__slot"],
            "__place",
            ranges=hash_ranges(self._spark, col("__key")),
        )
        chunk_id = expr(f"(__place - __slot) * {n_chunks} div {max(n_prompts, 1)}")
        chunked = numbered.withColumn(_CHUNK, chunk_id).drop(
            "__key", "__slot", "__place"
        )
        self.log.commit(_NO_PROMPTS, prompts.limit(0).write)
        self.log.commit(_PROMPTS, chunked.write.partitionBy(_CHUNK))

    def answer(
        self,
        generate_chunk: Callable[[DataFrame, DataFrame | None], DataFrame],
        window: ChunkWindow,
        should_stop: Callable[[float], bool] = lambda fraction_started: False,
    ) -> DataFrame:
        """Process the uncommitted chunks within the limits of ``window`` and return the responses of all chunks.

        ``generate_chunk`` receives a chunk's prompts and the committed responses of the previous chunk in its slot.
        After a stop or failure no new chunks start, but in-flight chunks still complete and are committed.
        """
        committed = self.log.committed()
        schema = self.log.read(committed[_NO_PROMPTS]).schema
        chunk_dirs = list_partition_folders(self._files, committed[_PROMPTS]) or {
            "none": committed[_NO_PROMPTS]
        }
        chunks = sorted(chunk_dirs)
        pending = sorted(
            set(range(len(chunks))).difference(*self._saved(chunks).values()),
            reverse=True,
        )

        def process_chunks(
            chunk_ids: list[str], previous_responses: DataFrame | None
        ) -> _WindowSlot:
            start_time = time.monotonic()
            key = (
                _ANSWERS_PREFIX
                + chunk_ids[0]
                + (_RANGE_SEPARATOR + chunk_ids[-1] if len(chunk_ids) > 1 else "")
            )
            responses = self._commit(
                key,
                generate_chunk(
                    self.log.read(*map(chunk_dirs.get, chunk_ids), schema=schema),
                    previous_responses,
                ),
            )
            return _WindowSlot(
                responses,
                window.n_joined((time.monotonic() - start_time) / len(chunk_ids)),
            )

        with ThreadPoolExecutor(window.n_open) as pool:
            in_flight: set[Future] = set()
            free_slots = [_WindowSlot()] * window.n_open
            while pending:
                done, in_flight = wait(
                    in_flight, 0 if free_slots else None, FIRST_COMPLETED
                )
                free_slots += [future.result() for future in done]
                if should_stop(1 - len(pending) / len(chunks)):
                    break
                previous_responses, n_chunks = free_slots.pop(0)
                chunk_ids = [
                    chunks[index] for index in _pop_consecutive(pending, n_chunks)
                ]
                in_flight.add(
                    pool.submit(
                        inheritable_thread_target(self._spark)(process_chunks),
                        chunk_ids,
                        previous_responses,
                    )
                )
            for future in in_flight:
                future.result()
        if pending:
            raise RunStopped(
                f"{len(chunks) - len(pending)} of {len(chunks)} chunks are saved in {self.folder}"
            )
        committed_ranges = self._saved(chunks)
        if sum(map(len, committed_ranges.values())) != len(chunks):
            raise RuntimeError(
                f"two runs at once have saved answers to the same chunks in {self.folder}"
            )
        return self.log.read(*committed_ranges)

    def is_published(self) -> bool:
        return _PUBLISHED in self.log.committed()

    def mark_published(self) -> None:
        self.log.commit(_PUBLISHED)

    def _saved(self, chunks: list[str]) -> dict[str, range]:
        """Map each directory of committed responses to the range of indices in ``chunks`` that it covers."""
        index_by_chunk = {chunk: index for index, chunk in enumerate(chunks)}
        committed_ranges = {}
        for key, folder in self.log.committed().items():
            if key.startswith(_ANSWERS_PREFIX):
                first, _, last = key.removeprefix(_ANSWERS_PREFIX).partition(
                    _RANGE_SEPARATOR
                )
                committed_ranges[folder] = range(
                    index_by_chunk[first], index_by_chunk[last or first] + 1
                )
        return committed_ranges

    def _commit(self, key: str, responses: DataFrame) -> DataFrame:
        abort_reason = (
            col(ABORT) if ABORT in responses.columns else lit(None).cast("string")
        )
        observation = Observation()
        responses = responses.observe(
            observation, F.min(abort_reason).alias("abort")
        ).drop(ABORT)
        folder = self.log.stage(key, responses.write)
        if message := observation.get["abort"]:
            raise RunAborted(message)
        self.log.confirm(folder)
        log.info("saved the chunk %s in %s", key, self.folder)
        return self.log.read(folder, schema=responses.schema)


def _pop_consecutive(descending_indices: list[int], max_count: int) -> list[int]:
    popped = [descending_indices.pop()]
    while (
        len(popped) < max_count
        and descending_indices
        and descending_indices[-1] == popped[-1] + 1
    ):
        popped.append(descending_indices.pop())
    return popped


def fingerprint(settings: object) -> str:
    """Return a short hash of the settings, which later runs use to find a checkpoint they can resume."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
