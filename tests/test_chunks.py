import json
import time
from functools import partial
from itertools import accumulate

import pytest

from answerloom import GenerationConfig
from answerloom.backends.stand_ins import HealthySession, stand_in_endpoint
from answerloom.plans.chunks import (
    MERGED_CHUNK_TARGET_SECONDS,
    MAX_OPEN_CHUNKS,
    ChunkWindow,
    RunAborted,
)
from answerloom.queries import recovery
from answerloom.session import create_local_dataframe
from tests.support import EventLog, answer, make_job, make_text_source, collect_tuples

TEXTS = [f"text {i}" for i in range(36)]


class RecordingSession(HealthySession):
    """Records its prompts and its open and close times, and returns HTTP 503 for ``fail_on``."""

    def __init__(self, journal, fail_on=None):
        self.journal, self.refused = journal, fail_on
        self.opened, self.prompts = time.time(), []

    def post(self, url, data, **kwargs):
        self.prompts.append(json.loads(data)["prompt"])
        response = super().post(url, data)
        response.status_code = 503 if self.prompts[-1] == self.refused else 200
        return response

    def close(self):
        self.journal.note(
            "session",
            {"opened": self.opened, "closed": time.time(), "prompts": self.prompts},
        )


class StallingSession(RecordingSession):
    """Simulates a straggler: the first session to close blocks until all other prompts are processed."""

    def close(self):
        try:
            self.journal.folder.with_name("first").mkdir()
        except FileExistsError:
            return super().close()
        while len(asked(self.journal)) + len(self.prompts) < len(TEXTS):
            if time.time() > self.opened + 90:
                raise TimeoutError("the other chunks waited for this one")
            time.sleep(0.1)
        return super().close()


def asked(journal):
    return [
        prompt
        for session in journal.entries("session")
        for prompt in session["prompts"]
    ]


def run(spark, base_dir, transport, generation=None, **settings):
    job = make_job(
        spark,
        base_dir,
        stand_in_endpoint(transport=transport, **settings),
        **generation or {},
    )
    result_df = job.run(make_text_source(spark, TEXTS)).rows
    assert collect_tuples(result_df.orderBy("id").select("generated_response")) == [
        (answer(text),) for text in TEXTS
    ]


def test_straggler_does_not_block_other_tasks_and_concurrency_is_bounded(
    spark, tmp_path
):
    journal = EventLog(tmp_path / "journal")
    run(
        spark,
        tmp_path,
        lambda: StallingSession(journal),
        max_tasks=2,
        prompts_per_task=4,
    )
    sessions = journal.entries("session")
    events = sorted(
        (session[key], delta)
        for session in sessions
        for key, delta in (("opened", 1), ("closed", -1))
    )
    assert max(accumulate(delta for _, delta in events)) == 2
    assert [len(session["prompts"]) for session in sessions] == [4] * 9


def test_restart_reprocesses_only_failed_chunk(spark, tmp_path):
    failed_log = EventLog(tmp_path / "failing")
    resumed_log = EventLog(tmp_path / "continuing")
    settings = {"generation": {"max_unsaved_prompts": 11}, "max_tasks": 3}
    with pytest.raises(RunAborted, match="row 7: http_503"):
        run(spark, tmp_path, lambda: RecordingSession(failed_log, TEXTS[7]), **settings)
    run(spark, tmp_path, lambda: RecordingSession(resumed_log), **settings)
    (failed,) = (
        session["prompts"]
        for session in failed_log.entries("session")
        if TEXTS[7] in session["prompts"]
    )
    assert sorted(asked(failed_log) + asked(resumed_log)) == sorted(TEXTS + failed)
    assert failed[-1] == TEXTS[7] and len(failed) <= 11 // 3


@pytest.mark.parametrize("max_tasks", [1, 8, 1000, None])
@pytest.mark.parametrize("unsaved", [1, 7, 10**4, 10**9])
def test_window_respects_task_and_unsaved_prompt_limits(spark, max_tasks, unsaved):
    generation = GenerationConfig(max_unsaved_prompts=unsaved)
    window = ChunkWindow.of(spark, stand_in_endpoint(max_tasks=max_tasks), generation)
    assert (
        1 <= window.n_open * window.chunk_size <= unsaved
        and window.n_open <= MAX_OPEN_CHUNKS
    )
    assert window.chunk_size <= 5000 * window.n_tasks
    assert not max_tasks or window.n_open * window.n_tasks <= max_tasks


def test_fast_chunks_are_merged_within_unsaved_limit_and_reused_on_restart(
    spark, tmp_path
):
    baseline_log, failed_log, resumed_log = (
        EventLog(tmp_path / name) for name in ("whole", "failing", "continuing")
    )
    settings = {
        "generation": {"max_unsaved_prompts": 11},
        "max_tasks": 1,
        "prompts_per_task": 2,
    }
    run(spark, tmp_path, lambda: RecordingSession(baseline_log), **settings)
    sessions = sorted(
        baseline_log.entries("session"), key=lambda session: session["opened"]
    )
    assert [len(session["prompts"]) for session in sessions] == [2, 10, 10, 10, 4]

    failing_chunk = sessions[2]["prompts"]
    with pytest.raises(RunAborted):
        run(
            spark,
            tmp_path,
            lambda: RecordingSession(failed_log, failing_chunk[5]),
            **settings,
        )
    run(spark, tmp_path, lambda: RecordingSession(resumed_log), **settings)
    assert sorted(asked(resumed_log)) == sorted(
        prompt for session in sessions[2:] for prompt in session["prompts"]
    )


def test_chunks_are_not_merged_when_slow_or_limited_by_config(spark):
    def make_window(**generation):
        return ChunkWindow.of(
            spark, stand_in_endpoint(max_tasks=2), GenerationConfig(**generation)
        )

    large_window = make_window(max_unsaved_prompts=79_999)
    assert [
        large_window.n_joined(MERGED_CHUNK_TARGET_SECONDS * ratio)
        for ratio in (0, 0.25, 0.6, 100)
    ] == [7, 4, 1, 1]
    assert (
        make_window().n_joined(0)
        == make_window(max_unsaved_prompts=79_999, prompts_per_chunk=10).n_joined(0)
        == 1
    )


def test_outage_aborts_run_with_many_small_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        recovery, "stand_in_endpoint", partial(stand_in_endpoint, prompts_per_task=4)
    )
    records = [(i, f"text {i}") for i in range(400)]
    records_df = create_local_dataframe(
        spark, records, "record_id bigint, instruction string"
    )
    records_df.write.parquet(str(tmp_path / "hub_records.parquet"))
    rows = recovery.run_endpoint_after_failure(spark, str(tmp_path)).collect()
    assert len(rows) == 400 and 300 <= sum(row.saved_in == 1 for row in rows) < 400
    assert 1 <= rows[0].n_sent_twice == sum(row.times_sent == 2 for row in rows) <= 40
