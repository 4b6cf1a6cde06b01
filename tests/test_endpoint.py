import io
import json
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest
import requests

from answerloom import Endpoint, GenerationConfig
from answerloom.operators.inference import generate, task_count
from answerloom.operators.prompts import build_prompts
from answerloom.plans.chunks import ChunkWindow
from answerloom.plans.incremental import add_new_texts
from answerloom.plans.reuse import resume_from_replies
from answerloom.reports.replies import call_outcomes, report_failures
from answerloom.session import create_local_dataframe
from answerloom.storage.tables import VersionedTable
from tests.support import (
    TRICKY_TEXTS,
    EventLog,
    make_job,
    get_executed_plan,
    read_saved_records,
    make_text_source,
    collect_tuples,
)

REPLY_SCHEMA = (
    "call_id bigint, experiment_name string, record_id bigint, sent_at timestamp_ntz, "
    "status_code int, reply_body string"
)


def completion(text):
    return json.dumps({"choices": [{"text": text}, {"text": "second choice"}]})


class ScriptedSession:
    """Treats a prompt like ``429 timeout ok`` as one outcome per attempt; echoes other prompts in uppercase."""

    def __init__(self, journal):
        self.journal = journal
        self.scripts = {}

    def post(self, url, data, headers, timeout):
        request = json.loads(data)
        self.journal.note(
            "request",
            {"url": url, "body": request, "headers": headers, "timeout": timeout},
        )
        prompt = request["prompt"]
        outcome = next(self.scripts.setdefault(prompt, iter(prompt.split())), "ok")
        if outcome == "timeout":
            raise requests.Timeout
        body = {
            "no-choices": '{"choices": []}',
            "cut": '{"choices": [{"text": "a"}]',
        }.get(outcome)
        status_code = int(outcome) if outcome in ("400", "429", "503") else 200
        return SimpleNamespace(
            status_code=status_code,
            content=(body or completion(prompt.upper())).encode(),
        )

    def close(self):
        self.journal.note("close")


@pytest.fixture
def journal(tmp_path):
    return EventLog(tmp_path / "journal")


def make_scripted_endpoint(journal, **settings):
    base_config = {"endpoint": "https://example.invalid/", "model": "m"}
    return Endpoint(
        **base_config,
        pause_seconds=0,
        transport=lambda: ScriptedSession(journal),
        **settings,
    )


def test_sends_one_request_per_prompt_with_bounded_connections(
    spark, tmp_path, journal
):
    job = make_job(
        spark,
        tmp_path,
        make_scripted_endpoint(journal, max_tasks=2, requests_per_task=3),
    )
    df = job.run(make_text_source(spark, TRICKY_TEXTS, 7)).rows
    assert dict(collect_tuples(df.select("prompt", "generated_response"))) == {
        text: text.upper() for text in TRICKY_TEXTS
    }
    sent_requests = sorted(
        journal.entries("request"), key=lambda request: request["body"]["prompt"]
    )
    bodies = [
        {"model": "m", "prompt": text, "max_tokens": 512, "temperature": 0.7}
        for text in sorted(TRICKY_TEXTS)
    ]
    assert [request["body"] for request in sent_requests] == bodies
    assert {request["url"] for request in sent_requests} == {
        "https://example.invalid/v1/completions"
    }
    assert {request["timeout"] for request in sent_requests} == {60}
    assert len(journal.entries("close")) == 2 * 3


def test_task_and_chunk_sizes_stay_fixed_for_a_billion_prompts(spark, journal):
    endpoint = make_scripted_endpoint(journal)
    window = ChunkWindow.of(spark, endpoint, GenerationConfig())
    assert (
        10**9 / task_count(spark, endpoint, 10**9),
        10**9 / window.n_chunks(10**9),
    ) == (5_000, 5_000)
    assert (window.n_open, window.n_tasks) == (8, 1)


class DegradingSession(ScriptedSession):
    """Times out on every request after the first 30, counted across all sessions."""

    def post(self, *args, **kwargs):
        if len(self.journal.entries("request")) >= 30:
            raise requests.Timeout
        return super().post(*args, **kwargs)


def test_restart_after_late_failure_resends_at_most_in_flight_chunks(spark, tmp_path):
    texts = [f"text{i}" for i in range(40)]
    failed_log, resumed_log, fresh_log = (
        EventLog(tmp_path / name) for name in ("failing", "continuing", "fresh")
    )

    def run_job(session_cls, journal):
        endpoint = replace(
            make_scripted_endpoint(journal, max_tasks=2, prompts_per_task=5),
            transport=lambda: session_cls(journal),
        )
        return make_job(spark, tmp_path, endpoint, ordered=True).run(
            make_text_source(spark, texts)
        )

    def get_prompts(journal):
        return {request["body"]["prompt"] for request in journal.entries("request")}

    with pytest.raises(Exception, match="timeout"):
        run_job(DegradingSession, failed_log)
    records = read_saved_records(run_job(ScriptedSession, resumed_log).output.path)
    assert [record["generated_response"] for record in records] == [
        text.upper() for text in texts
    ]
    assert (
        len(get_prompts(failed_log) & get_prompts(resumed_log)) <= 2 * 5
        and len(get_prompts(resumed_log)) <= 20
    )
    run_job(ScriptedSession, fresh_log)
    assert get_prompts(fresh_log) == set(texts)


def test_chunked_merge_retries_failed_texts_on_next_run(spark, tmp_path, journal):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.replace(
        create_local_dataframe(
            spark,
            [("old", "r", "p")],
            "text string, generated_response string, prompt string",
        )
    )
    job = make_job(
        spark,
        tmp_path,
        make_scripted_endpoint(
            journal, max_tasks=1, prompts_per_task=2, set_failures_aside=True
        ),
    )
    source = make_text_source(spark, ["old", "400", "a", "b"])
    assert add_new_texts(job, table, source).counts == {
        "kept": 1,
        "inserted": 2,
        "filled": 0,
        "failed": 1,
    }
    assert add_new_texts(job, table, source).counts == {
        "kept": 3,
        "inserted": 0,
        "filled": 0,
        "failed": 1,
    }
    assert sorted(
        request["body"]["prompt"] for request in journal.entries("request")
    ) == ["400", "400", "a", "b"]


def test_api_key_is_read_from_env_and_not_leaked_in_plan_or_repr(
    spark, journal, monkeypatch
):
    # Dummy API key, not a real credential.
    monkeypatch.setenv("COMPLETION_API_KEY", "made-up-key")
    endpoint = make_scripted_endpoint(journal)
    with endpoint.connect() as client:
        list(client.send_all(['{"prompt": "a"}'], ["1"]))
    assert (
        journal.entries("request")[0]["headers"]["Authorization"]
        == "Bearer made-up-key"
    )
    responses_df = generate(
        build_prompts(make_text_source(spark, ["a"]).rows), endpoint
    )
    assert "made-up-key" not in get_executed_plan(responses_df) + repr(endpoint)


def test_default_transport_builds_valid_http_request(monkeypatch):
    sent_requests = []

    def fake_send(adapter, request, timeout, **kwargs):
        sent_requests.append(
            (
                request.method,
                request.url,
                request.headers["Content-Type"],
                request.body,
                timeout,
            )
        )
        response = requests.Response()
        response.status_code, response.raw = 200, io.BytesIO("\N{ROCKET}".encode())
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    with Endpoint(endpoint="https://example.invalid", model="m").connect() as client:
        assert list(client.send_all(["{}", None], ["1", "2"])) == [
            [(200, "\N{ROCKET}", 1), None]
        ]
    assert sent_requests == [
        (
            "POST",
            "https://example.invalid/v1/completions",
            "application/json",
            b"{}",
            60,
        )
    ]


@pytest.mark.parametrize(
    ("prompt", "failure"),
    [("503 ok", "http_503"), ("timeout", "timeout"), ("no-choices", "no_text")],
)
def test_failure_aborts_job_by_default_and_reports_row_id(
    spark, tmp_path, journal, prompt, failure
):
    job = make_job(spark, tmp_path, make_scripted_endpoint(journal))
    with pytest.raises(Exception, match=f"no completion for row 1: {failure}"):
        job.run(make_text_source(spark, ["fine", prompt]))
    assert job.outputs.entries() == []


def test_failure_in_one_connection_stops_other_connections(journal):
    bodies = [
        json.dumps({"prompt": prompt})
        for prompt in ["fine", "400", *map("prompt{}".format, range(500))]
    ]
    with make_scripted_endpoint(
        journal, requests_per_task=2
    ).connect() as client, pytest.raises(RuntimeError, match="row 1:"):
        list(client.send_all(bodies, list(map(str, range(len(bodies))))))
    assert len(journal.entries("request")) < len(bodies) // 2


def test_retries_transient_failures_and_quarantines_permanent_failures(
    spark, tmp_path, journal
):
    succeeded = {"ok": 1, "timeout 429 ok": 3, "503 ok": 2}
    failed = {
        "400 ok": (1, "http_400"),
        "429 429 503 ok": (3, "http_503"),
        "503 503 timeout": (3, "timeout"),
        "no-choices ok": (1, "no_text"),
        "cut": (1, "bad_json"),
    }
    job = make_job(
        spark,
        tmp_path,
        make_scripted_endpoint(journal, max_attempts=3, set_failures_aside=True),
    )
    result = job.run(make_text_source(spark, [*succeeded, *failed]))
    assert {
        record["prompt"]: record["attempts"]
        for record in read_saved_records(result.output.path)
    } == succeeded
    assert {
        row.prompt: (row.attempts, row.failure) for row in result.set_aside.collect()
    } == failed
    assert len(journal.entries("request")) == 15
    assert (result.counts.prompted, result.counts.saved) == (8, 3)


def test_replies_are_classified_by_first_matching_outcome(spark):
    cases = [
        (200, completion(" a\n"), "ok", " a\n"),
        (201, completion(""), "ok", ""),
        (200, '{"choices":[{"text":"a"},7]}', "ok", "a"),
        (200, '{"choices":[{"text":"a","n":1,"n":2},7]}', "ok", "a"),
        (200, '{"id":1,"id":2,"choices":[{"text":"a","text":"b"}]}', "ok", "b"),
        (None, completion("a"), "timeout", None),
        (500, completion("a"), "http_error", None),
        (200, None, "bad_json", None),
        (200, "", "bad_json", None),
        (200, completion("a")[:-1], "bad_json", None),
        (200, completion("a") + "x", "bad_json", None),
        (200, "null", "no_text", None),
        (200, f"[{completion('a')}]", "no_text", None),
        (200, '{"choices":{"text":"a"}}', "no_text", None),
        (200, '{"choices":[{"text":7}]}', "no_text", None),
        (200, '{"choices":[{"Text":"a"},{"text":"b"}]}', "no_text", None),
    ]
    rows = [
        (id_, "run", id_, None, status, body)
        for id_, (status, body, *_) in enumerate(cases)
    ] * 2
    outcomes_df = (
        call_outcomes(create_local_dataframe(spark, rows, REPLY_SCHEMA))
        .orderBy("call_id")
        .select("outcome", "completion")
    )
    assert collect_tuples(outcomes_df) == [case[2:] for case in cases]


def make_reply_log(spark):
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 2)
    rows = [
        (9, "experiment", 0, early, 200, completion("earliest")),
        (1, "experiment", 0, late, 200, completion("later")),
        (2, "experiment", 1, early, 500, completion("error")),
        (2, "experiment", 1, early, 500, completion("error")),
        (3, "experiment", 1, early, 200, completion("")),
        (4, "experiment", 2, early, None, None),
        (5, "experiment", 4, early, 200, completion("for a copy")),
        (6, "other", 3, early, 200, completion("other run")),
    ]
    return create_local_dataframe(spark, rows, REPLY_SCHEMA)


def test_failure_report_identifies_where_run_aborts(spark):
    expected = [("experiment", 6, 2, 4, 1, 1, 1), ("other", 1, 0, 1, 0, None, None)]
    assert sorted(collect_tuples(report_failures(make_reply_log(spark)))) == expected


def test_resume_requests_only_rows_without_logged_completion(spark, tmp_path, journal):
    job = make_job(spark, tmp_path, make_scripted_endpoint(journal))
    resumed = resume_from_replies(
        job, make_reply_log(spark), make_text_source(spark, ["a", "b", "c", "d", "d"])
    )
    df = resumed.result.rows.select("text", "generated_response", "call_id")
    assert sorted(collect_tuples(df)) == [
        ("a", "earliest", 9),
        ("b", "", 3),
        ("c", "C", None),
        ("d", "D", None),
    ]
    assert (resumed.n_reused, resumed.n_requested, len(journal.entries("request"))) == (
        2,
        2,
        2,
    )
