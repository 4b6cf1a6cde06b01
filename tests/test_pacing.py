import json
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from answerloom.backends.pacing import (
    Clock,
    SimulatedClock,
    TokenBucket,
    parse_retry_after,
)
from answerloom.backends.stand_ins import (
    HealthySession,
    ThrottlingSession,
    stand_in_endpoint,
)
from answerloom.operators.inference import generate
from answerloom.operators.prompts import finalize_results, build_prompts
from tests.support import answer, digest, make_job, max_burst_excess, make_text_source


class ThrottledSession(HealthySession):
    """Stub session that returns one HTTP 429 per given ``Retry-After`` value, in order, then succeeds."""

    def __init__(self, retry_after_values):
        self.waits = list(retry_after_values)

    def post(self, url, data, **options):
        if not self.waits:
            return super().post(url, data)
        return SimpleNamespace(
            status_code=429, content=b"", headers={"Retry-After": self.waits.pop(0)}
        )


def send(retry_after_values, row_ids="a", **settings):
    """Send one request per row and return each request's status code, attempt count and send times."""
    endpoint = stand_in_endpoint(
        transport=lambda: ThrottledSession(retry_after_values),
        record_times=True,
        set_failures_aside=True,
        **settings,
    )
    with endpoint.connect() as client:
        (responses,) = client.send_all(
            [json.dumps({"prompt": "p"})] * len(row_ids), list(row_ids)
        )
    return [(status_code, *rest) for status_code, _, *rest in responses]


def get_send_times(rows):
    return [
        sent_ms / 1000
        for row in rows
        for sent_ms in {row.first_sent_ms, row.last_sent_ms}
    ]


def test_token_bucket_starts_empty_and_refills_up_to_capacity():
    clock = SimulatedClock()
    bucket = TokenBucket(clock, rate=2, capacity=3, not_before=10)
    assert [bucket.take() for _ in range(2)] == [10.5, 11]
    clock.wait_until(100)
    assert [bucket.take() for _ in range(5)] == [100, 100, 100, 100.5, 101]


def test_token_bucket_limits_rate_across_threads_with_real_clock():
    bucket = TokenBucket(Clock(), rate=200)
    start = time.time()
    with ThreadPoolExecutor(5) as pool:
        send_times = list(pool.map(lambda _: bucket.take(), range(40)))
    assert (
        max_burst_excess([sent_at - start for sent_at in send_times], 200) < 1.01
        and max(send_times) - start > 0.19
    )


@pytest.mark.parametrize(
    ("header", "seconds"),
    [
        ("7", 7),
        (" 0.5", 0.5),
        ("-1", 0),
        ("Thu, 01 Jan 1970 00:02:00 GMT", 20),
        ("soon", None),
        ("inf", None),
    ],
)
def test_parses_retry_after_as_seconds_or_http_date(header, seconds):
    assert parse_retry_after(header, now=100) == seconds


def test_throttling_pauses_task_without_counting_toward_max_attempts():
    assert send(["2", "30", "0"], "ab", jitter=0) == [
        (200, 4, 0, 32_000),
        (200, 1, 32_000, 32_000),
    ]
    assert send(["unreadable"] * 2, jitter=0, max_attempts=3) == [(200, 3, 0, 3000)]


@pytest.mark.parametrize(("wait", "attempts"), [("4", 3), ("0", 11)])
def test_throttled_retries_stop_at_timeout(wait, attempts):
    assert send([wait] * 99, patience_seconds=10)[0][:2] == (429, attempts)


def test_jitter_only_increases_delay_and_varies_by_row():
    delays_ms = {send(["10"], row_id)[0][-1] for row_id in "abcdef"}
    assert len(delays_ms) == 6 and all(10_000 <= delay <= 12_000 for delay in delays_ms)


def test_rate_limit_requires_max_tasks():
    with pytest.raises(ValueError, match="max_tasks"):
        stand_in_endpoint(requests_per_second=5, max_tasks=None)


@pytest.mark.parametrize(
    ("n_partitions", "prompts_per_task"), [(1, 5000), (7, 5000), (7, 30)]
)
def test_job_enforces_rate_limit_across_partitions_and_chunks(
    spark, tmp_path, n_partitions, prompts_per_task
):
    texts = [f"text {i}" for i in range(300)]
    settings = {
        "requests_per_second": 5,
        "burst": 6,
        "max_tasks": 3,
        "prompts_per_task": prompts_per_task,
    }
    endpoint = stand_in_endpoint(
        transport=ThrottlingSession, record_times=True, **settings
    )
    rows = (
        make_job(spark, tmp_path, endpoint)
        .run(make_text_source(spark, texts, n_partitions))
        .rows.collect()
    )
    expected = [(answer(text), 1 + digest(text).startswith("0")) for text in texts]
    assert [(row.generated_response, row.attempts) for row in sorted(rows)] == expected
    assert (
        max_burst_excess(get_send_times(rows), 5) < 6.1
        and max(get_send_times(rows)) < 150
    )


def test_generate_enforces_rate_limit_regardless_of_partition_count(spark):
    prompts = build_prompts(make_text_source(spark, list(map(str, range(90))), 9).rows)
    endpoint = stand_in_endpoint(requests_per_second=5, max_tasks=2, record_times=True)
    assert (
        max_burst_excess(
            get_send_times(finalize_results(generate(prompts, endpoint)).collect()), 5
        )
        < 2.1
    )
