"""HTTP completion endpoint backend that sends one request per prompt."""

import os
import random
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from hashlib import md5
from typing import Any, ClassVar, NamedTuple

from answerloom.backends.pacing import Clock, TokenBucket, parse_retry_after

# Holds the MD5 of the row ID, which is the join key between the endpoint's log and the dataset.
REQUEST_ID_HEADER = "X-Request-ID"

_REQUESTS_PER_FLUSH = 256


class Share(NamedTuple):
    """A task's share of the rate limit, as one of ``n_tasks`` concurrent tasks, starting at ``not_before``.

    With ``defers_abort``, a permanent failure stops further requests without failing the task, which Spark would retry.
    """

    n_tasks: int = 1
    not_before: float = 0
    defers_abort: bool = False


class _HttpResponse(NamedTuple):
    """The result of one attempt. If no response arrived, ``status_code`` is None and ``body`` is the exception name."""

    status_code: int | None
    body: str
    sent: float
    retry_after: float | None = None


def _create_http_session() -> Any:
    import requests

    return requests.Session()


@dataclass(frozen=True, kw_only=True)
class Endpoint:
    """Connection, concurrency and retry settings for a completion endpoint.

    Each task processes about ``prompts_per_task`` prompts, which bounds the cost of a task retry. A job runs
    ``max_tasks`` tasks concurrently and commits each on completion, so at most ``max_tasks * requests_per_task``
    requests are in flight, and rerunning a failed job repeats at most ``max_tasks`` tasks. A job with no more than
    ``max_tasks`` tasks runs as one stage. Without ``max_tasks``, only the cluster's task slots limit concurrency.

    ``requests_per_second`` is a job-wide rate limit that includes retries. It is split evenly across concurrent tasks,
    so any t-second window contains at most ``requests_per_second * t + max(burst, n_tasks)`` requests.

    Timeouts, 429 and 5xx are retried with exponential backoff, up to ``max_attempts`` in total. A response with
    ``Retry-After`` does not count toward that limit: the whole task pauses for the requested delay, for up to
    ``patience_seconds`` per request. Each delay is extended by a random fraction of up to ``jitter`` to avoid
    synchronized retries. A request that still fails aborts the job and reports its row ID, unless
    ``set_failures_aside`` is enabled. ``record_times`` saves each row's ``attempts``, ``first_sent_ms`` and
    ``last_sent_ms``.

    The bearer token is read on the executors from the environment variable ``api_key_env``, so it never appears in
    plans, logs or output. ``transport`` is a factory for objects compatible with ``requests.Session``. ``share`` is
    set by the job.
    """

    batch_size: ClassVar[int] = 1

    endpoint: str
    model: str
    max_tokens: int = 512
    temperature: float = 0.7
    api_key_env: str = "COMPLETION_API_KEY"
    timeout_seconds: float = 60
    max_attempts: int = 1
    pause_seconds: float = 1.0
    patience_seconds: float = 3600
    jitter: float = 0.2
    set_failures_aside: bool = False
    max_tasks: int | None = 8
    requests_per_task: int = 1
    prompts_per_task: int | None = 5_000
    requests_per_second: float | None = None
    burst: int = 1
    record_times: bool = False
    transport: Callable[[], Any] = field(default=_create_http_session, repr=False)
    clock: Callable[[], Clock] = field(default=Clock, repr=False)
    share: Share | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.requests_per_second is not None and not (
            self.requests_per_second > 0 and self.max_tasks
        ):
            raise ValueError(
                "requests_per_second must be positive, and needs max_tasks to be shared among"
            )

    @property
    def reply_ddl(self) -> str:
        """The DDL schema of each response from :meth:`Client.send_all`."""
        timestamp_fields = (
            ", first_sent_ms long, last_sent_ms long" if self.record_times else ""
        )
        return f"status_code int, body string, attempts int{timestamp_fields}"

    @contextmanager
    def connect(self) -> Iterator["Client"]:
        """Open the HTTP sessions for one task and yield a client that uses them."""
        with ExitStack() as stack:
            sessions = [
                stack.enter_context(closing(self.transport()))
                for _ in range(self.requests_per_task)
            ]
            yield Client(
                self, sessions, stack.enter_context(ThreadPoolExecutor(len(sessions)))
            )


class Client:
    """Sends one task's requests, using one thread per session."""

    def __init__(self, endpoint: Endpoint, sessions: list, pool: ThreadPoolExecutor):
        self._endpoint = endpoint
        self._sessions = sessions
        self._pool = pool
        self._aborted = False
        self._share = share = endpoint.share or Share()
        self._clock = endpoint.clock()
        rate = (
            endpoint.requests_per_second
            and endpoint.requests_per_second / share.n_tasks
        )
        self._bucket = TokenBucket(
            self._clock, rate, endpoint.burst / share.n_tasks, share.not_before
        )
        self._url = endpoint.endpoint.rstrip("/") + "/v1/completions"
        self._headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(endpoint.api_key_env, "").strip():
            self._headers["Authorization"] = f"Bearer {api_key}"

    def send_all(
        self, bodies: list[str | None], row_ids: list[str]
    ) -> Iterator[list[tuple | None]]:
        """Yield responses in input order, in chunks so that a failing job stops early. Null bodies are skipped."""
        requests = list(zip(bodies, row_ids))
        n_sessions = len(self._sessions)
        for start in range(0, len(requests), n_sessions * _REQUESTS_PER_FLUSH):
            chunk = requests[start : start + n_sessions * _REQUESTS_PER_FLUSH]
            session_requests = [chunk[i::n_sessions] for i in range(n_sessions)]
            responses = [None] * len(chunk)
            for i, session_responses in enumerate(
                self._pool.map(self._send_share, self._sessions, session_requests)
            ):
                responses[i::n_sessions] = session_responses
            yield responses

    def _send_share(
        self, session: Any, requests: list[tuple[str | None, str]]
    ) -> list[tuple | None]:
        return [
            None if body is None or self._aborted else self._send(session, body, row_id)
            for body, row_id in requests
        ]

    def _send(self, session: Any, body: str, row_id: str) -> tuple:
        responses = list(self._attempts(session, body, row_id))
        status_code, text, *_ = responses[-1]
        if not self._endpoint.set_failures_aside and (
            status_code is None or 400 <= status_code < 600
        ):
            self._aborted = True
            if not self._share.defers_abort:
                failure = f"http_{status_code}" if status_code else f"timeout ({text})"
                raise RuntimeError(
                    f"the endpoint gave no completion for row {row_id}: {failure}"
                )
        timestamps_ms = [
            round(responses[i].sent * 1000)
            for i in (0, -1)
            if self._endpoint.record_times
        ]
        return status_code, text, len(responses), *timestamps_ms

    def _attempts(
        self, session: Any, body: str, row_id: str
    ) -> Iterator[_HttpResponse]:
        endpoint = self._endpoint
        n_failures = 0
        throttled_seconds = 0.0
        headers = self._headers | {
            REQUEST_ID_HEADER: md5(row_id.encode(), usedforsecurity=False).hexdigest()
        }
        while True:
            yield (response := self._post(session, body, headers))
            if not _is_retryable(response.status_code):
                return
            jitter_factor = (
                1
                + endpoint.jitter
                * random.Random(f"{row_id} {n_failures} {throttled_seconds}").random()
            )
            # Count each Retry-After as at least one second, so a zero delay cannot cause infinite retries.
            throttled_seconds += (
                0 if response.retry_after is None else max(response.retry_after, 1)
            )
            if response.retry_after is None and n_failures + 1 < endpoint.max_attempts:
                self._clock.wait_until(
                    self._clock.now()
                    + endpoint.pause_seconds * 2**n_failures * jitter_factor
                )
                n_failures += 1
            elif (
                response.retry_after is not None
                and throttled_seconds <= endpoint.patience_seconds
            ):
                self._bucket.hold(response.retry_after * jitter_factor)
            else:
                return

    def _post(self, session: Any, body: str, headers: dict[str, str]) -> _HttpResponse:
        sent_at = self._bucket.take()
        timeout = self._endpoint.timeout_seconds
        try:
            response = session.post(
                self._url, data=body.encode(), headers=headers, timeout=timeout
            )
        except OSError as error:
            # The exception message may contain request headers, so report only its type.
            return _HttpResponse(None, type(error).__name__, sent_at)
        header = getattr(response, "headers", {}).get("Retry-After")
        retry_after = parse_retry_after(header, self._clock.now()) if header else None
        return _HttpResponse(
            response.status_code,
            response.content.decode(errors="replace"),
            sent_at,
            retry_after,
        )


def _is_retryable(status_code: int | None) -> bool:
    return status_code is None or status_code == 429 or 500 <= status_code < 600
