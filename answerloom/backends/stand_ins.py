"""Lightweight stubs for models, runtimes and endpoints.

They allow a dry run of a job on its full input without a GPU or network access. A stub completes a prompt
with ``resp:`` and the prompt's MD5, so every response can be traced back to its prompt. The runtime and
endpoint stubs are injected into the real adapters, which run the same code as in a production run.
"""

import json
import uuid
from dataclasses import dataclass
from hashlib import md5
from types import SimpleNamespace
from typing import Any, ClassVar

from answerloom.backends.endpoint import REQUEST_ID_HEADER, Endpoint
from answerloom.backends.model import Model
from answerloom.backends.pacing import SimulatedClock
from answerloom.backends.runtimes import RUNTIMES, TransformersModel, PretrainedModel
from answerloom.storage.task_files import TaskFiles

STUB_NAME = "stand-in"


def continuation(prompt: str) -> str:
    return "resp:" + md5(prompt.encode(), usedforsecurity=False).hexdigest()


class DigestModel(Model):
    """Returns the MD5-based completion without echoing the prompt."""

    def load(self) -> None:
        """No-op: there are no weights to load."""

    def generate(self, prompts: list[str]) -> list:
        return list(map(continuation, prompts))


class SeededDigestModel(DigestModel):
    """Returns a seed-dependent response along with the seed it received."""

    details = "row_seed bigint"

    def generate_seeded(self, prompts: list[str], seeds: list[int]) -> list:
        return [
            (continuation(f"{seed}:{prompt}"), seed)
            for prompt, seed in zip(prompts, seeds)
        ]


class TaggingDigestModel(DigestModel):
    """Tags each response with a unique batch ID and its index, to show which rows were batched together."""

    details = "call_tag string"

    def generate(self, prompts: list[str]) -> list:
        batch_id = uuid.uuid4().hex
        return [
            (continuation(prompt), f"{batch_id}-{i}")
            for i, prompt in enumerate(prompts)
        ]


@dataclass
class FailingModel(DigestModel):
    """Raises once a task requests more than ``n_answers`` responses, to test the state left by a failed job."""

    message: ClassVar[str] = "the stand-in model broke down, as it was told to"

    n_answers: int = 0

    def generate(self, prompts: list[str]) -> list:
        self.n_answers -= len(prompts)
        if self.n_answers < 0:
            raise RuntimeError(self.message)
        return super().generate(prompts)


def create_stub_model(model_type: str, **settings: Any) -> PretrainedModel:
    """Create the real adapter for ``model_type`` with its libraries stubbed out.

    The stub responds instantly, so prompts are not repartitioned by default.
    """
    return RUNTIMES[model_type](
        **{"name": STUB_NAME, "prompts_per_task": None, **settings},
        importer=import_stand_in,
    )


def create_sampling_stub_model(**settings: Any) -> TransformersModel:
    """Create a stubbed Transformers adapter whose output depends on batch composition, like a sampling model's."""
    return TransformersModel(
        name=STUB_NAME, importer=_SamplingPipeline().library, **settings
    )


def import_stand_in(library: str) -> Any:
    """Return a stub of a runtime library that exposes only the attributes its adapter uses."""
    return _STUB_LIBRARIES[library]


class _StubPipeline:
    def __init__(self, task: str, **settings: Any):
        self.tokenizer = SimpleNamespace(pad_token_id=None, eos_token_id=0)

    def __call__(
        self, prompts: list[str], return_full_text: bool, **options: Any
    ) -> list:
        return [
            [
                {
                    "generated_text": (prompt if return_full_text else "")
                    + continuation(prompt)
                }
            ]
            for prompt in prompts
        ]


class _SamplingPipeline(_StubPipeline):
    """Stubs both ``transformers`` and ``torch``. Responses depend on the batch seed and the index in the batch."""

    def __init__(self):
        super().__init__("text-generation")
        self._seed = None

    def library(self, name: str) -> Any:
        return SimpleNamespace(
            **vars(_STUB_LIBRARIES["torch"])
            | {"manual_seed": self._reseed, "pipeline": self._open}
        )

    def __call__(self, prompts: list[str], **options: Any) -> list:
        texts = (
            prompt + continuation(f"{self._seed}:{i}:{prompt}")
            for i, prompt in enumerate(prompts)
        )
        return [[{"generated_text": text}] for text in texts]

    def _reseed(self, seed: int) -> None:
        self._seed = seed

    def _open(self, task: str, **settings: Any) -> "_SamplingPipeline":
        return self


class _StubVllmEngine:
    def __init__(self, model: str, **settings: Any):
        self.model = model

    def generate(
        self, prompts: list[str], sampling_params: list, **options: Any
    ) -> list:
        return [
            SimpleNamespace(
                prompt=prompt, outputs=[SimpleNamespace(text=continuation(prompt))]
            )
            for prompt in prompts
        ]


class _Encoded(dict):
    def to(self, device: str) -> "_Encoded":
        return self


class _CharacterNetwork:
    """Stubs both the Unsloth model and its tokenizer, treating each character as a token."""

    device = "cpu"

    @classmethod
    def from_pretrained(cls, model_name: str, **settings: Any) -> tuple:
        return cls(), cls()

    @staticmethod
    def for_inference(model: "_CharacterNetwork") -> None:
        """No-op: the stub has no training mode."""

    def __call__(self, prompt: str, **options: Any) -> _Encoded:
        return _Encoded(input_ids=[prompt])

    def generate(self, input_ids: list[str], **options: Any) -> list[str]:
        return [prompt + continuation(prompt) for prompt in input_ids]

    def decode(self, sequence: str, **options: Any) -> str:
        return sequence


_STUB_LIBRARIES = {
    "torch": SimpleNamespace(
        float16="float16",
        bfloat16="bfloat16",
        float32="float32",
        manual_seed=lambda seed: None,
        cuda=SimpleNamespace(is_available=lambda: False),
    ),
    "transformers": SimpleNamespace(pipeline=_StubPipeline),
    "vllm": SimpleNamespace(LLM=_StubVllmEngine, SamplingParams=dict),
    "unsloth": SimpleNamespace(FastLanguageModel=_CharacterNetwork),
}


def stand_in_endpoint(**settings: Any) -> Endpoint:
    """Create a real ``Endpoint`` with the production task size, a stub transport and a simulated clock."""
    defaults = {
        "endpoint": "https://stand-in.invalid",
        "model": STUB_NAME,
        "transport": HealthySession,
    }
    pacing_defaults = {"clock": SimulatedClock} | (
        {} if "requests_per_second" in settings else {"max_tasks": None}
    )
    return Endpoint(**defaults | pacing_defaults | settings)


class HealthySession:
    """Stub HTTP session that returns a successful response to every request."""

    def post(self, url: str, data: bytes, **options: Any) -> SimpleNamespace:
        status_code, body = self.reply_to(continuation(json.loads(data)["prompt"]))
        return SimpleNamespace(status_code=status_code, content=body.encode())

    def reply_to(self, text: str) -> tuple[int, str]:
        return 200, f'{{"choices":[{{"index":0,"text":"{text}"}}]}}'

    def close(self) -> None:
        """No-op: there is no connection to close."""


class FlakySession(HealthySession):
    """Injects one of five failures for about a third of the prompts, based on the first hex digit of their MD5.

    0 always returns 400, 1 always returns 503, 2 times out twice, 3 returns 429 once, and 4 returns a
    response with empty ``choices``.
    """

    def __init__(self):
        self._setbacks = 0

    def reply_to(self, text: str) -> tuple[int, str]:
        digit = text.removeprefix("resp:")[0]
        if self._setbacks < {"2": 2, "3": 1}.get(digit, 0):
            self._setbacks += 1
            if digit == "2":
                raise TimeoutError
            return 429, '{"error":"too many requests"}'
        self._setbacks = 0
        permanent_failures = {
            "0": (400, '{"error":"refused"}'),
            "1": (503, "unavailable"),
            "4": (200, '{"choices":[]}'),
        }
        return permanent_failures.get(digit) or super().reply_to(text)


class ThrottlingSession(HealthySession):
    """Returns 429 with ``Retry-After: 5`` on the first request for each row whose prompt's MD5 starts with 0."""

    def __init__(self):
        self._throttled: set[str] = set()

    def post(self, url: str, data: bytes, **options: Any) -> SimpleNamespace:
        request_id = options["headers"][REQUEST_ID_HEADER]
        if request_id in self._throttled or not continuation(
            json.loads(data)["prompt"]
        ).startswith("resp:0"):
            return super().post(url, data)
        self._throttled.add(request_id)
        return SimpleNamespace(
            status_code=429, content=b"", headers={"Retry-After": "5"}
        )


class LoggingSession(HealthySession):
    """Simulates an access log by writing every request ID to a per-session file in a shared directory.

    If closed sessions have already logged at least ``outage_after`` requests, a new session simulates an outage:
    it serves ``n_more`` requests and then returns 503.
    """

    def __init__(self, log_dir: str, outage_after: int | None = None, n_more: int = 0):
        self._storage = TaskFiles()
        self._name = uuid.uuid4().hex
        self._n_requests = 0
        self._folder, self._log = log_dir, self._storage.create(
            f"{log_dir}/{self._name}"
        )
        counts = (
            name.partition("-")[2]
            for name, _ in self._storage.list_folder(log_dir)
            if name.startswith("_")
        )
        self._n_answers = (
            n_more
            if outage_after is not None and sum(map(int, counts)) >= outage_after
            else None
        )

    def post(self, url: str, data: bytes, **options: Any) -> SimpleNamespace:
        self._log.write(f"{options['headers'][REQUEST_ID_HEADER]}\n".encode())
        self._n_requests += 1
        if self._n_answers is not None and self._n_requests > self._n_answers:
            return SimpleNamespace(status_code=503, content=b"unavailable")
        return super().post(url, data)

    def close(self) -> None:
        self._log.close()
        self._storage.create(f"{self._folder}/_{self._name}-{self._n_requests}").close()
