"""Base interface for models used in a generation job."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache


class ModelNotLoadedError(RuntimeError):
    """Raised when generation is attempted before ``load`` or after ``unload``."""


class Model(ABC):
    """Generates responses for batches of prompts inside a Spark task.

    The instance is pickled and sent to every task, so it should hold only configuration until ``load`` runs.
    Each task loads it once, on the first prompt, and unloads it when the task ends, even after a failure.
    """

    batch_size: int = 1024
    """Maximum number of prompts per ``generate`` call."""

    prompts_per_task: int | None = None
    """Target prompts per task, to amortize model loading. If set, the job partitions its prompts accordingly."""

    seeds_whole_batch: bool = False
    """Whether all prompts in a batch share one RNG. If so, the job assigns rows to batches deterministically."""

    details: str = ""
    """DDL schema of extra response fields. If set, each response is a tuple of the text and these fields."""

    @abstractmethod
    def load(self) -> None:
        """Acquire weights, devices or connections."""

    @abstractmethod
    def generate(self, prompts: list[str]) -> list:
        """Return one response per prompt, in the same order."""

    def generate_seeded(self, prompts: list[str], seeds: list[int]) -> list:
        """Generate responses given each prompt's row seed. Override this to make sampling reproducible."""
        return self.generate(prompts)

    def unload(self) -> None:
        """Release the resources acquired by ``load``."""

    @property
    def uses_seeds(self) -> bool:
        return type(self).generate_seeded is not Model.generate_seeded


@contextmanager
def loaded(model: Model) -> Iterator[Callable[[], Model]]:
    """Yield a function that lazily loads and returns the model. If loaded, the model is unloaded on exit."""
    with ExitStack() as stack:

        @cache
        def get_model() -> Model:
            model.load()
            stack.callback(model.unload)
            return model

        yield get_model


def generate_responses(
    get_model: Callable[[], Model], prompts: list[str | None], seeds: list[int]
) -> list:
    """Generate responses in batches of the model's ``batch_size``. Null prompts are skipped and map to None."""
    results = [None] * len(prompts)
    non_null_indices = [i for i, prompt in enumerate(prompts) if prompt is not None]
    if not non_null_indices:
        return results
    model = get_model()
    for start in range(0, len(non_null_indices), model.batch_size):
        batch = non_null_indices[start : start + model.batch_size]
        responses = model.generate_seeded(
            [prompts[i] for i in batch], [seeds[i] for i in batch]
        )
        if len(responses) != len(batch):
            raise ValueError(
                f"{type(model).__name__} returned {len(responses)} responses for {len(batch)} prompts"
            )
        for i, response in zip(batch, responses):
            results[i] = response
    return results
