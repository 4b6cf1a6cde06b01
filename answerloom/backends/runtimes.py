"""Pretrained model adapters for the Transformers, vLLM and Unsloth inference runtimes.

A runtime is imported only on the executors, when the model is loaded. Allocate GPUs to tasks with
``spark.task.resource.gpu.amount``; each model then sees only the devices assigned to its task.
"""

import gc
import importlib
import os
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark import TaskContext

from answerloom.backends.model import Model, ModelNotLoadedError


@dataclass(kw_only=True)
class PretrainedModel(Model):
    """Base class with the settings and lifecycle shared by all runtimes."""

    library: ClassVar[str]

    name: str
    max_new_tokens: int = 512
    temperature: float = 0.7
    top_p: float = 0.9
    echo_prompt: bool
    prompts_per_task: int | None = 50_000
    importer: Callable[[str], Any] = field(default=importlib.import_module, repr=False)
    _engine: Any = field(default=None, init=False, repr=False)

    def load(self) -> None:
        _set_visible_gpus()
        self._engine = self._start(self._import(self.library))

    def unload(self) -> None:
        self._engine = None
        torch = self._import("torch")
        if torch.cuda.is_available():
            # Spark reuses the Python worker, so free GPU memory for its next task.
            gc.collect()
            torch.cuda.empty_cache()

    def generate(self, prompts: list[str]) -> list[str]:
        return self.generate_seeded(prompts, [None] * len(prompts))

    def generate_seeded(self, prompts: list[str], seeds: list[int | None]) -> list[str]:
        if self._engine is None:
            raise ModelNotLoadedError(f"{self.name} has not been loaded")
        return self._complete(prompts, seeds)

    @abstractmethod
    def _start(self, runtime: Any) -> Any:
        """Load the weights with the imported runtime and return the inference engine."""

    @abstractmethod
    def _complete(self, prompts: list[str], seeds: list[int | None]) -> list[str]:
        """Return the first candidate for each prompt."""

    def _import(self, library: str) -> Any:
        try:
            return self.importer(library)
        except ImportError as error:
            raise ImportError(
                f"{type(self).__name__} needs the package {library} on every executor"
            ) from error


@dataclass(kw_only=True)
class TransformersModel(PretrainedModel):
    """A Transformers text-generation pipeline that processes prompts in mini-batches.

    Any ``torch_dtype`` other than ``bfloat16`` or ``float32`` falls back to ``float16``.
    """

    library: ClassVar[str] = "transformers"

    batch_size: int = 4
    do_sample: bool = True
    torch_dtype: str = "float16"
    device: str = "auto"
    echo_prompt: bool = True

    @property
    def seeds_whole_batch(self) -> bool:
        return self.do_sample

    def _start(self, runtime: Any) -> Any:
        precision = (
            self.torch_dtype
            if self.torch_dtype in ("bfloat16", "float32")
            else "float16"
        )
        dtype = getattr(self._import("torch"), precision)
        engine = runtime.pipeline(
            "text-generation",
            model=self.name,
            torch_dtype=dtype,
            device_map=self.device,
        )
        # Pad on the left: batched prompts vary in length, and a causal model continues from the last token.
        engine.tokenizer.padding_side = "left"
        if engine.tokenizer.pad_token_id is None:
            engine.tokenizer.pad_token_id = engine.tokenizer.eos_token_id
        return engine

    def _complete(self, prompts: list[str], seeds: list[int | None]) -> list[str]:
        if seeds and seeds[0] is not None:
            self._import("torch").manual_seed(seeds[0])
        options = _decoding_options(self, self.do_sample)
        candidates = self._engine(
            prompts,
            batch_size=self.batch_size,
            return_full_text=self.echo_prompt,
            **options,
        )
        return [first["generated_text"] for first, *_ in candidates]


@dataclass(kw_only=True)
class VllmModel(PretrainedModel):
    """A vLLM engine, which accepts large batches of prompts and schedules them internally."""

    library: ClassVar[str] = "vllm"

    batch_size: int = 10_000
    max_model_len: int = 4096
    tensor_parallel_size: int = 1
    gpu_memory_utilization: float = 0.9
    echo_prompt: bool = False
    prompts_per_task: int | None = 200_000

    def _start(self, runtime: Any) -> Any:
        settings = ("max_model_len", "tensor_parallel_size", "gpu_memory_utilization")
        return runtime.LLM(
            self.name, **{setting: getattr(self, setting) for setting in settings}
        )

    def _complete(self, prompts: list[str], seeds: list[int | None]) -> list[str]:
        params_cls = self._import(self.library).SamplingParams
        options = {
            "max_tokens": self.max_new_tokens,
            "temperature": self.temperature,
            "top_p": self.top_p,
        }
        results = self._engine.generate(
            prompts,
            [params_cls(seed=seed, **options) for seed in seeds],
            use_tqdm=False,
        )
        return [
            (result.prompt if self.echo_prompt else "") + result.outputs[0].text
            for result in results
        ]


@dataclass(kw_only=True)
class UnslothModel(PretrainedModel):
    """A 4-bit model loaded through Unsloth. It processes one prompt at a time and always samples."""

    library: ClassVar[str] = "unsloth"
    batch_size: ClassVar[int] = 1

    max_seq_length: int = 2048
    dtype: str | None = None
    load_in_4bit: bool = True
    echo_prompt: bool = True

    def _start(self, runtime: Any) -> Any:
        dtype = self.dtype and getattr(self._import("torch"), self.dtype)
        loader = runtime.FastLanguageModel
        model, tokenizer = loader.from_pretrained(
            self.name,
            max_seq_length=self.max_seq_length,
            dtype=dtype,
            load_in_4bit=self.load_in_4bit,
        )
        loader.for_inference(model)
        return model, tokenizer, self._import("torch")

    def _complete(self, prompts: list[str], seeds: list[int | None]) -> list[str]:
        return list(map(self._continue, prompts, seeds))

    def _continue(self, prompt: str, seed: int | None) -> str:
        model, tokenizer, torch = self._engine
        if seed is not None:
            torch.manual_seed(seed)
        inputs = tokenizer(prompt, return_tensors="pt").to(model.device)
        output_ids = model.generate(
            **inputs, **_decoding_options(self, do_sample=True)
        )[0]
        start = 0 if self.echo_prompt else len(inputs["input_ids"][0])
        return tokenizer.decode(output_ids[start:], skip_special_tokens=True)


# Maps each ``model.type`` value to its adapter class.
RUNTIMES: dict[str, type[PretrainedModel]] = {
    "hf_transformers": TransformersModel,
    "vllm": VllmModel,
    "unsloth": UnslothModel,
}


def _decoding_options(model: PretrainedModel, do_sample: bool) -> dict[str, Any]:
    sampling_options = (
        {"temperature": model.temperature, "top_p": model.top_p} if do_sample else {}
    )
    return {
        "max_new_tokens": model.max_new_tokens,
        "do_sample": do_sample,
        **sampling_options,
    }


def _set_visible_gpus() -> None:
    task_context = TaskContext.get()
    gpus = task_context.resources().get("gpu") if task_context else None
    if gpus:
        os.environ["CUDA_VISIBLE_DEVICES"] = ",".join(gpus.addresses)
