"""Job configuration. Omitted settings use the defaults defined here."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

# Supported values of ``dataset.type``.
HUB = "huggingface"
BUNDLE = "kaggle"
LOCAL = "local"

# The ``generation.type`` value that selects the completion endpoint. Any other value selects the model backend.
API = "api"


class JobError(ValueError):
    """Raised when a job cannot run as configured. ``setting`` identifies the kind of setting that is invalid."""

    def __init__(self, setting: str, message: str):
        super().__init__(message)
        self.setting = setting


@dataclass(frozen=True, kw_only=True)
class DatasetConfig:
    """Input dataset settings.

    If ``id_columns`` form a unique key, they identify and order the rows instead of file position.
    ``schema`` (DDL) skips schema inference for text formats. With ``strict`` enabled, a file or line that
    cannot be loaded fails the job instead of being quarantined. With ``exact_numbers`` enabled, JSON numbers
    that would change when converted to a double keep their original representation.
    """

    type: str | None = None
    text_column: str = "text"
    max_samples: int | None = None
    id_columns: tuple[str, ...] = ()
    schema: str | None = None
    strict: bool = True
    na_values: tuple[str, ...] | None = None
    exact_numbers: bool = True

    # Local dataset: a file, directory or glob pattern. Text files may be compressed or in a single-file archive.
    path: str | None = None
    format: str = "csv"

    # Hub dataset: shards under ``cache_dir``, or rows of ``catalog``, a Parquet table containing multiple datasets.
    name: str | None = None
    subset: str | None = None
    split: str = "train"
    cache_dir: str = "data/hub"
    catalog: str | None = None

    # Kaggle bundle: the listed CSV files in ``download_dir``, or in the ZIP files there that match ``archives``.
    # ``owner`` and ``dataset_name`` only record provenance.
    files: tuple[str, ...] = ()
    archives: str | None = None
    download_dir: str = "data/kaggle"
    owner: str | None = None
    dataset_name: str | None = None


@dataclass(frozen=True, kw_only=True)
class GenerationConfig:
    """Settings for selecting rows for generation and writing the responses.

    ``ordered`` preserves row order across part files. ``save_intermediate`` makes
    :func:`answerloom.plans.resumable.run_job` checkpoint responses incrementally, as long endpoint jobs do. Chunks
    are sized for the backend's tasks or by ``prompts_per_chunk``, and ``max_unsaved_prompts`` limits the number of
    prompts sent but not yet saved. Prompts longer than ``max_prompt_tokens`` are quarantined instead of being sent;
    length is measured in words unless ``tokenizer`` points to the model's ``tokenizer.json``. For models that take one
    seed per batch, ``record_batches`` saves each row's ``batch_id``, ``slot`` and ``batch_seed``. ``api`` holds the
    :class:`answerloom.backends.endpoint.Endpoint` settings. Set ``compression`` to ``gzip`` to compress part files.
    """

    type: str = "default"
    prompt_template: str = "{text}"
    num_samples: int | None = None
    deduplicate: bool = True
    output_format: str = "jsonl"
    # Compression does not affect responses, so it is excluded from the repr used to match a run to its checkpoint.
    compression: str | None = field(default=None, repr=False)
    ordered: bool = False
    save_intermediate: bool = False
    prompts_per_chunk: int | None = None
    max_unsaved_prompts: int | None = None
    record_batches: bool = False
    max_prompt_tokens: int | None = None
    tokenizer: str | None = None
    api: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class JobConfig:
    """Job settings. ``model`` holds a ``type`` from :data:`answerloom.backends.runtimes.RUNTIMES` and its options."""

    dataset: DatasetConfig = field(default_factory=DatasetConfig)
    generation: GenerationConfig = field(default_factory=GenerationConfig)
    model: Mapping[str, Any] = field(default_factory=dict)
    output_dir: str = "outputs"
    experiment_name: str = "experiment"
    seed: int = 42

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "JobConfig":
        """Build a config from nested dicts, such as parsed YAML. Nulls use the defaults; unknown keys are rejected."""
        groups = {
            "dataset": _build_config_group(
                DatasetConfig, settings.get("dataset") or {}
            ),
            "generation": _build_config_group(
                GenerationConfig, settings.get("generation") or {}
            ),
        }
        return _build_config_group(cls, {**settings, **groups})


def _build_config_group(config_cls: type, settings: Mapping[str, Any]) -> Any:
    valid_keys = [setting.name for setting in fields(config_cls)]
    if unknown_keys := sorted(set(settings) - set(valid_keys)):
        raise JobError(
            "settings",
            f"unknown settings {unknown_keys}; {config_cls.__name__} has {valid_keys}",
        )
    overrides = {name: value for name, value in settings.items() if value is not None}
    return config_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )
