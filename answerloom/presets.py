"""Built-in presets for each config group, which can be combined and overridden."""

from collections.abc import Mapping
from copy import deepcopy
from typing import Any

from answerloom.config import API, BUNDLE, HUB, LOCAL, JobConfig, JobError

# Built-in prompt templates.
STANDARD_TEMPLATE = "Generate a response for: {text}"
DETAILED_TEMPLATE = (
    "You are a helpful assistant. Generate a detailed response for: {text}"
)

INSTRUCTION_MODEL = "mistralai/Mistral-7B-Instruct-v0.3"

# Presets list only values that differ from the field defaults. The first preset in each group is its default.
PRESETS: dict[str, dict[str, dict[str, Any]]] = {
    "dataset": {
        HUB: {
            "type": HUB,
            "name": "tatsu-lab/alpaca",
            "text_column": "instruction",
            "max_samples": 1000,
        },
        BUNDLE: {"type": BUNDLE, "files": ["train.csv"], "max_samples": 1000},
        LOCAL: {"type": LOCAL, "path": "data/local/dataset.csv"},
    },
    "model": {
        "hf_transformers": {"type": "hf_transformers", "name": INSTRUCTION_MODEL},
        "vllm": {"type": "vllm", "name": INSTRUCTION_MODEL},
        "unsloth": {
            "type": "unsloth",
            "name": "unsloth/mistral-7b-instruct-v0.3-bnb-4bit",
        },
    },
    "generation": {
        "default": {"prompt_template": STANDARD_TEMPLATE, "num_samples": 100},
        API: {"type": API, "prompt_template": DETAILED_TEMPLATE, "num_samples": 100},
    },
}


def preset_job(overrides: Mapping[str, Any] | None = None) -> JobConfig:
    """Build the default job config, applying any ``overrides`` with :func:`override`."""
    defaults = {
        group: next(iter(presets.values())) for group, presets in PRESETS.items()
    }
    return JobConfig.from_mapping(
        override({**defaults, "experiment_name": "default_experiment"}, overrides or {})
    )


def override(
    settings: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Return a copy of the nested settings with overrides applied.

    ``{"model": "vllm"}`` selects a preset, and ``{"model.top_p": 1}`` sets a single value.
    """
    merged = deepcopy(dict(settings))
    for group in PRESETS.keys() & overrides.keys():
        if overrides[group] not in PRESETS[group]:
            raise JobError(
                "settings",
                f"{group} has the presets {list(PRESETS[group])}, not {overrides[group]!r}",
            )
        merged[group] = deepcopy(PRESETS[group][overrides[group]])
    for key, value in overrides.items():
        if key not in PRESETS:
            *parents, name = key.split(".")
            target = merged
            for parent in parents:
                target = target.setdefault(parent, {})
            target[name] = value
    return merged
