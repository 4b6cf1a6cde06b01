"""Job config validation that runs before reading data or incurring inference costs."""

from collections.abc import Callable, Sequence
from typing import Any

from answerloom.backends.endpoint import Endpoint
from answerloom.backends.model import Model
from answerloom.backends.runtimes import RUNTIMES
from answerloom.backends.stand_ins import stand_in_endpoint, create_stub_model
from answerloom.columns import MissingColumnError
from answerloom.config import API, JobConfig, JobError
from answerloom.functions.templates import split_template
from answerloom.operators.sampling import check_limit
from answerloom.sinks.formats import check_compression, check_format
from answerloom.sources.loader import validate_dataset


def check_job(
    config: JobConfig,
    columns: Sequence[str] | None = None,
    *,
    own_source: bool = False,
    own_backend: bool = False,
) -> None:
    """Validate the job config and raise a :class:`JobError` for the first invalid setting.

    The text column is validated only if the source's ``columns`` are provided. Set ``own_source`` or
    ``own_backend`` to skip the corresponding checks when the caller supplies the source or backend.
    """
    if not own_source:
        validate_dataset(config.dataset)
    chunk_limits = (
        config.generation.prompts_per_chunk,
        config.generation.max_unsaved_prompts,
    )
    for limit in (
        config.dataset.max_samples,
        config.generation.num_samples,
        *chunk_limits,
    ):
        _validate_setting("limit", check_limit, limit)
    if columns is not None and config.dataset.text_column not in columns:
        raise JobError(
            "text_column",
            str(MissingColumnError("text_column", config.dataset.text_column, columns)),
        )
    _validate_setting("template", split_template, config.generation.prompt_template)
    if not own_backend:
        _check_model_type(config)
    _validate_setting("output_format", check_format, config.generation.output_format)
    _validate_setting("compression", check_compression, config.generation.compression)


def choose_backend(config: JobConfig, *, stand_in: bool = False) -> Model | Endpoint:
    """Create the configured backend, or a no-cost stub if ``stand_in`` is set. Does not load the model."""
    _check_model_type(config)
    settings = {name: value for name, value in config.model.items() if name != "type"}
    try:
        if config.generation.type == API:
            return (stand_in_endpoint if stand_in else Endpoint)(
                **config.generation.api
            )
        model_type = config.model["type"]
        return (
            create_stub_model(model_type, **settings)
            if stand_in
            else RUNTIMES[model_type](**settings)
        )
    except (TypeError, ValueError) as error:
        raise JobError(
            "settings",
            f"a setting of the backend is missing, unknown or unfit: {error}",
        ) from error


def _check_model_type(config: JobConfig) -> None:
    model_type = config.model.get("type")
    if config.generation.type != API and model_type not in RUNTIMES:
        raise JobError(
            "model_type",
            f"model.type is {model_type!r}, but must be one of {', '.join(RUNTIMES)}",
        )


def _validate_setting(
    setting: str, validator: Callable[[Any], Any], value: Any
) -> None:
    try:
        validator(value)
    except (ValueError, LookupError) as error:
        raise JobError(setting, f"bad {setting}: {error.args[0]}") from error
