"""Command-line entry point: ``answerloom dataset=local dataset.path=notes.csv model=vllm``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import yaml

from answerloom.config import JobConfig, JobError
from answerloom.plans.generation import GenerationJob
from answerloom.plans.hand_over import hand_over
from answerloom.plans.resumable import run_job
from answerloom.plans.validation import check_job, choose_backend
from answerloom.presets import override, preset_job
from answerloom.session import build_session
from answerloom.sinks.outputs import OutputFolder

# Settings whose values are kept as raw strings. YAML would parse "{text}" as a mapping and "007" as a number.
_STRING_SETTINGS = (
    "prompt_template",
    "experiment_name",
    "text_column",
    "name",
    "subset",
    "split",
    "path",
    "schema",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_intermixed_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("answerloom").setLevel(logging.INFO)
    try:
        config = load_job_config(args.job_file, args.settings)
        check_job(config)
        backend = choose_backend(config, stand_in=args.rehearse)
    except JobError as error:
        parser.error(str(error))

    job = GenerationJob(build_session(), config, backend)
    output = run_job(job)
    report = {"output": output.path, "n_rows": output.n_rows}
    if args.hand_over:
        target = OutputFolder(job.spark, args.hand_over)
        report["pairs"] = hand_over(
            job.outputs, output.name, target, output.output_format
        ).pairs.path
    print(json.dumps(report))


def load_job_config(job_file: Path | None, settings: Sequence[str]) -> JobConfig:
    """Load the job config from a YAML file, or the bundled defaults if none is given, with ``key=value`` overrides."""
    overrides = dict(map(_parse_setting, settings))
    if job_file is None:
        return preset_job(overrides)
    return JobConfig.from_mapping(
        override(yaml.safe_load(job_file.read_text()), overrides)
    )


def _parse_setting(setting: str) -> tuple[str, Any]:
    key, separator, value = setting.partition("=")
    if not separator:
        raise JobError("settings", f"{setting!r} is not of the form key=value")
    is_raw_string = key.rpartition(".")[2] in _STRING_SETTINGS and value != "null"
    return key, value if is_raw_string else yaml.safe_load(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="answerloom", description="Generate a dataset with a language model."
    )
    parser.add_argument(
        "settings",
        nargs="*",
        help="group=preset picks a preset, and group.key=value sets one value",
    )
    parser.add_argument(
        "--job-file",
        type=Path,
        help="a YAML description to start from instead of the presets",
    )
    parser.add_argument(
        "--rehearse",
        action="store_true",
        help="answer with a free stand-in for the backend",
    )
    parser.add_argument(
        "--hand-over",
        metavar="DIR",
        help="also write prompt and completion pairs to this folder",
    )
    return parser
