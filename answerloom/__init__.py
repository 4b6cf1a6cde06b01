"""Generate text datasets with language models on Apache Spark."""

import sys

from pyspark import cloudpickle

from answerloom.backends.endpoint import Endpoint
from answerloom.backends.model import Model
from answerloom.config import DatasetConfig, GenerationConfig, JobConfig, JobError
from answerloom.plans.generation import GenerationJob
from answerloom.plans.resumable import run_job
from answerloom.presets import preset_job
from answerloom.session import build_session
from answerloom.sinks.outputs import OutputFolder
from answerloom.sources.source import Source

__all__ = [
    "DatasetConfig",
    "Endpoint",
    "GenerationConfig",
    "GenerationJob",
    "JobConfig",
    "JobError",
    "Model",
    "OutputFolder",
    "Source",
    "build_session",
    "preset_job",
    "run_job",
]

# Pickle by value so the few functions and models that run in Python workers are serialized with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
