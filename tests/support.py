"""Shared test helpers: Spark session setup, edge-case inputs and recording backends."""

import json
import uuid
from dataclasses import dataclass
from hashlib import md5
from itertools import accumulate
from operator import sub
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from answerloom import (
    DatasetConfig,
    GenerationConfig,
    GenerationJob,
    JobConfig,
    Model,
    Source,
    build_session,
)
from answerloom.columns import HELPER_COLUMNS, ROW_ORDER
from answerloom.session import create_local_dataframe

# Synthetic edge-case strings that expose parsing, serialization and comparison bugs.
TRICKY_TEXTS = [
    "plain",
    "Plain",
    "plain ",
    " ",
    "None",
    "NA",
    "007",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "'",
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "cr\ronly",
    "crlf\r\nend\r\n",
    "\n",
    "tab\t",
    "#hash",
    "{text} {{x}} 100% $1",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{LINE SEPARATOR}\x85\xa0",
    "\N{ROCKET}\N{ZERO WIDTH JOINER}x",
    "nul\x00",
    "]",
    "[]",
    "long " * 5000,
]


def start_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The optimizing JIT compiler costs more time than it saves across hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # Checksum files would double the number of small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()


def answer(prompt: str) -> str:
    return "resp:" + digest(prompt)


def max_burst_excess(timestamps: list[float], rate: float) -> float:
    """Return the maximum number of requests above the rate limit in any time window."""
    excess = [
        index - rate * timestamp for index, timestamp in enumerate(sorted(timestamps))
    ]
    return 1 + max(map(sub, excess, accumulate(excess, min)))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_ordered(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples sorted by ``ROW_ORDER``, excluding helper columns."""
    return collect_tuples(df.orderBy(ROW_ORDER).drop(*HELPER_COLUMNS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_text_source(
    spark: SparkSession, texts: list[str | None], n_partitions: int = 3
) -> Source:
    df = create_local_dataframe(spark, enumerate(texts), "id bigint, text string")
    return Source.from_table(df.repartition(n_partitions, "id"), "id")


def make_job(
    spark: SparkSession,
    base_dir: Path,
    backend,
    dataset: dict | None = None,
    **generation,
) -> GenerationJob:
    config = JobConfig(
        dataset=DatasetConfig(**dataset or {}),
        generation=GenerationConfig(**generation),
        output_dir=str(base_dir / "out"),
    )
    return GenerationJob(spark, config, backend)


def make_job_descriptions(df: DataFrame) -> DataFrame:
    """Build job descriptions from ``df``, adding a null column for each missing setting."""
    settings = (
        "experiment_name random_state dataset_type dataset_name subset_name split_name file_format text_column "
        "max_samples num_samples deduplicate prompt_template generation_type model_type output_format"
    )
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in set(settings.split()) - set(df.columns)
        }
    )


def part_files(output_dir: str | Path) -> list[Path]:
    return sorted(Path(output_dir).rglob("part-*"))


def read_saved_records(output_dir: str | Path) -> list[dict]:
    """Read the records of a JSON Lines output in part-file order, using strict JSON parsing."""
    lines = (
        line
        for part in part_files(output_dir)
        for line in part.read_bytes().splitlines()
    )
    return [parse_strict_json(line) for line in lines]


def parse_strict_json(text: str | bytes):
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


@dataclass
class EventLog:
    """Collects events from Python workers, writing one file per event."""

    folder: Path

    def note(self, event_type: str, value=None) -> None:
        self.folder.mkdir(exist_ok=True)
        temp_file = self.folder / uuid.uuid4().hex
        temp_file.write_text(json.dumps(value))
        temp_file.rename(self.folder / f"{event_type}-{temp_file.name}")

    def entries(self, event_type: str) -> list:
        return [
            json.loads(path.read_text()) for path in self.folder.glob(f"{event_type}-*")
        ]


class RecordingModel(Model):
    """Fake model that records load, generate and unload calls, and raises on the ``fail_on`` prompt."""

    def __init__(
        self, base_dir: Path, fail_on: str | None = None, batch_size: int = 1024
    ):
        self.journal = EventLog(base_dir / f"journal-{uuid.uuid4().hex}")
        self.fail_on = fail_on
        self.batch_size = batch_size

    def load(self) -> None:
        self.journal.note("load")

    def generate(self, prompts: list[str]) -> list[str]:
        if self.fail_on in prompts:
            raise RuntimeError("the model failed on purpose")
        self.journal.note("call", prompts)
        return ["resp:" + md5(prompt.encode()).hexdigest() for prompt in prompts]

    def unload(self) -> None:
        self.journal.note("unload")

    def asked(self) -> list[str]:
        return sorted(
            prompt for call in self.journal.entries("call") for prompt in call
        )
