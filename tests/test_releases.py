import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from answerloom import OutputFolder
from answerloom.session import create_local_dataframe
from answerloom.sinks.publication import OutputLocation, PublishError
from answerloom.sinks.releases import OutputPublisher
from answerloom.storage import task_folders
from answerloom.storage.filesystem import FileSystem
from answerloom.storage.task_folders import TaskFolders
from tests.support import part_files, read_saved_records, collect_tuples

NAMES = [
    "a",
    "A",
    "../up",
    "x/y",
    "_hidden",
    ".",
    "",
    "k=v.txt",
    "100% *+",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
]


class SimulatedCrash(BaseException):
    """Simulates a task crash. Extends BaseException to bypass normal exception handlers."""


class CrashingFolders(TaskFolders):
    """Allows a fixed number of storage calls, then raises SimulatedCrash on every later call."""

    def __init__(self, max_calls):
        super().__init__()
        self._n_left = max_calls

    def _resolve(self, path):
        self._n_left -= 1
        if self._n_left < 0:
            raise SimulatedCrash
        return super()._resolve(path)


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "new [folder]"))


def make_named_rows(spark, names, text):
    return create_local_dataframe(
        spark, [(text, name) for name in names], "text string, name string"
    )


@pytest.mark.parametrize("in_tasks", [False, True])
@pytest.mark.parametrize("output_format", ["jsonl", "json"])
def test_tasks_and_driver_publish_same_outputs(
    spark, outputs, monkeypatch, output_format, in_tasks
):
    outputs.save_each(
        make_named_rows(spark, ["a", "x/y", "emptied"], "old"), "name", output_format
    )
    if in_tasks:
        monkeypatch.setattr(task_folders, "MAX_HANDLED_DIRECTLY", 2)
        for method in ("rename", "list_names", "write_text"):
            monkeypatch.delattr(FileSystem, method)
    expected_names_df = create_local_dataframe(
        spark, [("a",), ("emptied",), ("emptied",), (None,)], "wanted string"
    )
    saved = outputs.save_each(
        make_named_rows(spark, NAMES, "new"), "name", output_format, expected_names_df
    )
    monkeypatch.undo()

    assert sorted(outputs.entries()) == sorted(
        (name, output_format) for name in [*NAMES, "emptied"]
    )
    assert sorted(output.name for output in saved.outputs) == sorted(
        [*NAMES, "emptied"]
    )
    assert all(
        outputs.locate(output.name).schema == saved.schema for output in saved.outputs
    )
    assert collect_tuples(saved.read(spark)) == [("new",)] * len(NAMES)
    backups = {
        output.name: part_files(output.replaced_path)
        for output in saved.outputs
        if output.replaced_path
    }
    assert backups.keys() == {"a", "x/y", "emptied"} and all(
        "old" in part.read_text() for (part,) in backups.values()
    )
    assert {part.suffix for part in part_files(outputs.root)} == {".json"}
    assert not [
        *Path(outputs.root, "_staging").iterdir(),
        *Path(outputs.root, "_leases").glob("*/claim*"),
    ]


def test_failed_task_publish_keeps_staged_output(spark, outputs, monkeypatch):
    monkeypatch.setattr(task_folders, "MAX_HANDLED_DIRECTLY", 0)
    Path(outputs.root).mkdir()
    Path(outputs.root, "_leases").touch()
    with pytest.raises(PublishError):
        outputs.save_each(make_named_rows(spark, ["a"], "paid for"), "name")
    assert read_saved_records(Path(outputs.root, "_staging")) == [{"text": "paid for"}]


def test_task_retry_publishes_exactly_once_after_crash_at_any_call(tmp_path):
    def publish_and_retry(max_calls):
        root = tmp_path / str(max_calls)
        for folder, text in {"run.jsonl": "old", "_staging/rows": "new"}.items():
            (root / folder).mkdir(parents=True)
            (root / folder / "part-0").write_text(json.dumps({"text": text}))
        publisher = OutputPublisher(
            f"file:{root}", f"file:{root}/_staging", "jsonl", None, 2, "label"
        )
        try:
            publisher.publish(
                CrashingFolders(max_calls), "run", f"{publisher.staging}/rows"
            )
            crashed = False
        except SimulatedCrash:
            crashed = True
        replaced_path = publisher.publish(
            TaskFolders(), "run", f"{publisher.staging}/rows"
        )
        assert read_saved_records(root / "run.jsonl") == [{"text": "new"}]
        assert (
            read_saved_records(root / replaced_path)
            == read_saved_records(root / "_replaced")
            == [{"text": "old"}]
        )
        return crashed

    with ThreadPoolExecutor(30) as pool:
        crash_flags = list(pool.map(publish_and_retry, range(30)))
    assert crash_flags[0] and not crash_flags[-1]


def test_tasks_and_drivers_respect_each_others_leases(spark, tmp_path):
    filesystems = FileSystem(spark, str(tmp_path)), TaskFolders()

    def publish(writer_id):
        (tmp_path / f"staged{writer_id}").mkdir()
        (tmp_path / f"staged{writer_id}/part-{writer_id}").touch()
        location = OutputLocation(
            filesystems[writer_id % 2], f"file:{tmp_path}/run.jsonl", 10
        )
        return location.replace(f"file:{tmp_path}/staged{writer_id}")

    with ThreadPoolExecutor(8) as pool:
        replaced_paths = [
            path.removeprefix("file:") for path in pool.map(publish, range(8)) if path
        ]
    contents = sorted(
        [part.name for part in part_files(folder)]
        for folder in [tmp_path / "run.jsonl", *replaced_paths]
    )
    assert contents == [[f"part-{writer_id}"] for writer_id in range(8)]
