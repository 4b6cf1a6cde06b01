from datetime import UTC, datetime
from pathlib import Path

import pytest

from answerloom import OutputFolder
from answerloom.session import create_local_dataframe, session_settings
from answerloom.sinks import outputs
from answerloom.sinks.many_outputs import write_lines
from answerloom.sinks.releases import OutputPublisher
from answerloom.storage import task_folders
from answerloom.storage.task_folders import TaskFolders
from tests.support import TRICKY_TEXTS, part_files, read_saved_records, collect_tuples


@pytest.fixture
def rows(spark):
    """Return a DataFrame in which every other row belongs to one large output that spans all partitions."""
    timestamp = datetime(2020, 1, 2, tzinfo=UTC)
    texts = [*TRICKY_TEXTS, None] * 5
    records = [
        (n, text, timestamp, [0.5, None], f"small/{n}" if n % 2 else "large")
        for n, text in enumerate(texts)
    ]
    df = create_local_dataframe(
        spark,
        records,
        "n bigint, line string, at timestamp, scores array<double>, name string",
    )
    return df.repartitionByRange(3, "n").sortWithinPartitions("n")


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_many_outputs_round_trip_without_per_output_driver_calls(
    spark, tmp_path, monkeypatch, rows, compression
):
    for function_name in ("write_records", "read_records"):
        monkeypatch.delattr(outputs, function_name)
    monkeypatch.delattr(outputs.OutputSet, "outputs")
    folder = OutputFolder(spark, str(tmp_path), compression=compression)
    output_set = folder.save_each(rows, "name", expected=rows.select("name"))
    assert sorted(collect_tuples(output_set.read(spark))) == collect_tuples(
        rows.drop("name")
    )
    monkeypatch.undo()

    assert (
        len(folder.entries())
        == rows.select("name").distinct().count()
        > task_folders.MAX_HANDLED_DIRECTLY
    )
    assert sorted(collect_tuples(folder.locate("large").read(spark))) == collect_tuples(
        rows.filter("name = 'large'").drop("name")
    )


def test_task_writer_matches_spark_writer_byte_for_byte(spark, tmp_path, rows):
    def read_output_bytes(output_dir):
        output_paths = output_dir.glob("*.jsonl")
        return {
            path.name: b"".join(part.read_bytes() for part in part_files(path))
            for path in output_paths
        }

    OutputFolder(spark, str(tmp_path / "spark")).save_each(rows, "name")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        OutputFolder(spark, str(tmp_path / "tasks")).save_each(
            rows, "name", expected=rows.select("name")
        )
    assert (
        read_output_bytes(tmp_path / "tasks")
        == read_output_bytes(tmp_path / "spark")
        != {}
    )


def test_retrying_write_or_gather_does_not_duplicate_lines(spark, tmp_path):
    lines_df = create_local_dataframe(
        spark, [(f'{{"n":{n}}}', "a") for n in range(6)], "line string, name string"
    ).repartition(3)
    write_lines(lines_df, f"file:{tmp_path}/rows", None)
    ((name, parts),) = write_lines(lines_df, f"file:{tmp_path}/rows", None).collect()
    publisher = OutputPublisher(
        f"file:{tmp_path}", f"file:{tmp_path}", "jsonl", None, 2, "label"
    )
    (staging_path,) = {publisher.gather(TaskFolders(), name, parts) for _ in range(2)}
    assert sorted(
        record["n"]
        for record in read_saved_records(Path(staging_path.removeprefix("file:")))
    ) == list(range(6))
