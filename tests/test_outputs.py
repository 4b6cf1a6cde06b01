import csv
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from answerloom import OutputFolder
from answerloom.columns import alias_with_unique_names
from answerloom.reports.outputs import locate_outputs
from answerloom.session import create_local_dataframe, session_settings
from answerloom.sinks import json_arrays
from answerloom.sinks.archive import restore_outputs
from answerloom.sinks.formats import FORMATS
from answerloom.sinks.outputs import PublishError
from answerloom.sources.loader import load_output
from tests.compare import assert_same_rows
from tests.support import (
    TRICKY_TEXTS,
    part_files,
    read_saved_records,
    parse_strict_json,
    collect_tuples,
)

TYPED_SCHEMA = (
    "id bigint, score double, flag boolean, at timestamp_ntz, day date, price decimal(5, 2), raw binary, "
    "tags array<string>, `o.k` struct<at: timestamp_ntz, scores: map<string, double>>"
)
NOON = datetime(2025, 3, 1, 12, 0, 0, 5000)
TYPED_ROWS = [
    (
        2**53 + 1,
        0.1 + 0.2,
        True,
        NOON,
        date(1969, 12, 31),
        Decimal("1.50"),
        b"\x00\xff",
        ["a", None],
        None,
    ),
    (2, 1e300, False, None, None, None, None, [], {"at": NOON, "scores": {"x": 0.5}}),
    (3, None, None, None, None, None, None, None, {"at": None, "scores": None}),
]


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "new [folder]"))


def make_texts_df(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "id bigint, text string"
    ).repartition(4, "id")


def read_with_standard_tools(path, output_format):
    if output_format == "jsonl":
        return read_saved_records(path)
    if output_format == "parquet":
        return pd.read_parquet(path).to_dict("records")
    records = []
    for part in part_files(path):
        with part.open(newline="", encoding="utf-8") as file:
            records += (
                parse_strict_json(file.read())
                if output_format == "json"
                else csv.DictReader(file)
            )
    return records


@pytest.mark.parametrize("output_format", FORMATS)
def test_text_round_trips_in_every_format(spark, outputs, output_format):
    output = outputs.save(make_texts_df(spark, TRICKY_TEXTS), "run", output_format)
    assert (Path(output.path).name, output.n_rows) == (
        f"run.{output_format}",
        len(TRICKY_TEXTS),
    )
    assert sorted(collect_tuples(outputs.locate("run").read(spark))) == list(
        enumerate(TRICKY_TEXTS)
    )
    records = read_with_standard_tools(output.path, output_format)
    assert sorted((int(record["id"]), record["text"]) for record in records) == list(
        enumerate(TRICKY_TEXTS)
    )


@pytest.mark.parametrize("output_format", FORMATS)
def test_read_restores_column_types(spark, outputs, output_format):
    df = create_local_dataframe(spark, TYPED_ROWS, TYPED_SCHEMA)
    reloaded_df = outputs.save(df, "typed", output_format).read(spark)
    assert reloaded_df.dtypes == df.dtypes
    assert reloaded_df.orderBy("id").collect() == df.orderBy("id").collect()


@pytest.mark.parametrize("output_format", FORMATS)
def test_only_csv_reads_empty_string_as_null(spark, outputs, output_format):
    reloaded_df = outputs.save(
        make_texts_df(spark, [None, ""]).select("text"), "run", output_format
    ).read(spark)
    assert_same_rows(
        reloaded_df.collect(), [(None,), (None if output_format == "csv" else "",)]
    )


@pytest.mark.parametrize("output_format", FORMATS)
def test_empty_dataframe_produces_valid_output(spark, outputs, output_format):
    output = outputs.save(make_texts_df(spark, []), "run", output_format)
    assert (output.n_rows, output.read(spark).collect()) == (0, [])
    assert read_with_standard_tools(output.path, output_format) == []
    assert (
        outputs.save_each(make_texts_df(spark, []), "text", output_format)
        .read(spark)
        .collect()
        == []
    )


def test_json_keeps_null_fields_and_writes_only_finite_numbers(spark, outputs):
    rows = [
        (None, float("nan"), [float("-inf"), 0.5], datetime(1970, 1, 1, 0, 0, 1, 999))
    ]
    output = outputs.save(
        create_local_dataframe(
            spark, rows, "a string, b double, c array<double>, d timestamp_ntz"
        ),
        "run",
    )
    assert read_saved_records(output.path) == [
        {"a": None, "b": None, "c": [None, 0.5], "d": 1000}
    ]


@pytest.mark.parametrize("output_format", ["jsonl", "json", "csv"])
def test_preserves_column_names_differing_only_by_case(spark, outputs, output_format):
    df = spark.range(1).select(
        *alias_with_unique_names({"Text": lit("upper"), "text": lit("lower")})
    )
    output = outputs.save(df, "run", output_format)
    assert read_with_standard_tools(output.path, output_format) == [
        {"Text": "upper", "text": "lower"}
    ]
    resaved = outputs.save(output.read(spark), "again", output_format)
    assert read_with_standard_tools(resaved.path, output_format) == [
        {"Text": "upper", "text": "lower"}
    ]


@pytest.mark.parametrize("per_file", [1, 10, 1000])
def test_json_part_files_are_arrays_regardless_of_partitioning(
    spark, outputs, monkeypatch, per_file
):
    monkeypatch.setattr(json_arrays, "RECORDS_PER_FILE", per_file)
    df = (
        spark.range(0, 200, 1, 4)
        .where("id >= 50")
        .withColumn("name", pmod("id", lit(3)).cast("string"))
    )
    small_file_conf = {
        "spark.sql.files.maxRecordsPerFile": 5,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, small_file_conf):
        unpartitioned = outputs.save(df, "whole", "json")
        partitioned = outputs.save_each(df, "name", "json")
    assert [
        record["id"] for record in read_with_standard_tools(unpartitioned.path, "json")
    ] == list(range(50, 200))
    assert (
        max(len(json.loads(part.read_text())) for part in part_files(outputs.root))
        <= per_file
    )
    assert {part.suffix for part in part_files(outputs.root)} == {".json"}
    for output in partitioned.outputs:
        ids = sorted(
            record["id"] for record in read_with_standard_tools(output.path, "json")
        )
        assert ids == [id_ for id_ in range(50, 200) if id_ % 3 == int(output.name)]


def test_arbitrary_output_names_stay_under_root_and_can_be_located(spark, outputs):
    names = [
        "a",
        "A",
        "../up",
        "x/y",
        "_hidden",
        ".",
        "",
        "v1.2",
        "100% *+",
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    ]
    saved = outputs.save_each(make_texts_df(spark, names), "text")
    assert {Path(output.path).parent for output in saved.outputs} == {
        Path(outputs.root)
    }
    assert sorted(outputs.entries()) == sorted((name, "jsonl") for name in names)
    assert [collect_tuples(outputs.locate(name).read(spark)) for name in names] == [
        [(id_,)] for id_ in range(len(names))
    ]


def test_only_successful_write_replaces_output(spark, outputs):
    outputs.save(make_texts_df(spark, ["other format"]), "run", "csv")
    outputs.save(make_texts_df(spark, ["old", "older"]), "run")
    second = outputs.save(make_texts_df(spark, ["new"]), "run")
    with pytest.raises(Exception, match="on purpose"):
        outputs.save(
            spark.range(9).select(
                when(col("id") > 7, raise_error("on purpose")).otherwise(1)
            ),
            "run",
        )
    assert read_saved_records(second.path) == [{"id": 0, "text": "new"}]
    assert len(read_saved_records(second.replaced_path)) == 2
    assert collect_tuples(outputs.locate("run", "csv").read(spark)) == [
        (0, "other format")
    ]
    assert not list(Path(outputs.root, "_staging").iterdir())


def test_staged_rows_are_retained_when_publish_fails(spark, outputs):
    first = outputs.save(make_texts_df(spark, ["old"]), "run")
    Path(outputs.root, "_replaced").write_text("a file in the way of the folder")
    with pytest.raises(PublishError):
        outputs.save(make_texts_df(spark, ["paid for"]), "run")
    assert read_saved_records(first.path) == [{"id": 0, "text": "old"}]
    assert read_saved_records(Path(outputs.root, "_staging")) == [
        {"id": 0, "text": "paid for"}
    ]


@pytest.mark.parametrize("output_format", ["xml", "CSV"])
def test_unknown_format_raises_before_writing(spark, outputs, output_format):
    with pytest.raises(ValueError, match="output_format"):
        outputs.save(make_texts_df(spark, ["a"]), "run", output_format)
    assert not Path(outputs.root).exists()


def test_lookup_by_name_follows_format_precedence(spark, outputs):
    outputs.save(make_texts_df(spark, ["a\nb"]), "run", "csv")
    outputs.save(make_texts_df(spark, ["a", "b"]), "run", "json")
    outputs.save(make_texts_df(spark, []), "empty", "parquet")
    assert outputs.locate("run").output_format == "csv"
    with pytest.raises(FileNotFoundError, match="'run' was not found in .*folder"):
        outputs.locate("run", "parquet")
    requests = [
        ("run", None),
        ("run", ""),
        ("run", "json"),
        ("run", "CSV"),
        ("Run", None),
        ("empty", None),
    ]
    located_df = locate_outputs(
        create_local_dataframe(
            spark, requests, "experiment_name string, output_format string"
        ),
        outputs,
    )
    expected = [
        ("csv", 1),
        ("csv", 1),
        ("json", 2),
        (None, None),
        (None, None),
        ("parquet", 0),
    ]
    assert_same_rows(
        located_df.drop("message").collect(),
        [(*key, *result) for key, result in zip(requests, expected)],
    )


def test_locates_format_containing_dot(spark, outputs):
    requests_df = create_local_dataframe(
        spark, [("run", "jsonl.gz")], "experiment_name string, output_format string"
    )
    restore_outputs(
        requests_df.withColumn("text", lit("a")), outputs, keep_unknown=True
    )
    assert collect_tuples(
        locate_outputs(requests_df, outputs).select("found_format", "n_rows")
    ) == [("jsonl.gz", 1)]


def test_rejects_node_local_output_folder_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="output_dir"):
        OutputFolder(spark, "outputs")
    assert OutputFolder(spark, str(tmp_path)).entries() == []


def test_locates_loads_and_replaces_external_single_file_output(spark, outputs):
    Path(outputs.root).mkdir()
    Path(outputs.root, "my run.jsonl").write_text(
        json.dumps({"prompt": "p", "generated_response": "r"})
    )
    assert collect_tuples(load_output(spark, outputs.locate("my run"))) == [("p", "r")]
    assert Path(
        outputs.save(make_texts_df(spark, ["new"]), "my run").replaced_path
    ).is_file()


def test_restore_skips_and_reports_unknown_formats(spark, outputs):
    records = [("a", "csv"), ("a", "JSONL"), ("a", "JSONL"), ("b", "json")]
    restore_outputs(
        create_local_dataframe(
            spark, records, "experiment_name string, output_format string"
        ),
        outputs,
    )
    assert outputs.entries() == [("a", "csv"), ("b", "json")]
    assert collect_tuples(outputs.reports.locate("refused_outputs").read(spark)) == [
        ("a", "JSONL", 2)
    ]


def test_append_is_idempotent_per_batch_id(spark, outputs):
    batches = [("a", 0), ("b", 1), ("c", 1)]
    appended = [
        outputs.append(make_texts_df(spark, [text]), "run", "jsonl", batch_id)
        for text, batch_id in batches
    ]
    assert appended == [True, True, False]
    with pytest.raises(ValueError, match="another checkpoint"):
        outputs.append(make_texts_df(spark, ["d"]), "run", "jsonl", 0)
    assert sorted(collect_tuples(outputs.locate("run").read(spark))) == [
        (0, "a"),
        (0, "b"),
    ]
