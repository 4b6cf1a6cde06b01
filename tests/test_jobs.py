import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE

from answerloom import (
    GenerationJob,
    JobError,
    OutputFolder,
    Source,
    cli,
    preset_job,
    run_job,
)
from answerloom.backends.stand_ins import DigestModel, FailingModel
from answerloom.operators.prompts import render_text
from answerloom.plans import job_table
from answerloom.plans.chunks import RunStopped
from answerloom.plans.hand_over import export_pairs, generate_and_export
from answerloom.plans.incremental import add_new_texts, refresh_from_source
from answerloom.plans.job_table import read_retained_responses, run_jobs, store_reports
from answerloom.plans.resumable import chunk_count, run_resumable
from answerloom.plans.reuse import run_once_per_text
from answerloom.plans.sweeps import chain_generations, sweep_templates
from answerloom.queries.jobs import run_configured_jobs
from answerloom.session import create_local_dataframe, task_slots
from answerloom.sources import csv_contents
from answerloom.sources.csv_contents import CsvFiles
from answerloom.storage.scratch import AppendOnlyTable
from answerloom.storage.tables import VersionedTable
from tests.support import (
    RecordingModel,
    answer,
    digest,
    make_job_descriptions,
    make_job,
    part_files,
    get_executed_plan,
    read_saved_records,
    make_text_source,
    collect_tuples,
)

OUTPUT_SCHEMA = "id bigint, text string, generated_response string, prompt string"


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path)


@pytest.mark.parametrize(
    ("file_format", "write"),
    [
        ("csv", lambda pdf, path: pdf.to_csv(path, index=False)),
        ("jsonl", lambda pdf, path: pdf.to_json(path, orient="records", lines=True)),
        ("json", lambda pdf, path: pdf.to_json(path)),
        ("Parquet", lambda pdf, path: pdf.to_parquet(path)),
    ],
)
def test_job_deduplicates_local_file_and_saves_responses(
    spark, tmp_path, model, file_format, write
):
    write(
        pd.DataFrame(
            {"text": ["hello", "world", "hello", None], "label": [1, 0, 2, 3]}
        ),
        tmp_path / "source",
    )
    dataset = {"type": "local", "path": str(tmp_path / "source"), "format": file_format}
    result = make_job(
        spark, tmp_path, model, dataset, prompt_template="Answer: {text}", ordered=True
    ).run()
    prompts = [
        "Answer: hello",
        "Answer: world",
        "Answer: nan" if file_format == "csv" else "Answer: None",
    ]
    assert [
        list(record.items())
        for record in read_saved_records(tmp_path / "out" / "experiment.jsonl")
    ] == [
        [
            ("text", text),
            ("label", label),
            ("generated_response", answer(prompt)),
            ("prompt", prompt),
        ]
        for text, label, prompt in zip(["hello", "world", None], [1, 0, 3], prompts)
    ]
    assert result.rows.count() == 3
    assert model.asked() == sorted(prompts)


def test_deduplication_keeps_first_row_in_sample_order(spark, tmp_path, model):
    model.prompts_per_task = 4
    texts = [str(id_ % 17) for id_ in range(100)]
    job = make_job(
        spark, tmp_path, model, {"max_samples": 60}, num_samples=30, ordered=True
    )
    result = GenerationJob(spark, replace(job.config, seed=7), model).run(
        make_text_source(spark, texts)
    )
    capped_ids = sorted(range(100), key=lambda id_: digest(f"src:42:{id_}"))[:60]
    first_id_by_text = {}
    for id_ in sorted(capped_ids, key=lambda id_: digest(f"gen:7:{id_}"))[:30]:
        first_id_by_text.setdefault(texts[id_], id_)
    assert [record["id"] for record in read_saved_records(result.output.path)] == list(
        first_id_by_text.values()
    )
    assert len(part_files(result.output.path)) > 1
    assert result.counts == (100, 60, 30, *[len(first_id_by_text)] * 3)
    assert model.asked() == sorted(first_id_by_text)


def test_table_without_ids_preserves_row_order(spark, tmp_path, model):
    source_df = spark.range(0, 9, 1, 3).select(
        (8 - col("id")).alias("n"), pmod("id", lit(2)).alias("text")
    )
    result_df = make_job(spark, tmp_path, model).run(Source.from_table(source_df)).rows
    assert sorted(collect_tuples(result_df.select("n", "prompt"))) == [
        (7, "1"),
        (8, "0"),
    ]


def test_empty_source_produces_empty_output_without_loading_model(
    spark, tmp_path, model
):
    result = make_job(spark, tmp_path, model, {"max_samples": 5}, num_samples=3).run(
        make_text_source(spark, [])
    )
    assert (result.counts, result.rows.collect(), model.journal.entries("load")) == (
        (0,) * 6,
        [],
        [],
    )


def test_preserves_mixed_type_nested_and_case_colliding_columns(spark, tmp_path, model):
    records = [
        {
            "Prompt": "mine",
            "Text": "upper",
            "text": "lower",
            "label": 1,
            "a.b": {"k": [1, None]},
        },
        {"Prompt": None, "Text": "other", "text": None, "label": "1", "a.b": None},
    ]
    (tmp_path / "source").write_text("\n".join(map(json.dumps, records)))
    dataset = {
        "type": "local",
        "path": str(tmp_path / "source"),
        "format": "jsonl",
        "text_column": "Text",
    }
    output = make_job(spark, tmp_path, model, dataset, ordered=True).run().output
    added_fields = [
        {"generated_response": answer(record["Text"]), "prompt": record["Text"]}
        for record in records
    ]
    assert read_saved_records(output.path) == [
        record | fields for record, fields in zip(records, added_fields)
    ]


@pytest.mark.parametrize("output_format", ["csv", "parquet"])
def test_mixed_type_and_void_columns_round_trip_through_stored_responses(
    spark, tmp_path, model, output_format
):
    (tmp_path / "source").write_text(
        '{"text": [1.0], "none": null}\n{"text": "a"}\n{"text": "too long"}'
    )
    dataset = {"type": "local", "path": str(tmp_path / "source"), "format": "jsonl"}
    df = (
        make_job(
            spark,
            tmp_path,
            model,
            dataset,
            output_format=output_format,
            max_prompt_tokens=1,
        )
        .run()
        .rows
    )
    actual = collect_tuples(df.select(render_text(df, "text"), "none", "prompt"))
    assert sorted(actual) == [("[1.0]", None, "[1.0]"), ("a", None, "a")]


def test_nested_json_is_saved_as_portable_parquet(spark, tmp_path, model):
    records = [
        {
            "text": "a",
            "label": 1,
            "turns": [{"VOID": "x", "a b": 1.5, "any": [1]}],
            "empty": {},
        },
        {
            "text": "b",
            "label": "one",
            "turns": [{"a b": 2, "any": "two", "none": None}],
            "empty": None,
        },
    ]
    (tmp_path / "source").write_text("\n".join(map(json.dumps, records)))
    dataset = {"type": "local", "path": str(tmp_path / "source"), "format": "jsonl"}
    output = (
        make_job(spark, tmp_path, model, dataset, ordered=True, output_format="parquet")
        .run()
        .output
    )
    assert pq.read_table(
        output.path, columns=["label", "turns", "empty"]
    ).to_pylist() == [
        {
            "label": "1",
            "turns": [{"VOID": "x", "a b": 1.5, "any": "[1]", "none": None}],
            "empty": "{}",
        },
        {
            "label": "one",
            "turns": [{"VOID": None, "a b": 2.0, "any": "two", "none": None}],
            "empty": None,
        },
    ]


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", b"text\ncaf\xe9"),
        ("jsonl", b'{"text": "caf\xe9"}'),
        ("json", b'[{"text": "caf\xe9"}]'),
    ],
)
def test_rejects_non_utf8_input(spark, tmp_path, model, file_format, content):
    # The test files are synthetic and intentionally encoded as Latin-1.
    (tmp_path / "source").write_bytes(content)
    with pytest.raises(ValueError, match="does not load"):
        make_job(
            spark,
            tmp_path,
            model,
            {"type": "local", "path": f"{tmp_path}/source", "format": file_format},
        ).run()


def test_malformed_input_fails_in_strict_mode_and_is_quarantined_otherwise(
    spark, tmp_path, model
):
    (tmp_path / "source").write_text('{"text": "a"}\n\n{"text": "cut')
    dataset = {"type": "local", "path": str(tmp_path / "source"), "format": "jsonl"}
    with pytest.raises(ValueError, match="'line_no': 3"):
        make_job(spark, tmp_path, model, dataset).run()
    assert model.asked() == []
    job = make_job(spark, tmp_path, model, dataset | {"strict": False})
    assert job.run().counts.saved == 1
    quarantined_df = job.outputs.quarantine.locate("experiment.input").read(spark)
    assert collect_tuples(quarantined_df) == [
        ("source", 3, "bad_json", '{"text": "cut')
    ]


@pytest.mark.parametrize(
    ("overrides", "setting"),
    [
        ({"dataset.type": "Local", "generation.num_samples": -1}, "dataset_type"),
        ({"dataset": "local", "dataset.format": "xyz"}, "file_format"),
        ({"dataset.max_samples": -1, "model.type": "tiny"}, "limit"),
        ({"generation.prompt_template": "{instruction}"}, "template"),
        ({"model.type": "tiny", "generation.output_format": "tsv"}, "model_type"),
        ({"generation.output_format": "CSV"}, "output_format"),
        ({"generation.num_sample": 5}, "settings"),
        ({"model.top_k": 5}, "settings"),
        ({"generation": "api"}, "settings"),
    ],
)
def test_job_config_is_validated_before_reading_input(spark, overrides, setting):
    with pytest.raises(JobError) as exc_info:
        GenerationJob(spark, preset_job(overrides))
    assert exc_info.value.setting == setting


def test_missing_text_column_fails_before_inference(spark, tmp_path, model):
    with pytest.raises(ValueError, match=r"text_column is 'body'.*\['id', 'text'\]"):
        make_job(spark, tmp_path, model, {"text_column": "body"}).run(
            make_text_source(spark, ["a"])
        )


def test_prompts_over_token_limit_are_not_sent_to_model(spark, tmp_path, model):
    result = make_job(spark, tmp_path, model, max_prompt_tokens=2).run(
        make_text_source(spark, ["a b", "a b c", ""])
    )
    assert model.asked() == ["", "a b"]
    assert collect_tuples(result.set_aside.select("prompt", "n_tokens", "failure")) == [
        ("a b c", 3, "too_long")
    ]
    assert result.counts.saved == 2


def test_token_limit_uses_configured_tokenizer(spark, tmp_path, model):
    char_tokenizer = Tokenizer(BPE({"a": 0, "b": 1}, []))
    char_tokenizer.enable_truncation(2)
    char_tokenizer.save(str(tmp_path / "tokenizer.json"))
    job = make_job(
        spark,
        tmp_path,
        model,
        max_prompt_tokens=3,
        tokenizer=str(tmp_path / "tokenizer.json"),
    )
    result = job.run(make_text_source(spark, ["aba", "abab"]))
    assert (
        model.asked(),
        collect_tuples(result.set_aside.select("prompt", "n_tokens")),
    ) == (["aba"], [("abab", 4)])


def test_groups_are_sampled_deduplicated_and_saved_independently(
    spark, tmp_path, model
):
    model.prompts_per_task = 10
    rows = [(id_, "big", str(id_)) for id_ in range(40)] + [
        (40, "a/b", "0"),
        (41, "a/b", "0"),
    ]
    source = Source.from_table(
        create_local_dataframe(spark, rows, "id int, name string, text string"), "id"
    )
    job = make_job(spark, tmp_path, model, {"max_samples": 20}, num_samples=5)
    job.run_per_group(source, ["name"], col("name"))
    capped_ids = sorted(range(40), key=lambda id_: digest(f"src:42:{id_}"))[:20]
    expected = {
        "big": set(sorted(capped_ids, key=lambda id_: digest(f"gen:42:{id_}"))[:5]),
        "a/b": {40},
    }
    assert {
        name: {row["id"] for row in read_saved_records(job.outputs.locate(name).path)}
        for name in expected
    } == expected
    assert len(model.asked()) == 6


def test_each_bundle_keeps_own_schema_and_always_overwrites_output(
    spark, tmp_path, model, monkeypatch
):
    monkeypatch.setattr(csv_contents, "MAX_COLUMNS", 5)
    job = make_job(spark, tmp_path, model)

    def run_bundles(*files):
        files_df = create_local_dataframe(
            spark, files, "id int, bundle string, content string"
        )
        job.run_per_group(
            CsvFiles.parse(files_df, "id").as_bundles("bundle", "text"),
            ["bundle"],
            col("bundle"),
        )
        return [
            [
                list(row.items())[1:-2]
                for row in read_saved_records(job.outputs.locate(name).path)
            ]
            for name in "ab"
        ]

    first_file = (0, "a", 'n,text,"q""",prompt,ok\n007,x,NA,own,TRUE')
    assert run_bundles(first_file, (1, "b", "text,n,score,bundle\n1,1.5,inf,z")) == [
        [[("n", 7), ("text", "x"), ('q"', None), ("ok", True)]],
        [[("text", "1"), ("n", 1.5), ("score", None), ("bundle_1", "z")]],
    ]
    assert run_bundles(first_file, (1, "b", "text,n"))[1] == []


def test_duplicate_texts_share_one_model_call(spark, tmp_path, model):
    texts = [None, "hot", "None", *["hot"] * 20, None]
    output = run_once_per_text(
        make_job(spark, tmp_path, model, deduplicate=False),
        make_text_source(spark, texts),
    )
    expected = [
        (id_, text, answer(str(text)), str(text), str(texts.index(text)))
        for id_, text in enumerate(texts)
    ]
    assert sorted(collect_tuples(output.read(spark))) == expected
    assert model.asked() == ["None", "None", "hot"]


def test_resuming_after_stop_or_crash_generates_only_unsaved_responses(spark, tmp_path):
    texts = [f"text {i}" for i in range(60)]
    checkpoint_dir = str(tmp_path / "progress")
    initial_model, resume_model, rerun_model = (
        RecordingModel(tmp_path) for _ in range(3)
    )
    job = make_job(spark, tmp_path, initial_model)
    with pytest.raises(RunStopped):
        source = make_text_source(spark, texts * 2)
        run_resumable(
            job,
            checkpoint_dir,
            source,
            should_stop=lambda completed: completed > 0,
            record_attempts=True,
        )
    with pytest.raises(Exception, match=FailingModel.message):
        run_resumable(make_job(spark, tmp_path, FailingModel()), checkpoint_dir)
    with pytest.raises(ValueError, match="other settings"):
        run_resumable(
            make_job(spark, tmp_path, resume_model, prompt_template="changed"),
            checkpoint_dir,
        )
    assert job.outputs.entries() == []

    # Simulate the partial output left by a killed writer.
    Path(checkpoint_dir, "answers-2-0123").mkdir()
    Path(checkpoint_dir, "answers-2-0123", "part-0.parquet").write_text("half a file")
    output = run_resumable(
        make_job(spark, tmp_path, resume_model), checkpoint_dir, record_attempts=True
    )
    assert sorted(initial_model.asked() + resume_model.asked()) == sorted(texts)
    expected = [
        (id_, text, answer(text), text, 1 if text in initial_model.asked() else 3)
        for id_, text in enumerate(texts)
    ]
    assert sorted(collect_tuples(output.read(spark))) == expected
    assert (
        run_resumable(make_job(spark, tmp_path, rerun_model), checkpoint_dir).path
        == output.path
    )
    assert rerun_model.asked() == []


def test_save_intermediate_resumes_only_incomplete_runs(spark, tmp_path):
    texts = ["a", "b"]
    failing_model, resume_model, rerun_model = RecordingModel(tmp_path, fail_on="b"), *(
        RecordingModel(tmp_path) for _ in range(2)
    )

    def run(model):
        return run_job(
            make_job(spark, tmp_path, model, save_intermediate=True),
            make_text_source(spark, texts),
        )

    with pytest.raises(Exception, match="on purpose"):
        run(failing_model)
    assert run(resume_model).schema.names == [
        "id",
        "text",
        "generated_response",
        "prompt",
    ]
    assert "b" in resume_model.asked()
    assert sorted(failing_model.asked() + resume_model.asked()) == texts
    assert (run(rerun_model).n_rows, rerun_model.asked()) == (2, texts)


def test_chunk_size_is_independent_of_input_size(spark, tmp_path, model):
    model.prompts_per_task = 1000
    assert (
        chunk_count(make_job(spark, tmp_path, model), 10**9 * task_slots(spark))
        == 10**6
    )
    assert (
        chunk_count(make_job(spark, tmp_path, model, prompts_per_chunk=10**6), 10**9)
        == 1000
    )


def make_saved_table(spark, base_dir, rows):
    table = VersionedTable(spark, str(base_dir / "table"))
    table.replace(create_local_dataframe(spark, rows, OUTPUT_SCHEMA))
    return table


def test_merge_generates_only_for_new_and_unanswered_texts(spark, tmp_path, model):
    saved_rows = [
        (10, None, "", "old"),
        (11, "open", None, "old"),
        (12, "gone", None, "old"),
    ]
    table = make_saved_table(spark, tmp_path, saved_rows)
    job = make_job(spark, tmp_path, model)
    source = make_text_source(spark, [None, "open", "new", "new"])
    changes = add_new_texts(job, table, source)
    expected = [
        (1, "open", answer("open"), "open"),
        (2, "new", answer("new"), "new"),
        saved_rows[0],
        saved_rows[2],
    ]
    actions = ["filled", "inserted", "kept", "kept"]
    assert sorted(collect_tuples(changes.rows)) == [
        (*record, action) for record, action in zip(expected, actions)
    ]
    assert (
        sorted(collect_tuples(add_new_texts(job, table, source).rows.drop("action")))
        == expected
    )
    assert model.asked() == ["new", "open"]


def test_refresh_applies_source_changes_idempotently(spark, tmp_path, model):
    table = make_saved_table(
        spark,
        tmp_path,
        [(0, None, None, None), (1, "before", "r", "p"), (9, "removed", "r", "p")],
    )
    job = make_job(spark, tmp_path, model, deduplicate=False)
    source = make_text_source(spark, [None, "after", "after"])
    changes = refresh_from_source(job, table, "id", source)
    expected = [
        (0, None, None, None),
        *((id_, "after", answer("after"), "after") for id_ in (1, 2)),
    ]
    assert changes.counts == {"kept": 1, "updated": 1, "inserted": 1, "deleted": 1}
    rerun = refresh_from_source(job, table, "id", source)
    assert rerun.counts == {"kept": 3, "updated": 0, "inserted": 0, "deleted": 0}
    assert (
        sorted(collect_tuples(rerun.rows.drop("action")))
        == sorted(collect_tuples(changes.rows.drop("action")))
        == expected
    )
    assert model.asked() == ["after", "after"]


def test_refresh_quarantines_failed_rows_and_retries_them_on_next_run(
    spark, tmp_path, model
):
    saved_rows = [(0, "unanswered", None, "p"), (1, "before", "r", "p")]
    table = make_saved_table(spark, tmp_path, saved_rows)
    source = make_text_source(spark, ["unanswered", "too long", "as well", "ok"])
    token_limited_job = make_job(
        spark, tmp_path, DigestModel(), deduplicate=False, max_prompt_tokens=1
    )
    changes = refresh_from_source(token_limited_job, table, "id", source)
    assert changes.counts == {
        "kept": 1,
        "updated": 0,
        "inserted": 1,
        "deleted": 0,
        "failed": 2,
    }
    assert sorted(collect_tuples(changes.rows))[:2] == [
        (*saved_rows[0], "kept"),
        (*saved_rows[1], "failed"),
    ]
    quarantined_df = token_limited_job.outputs.quarantine.locate(
        "experiment.unanswered"
    ).read(spark)
    assert sorted(collect_tuples(quarantined_df.select("id", "failure"))) == [
        (1, "too_long"),
        (2, "too_long"),
    ]
    rerun = refresh_from_source(
        make_job(spark, tmp_path, model, deduplicate=False), table, "id", source
    )
    assert rerun.counts == {"kept": 2, "updated": 1, "inserted": 1, "deleted": 0}
    assert model.asked() == ["as well", "too long"]


def test_sweep_calls_model_once_per_template_and_text(spark, tmp_path, model):
    templates = {"plain": "{text}", "loud": "{text}!"}
    results = sweep_templates(
        make_job(spark, tmp_path, model),
        templates,
        make_text_source(spark, ["a", "b", "a"]),
    )
    assert sorted(collect_tuples(results["loud"].rows.select("id", "prompt"))) == [
        (0, "a!"),
        (1, "b!"),
    ]
    assert model.asked() == ["a", "a!", "b", "b!"]


def test_chained_generation_does_not_recompute_earlier_steps(spark, tmp_path, model):
    job = make_job(spark, tmp_path, model, {"id_columns": ("id",)})
    results = chain_generations(job, 3, make_text_source(spark, [None, "None"]))
    texts = ["None", answer("None"), answer(answer("None"))]
    assert [result.counts.saved for result in results] == [2, 1, 1]
    assert collect_tuples(results[-1].rows) == [(0, None, answer(texts[-1]), texts[-1])]
    assert model.asked() == sorted(["None", *texts])


def test_pairs_are_exported_only_after_successful_run(spark, tmp_path, model):
    target = OutputFolder(spark, str(tmp_path / "pairs"))
    source = make_text_source(spark, ["a"])
    with pytest.raises(Exception, match=FailingModel.message):
        generate_and_export(make_job(spark, tmp_path, FailingModel()), target, source)
    assert target.entries() == []
    export = generate_and_export(
        make_job(spark, tmp_path, model, output_format="parquet"), target, source
    )
    assert (export.found.output_format, export.pairs.n_rows) == ("parquet", 1)
    assert read_saved_records(export.pairs.path) == [
        {"prompt": "a", "completion": answer("a")}
    ]


def make_saved_records(spark):
    records = [
        ("a", "json", "p", "ignored"),
        ("a", "csv", "p", None),
        ("b", "tsv", "p", "r"),
        ("c", "jsonl", "", "r"),
    ]
    ddl = "id int, experiment_name string, output_format string, prompt string, generated_response string"
    return create_local_dataframe(
        spark, [(id_, *record) for id_, record in enumerate(records)], ddl
    )


def test_export_reports_experiments_without_readable_output(spark, tmp_path):
    target = OutputFolder(spark, str(tmp_path))
    export_pairs(make_saved_records(spark), target)
    assert read_saved_records(target.locate("a").path) == [
        {"prompt": "p", "completion": None}
    ]
    report_df = target.reports.locate("exported_pairs").read(spark)
    assert sorted(collect_tuples(report_df)) == [
        ("a", "csv", 1),
        ("b", None, None),
        ("c", "jsonl", 1),
    ]


def test_job_failures_are_isolated_and_latest_successful_output_is_kept(
    spark, tmp_path
):
    templates = [(3, "{broken"), (2, "second {text}"), (1, "first {text}")]
    configs_df = make_job_descriptions(
        create_local_dataframe(
            spark, templates, "run_id bigint, prompt_template string"
        )
    )

    def run(config):
        return GenerationJob(spark, config, DigestModel()).run(
            make_text_source(spark, ["a"])
        )

    reports = {
        report.run_id: report for report in run_jobs(configs_df, str(tmp_path), run)
    }
    assert "template" in reports[3].error
    assert [reports[run_id].output.read(spark).first().prompt for run_id in (1, 2)] == [
        "first a",
        "second a",
    ]
    assert [
        record["prompt"] for record in read_saved_records(tmp_path / "experiment.jsonl")
    ] == ["second a"]


def test_responses_from_successful_runs_are_read_in_single_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(job_table, "REPORTS_PER_PART", 2)
    jobs = [(run_id, f"run{run_id}", f"{run_id} {{text}}") for run_id in range(3)]
    ddl = "run_id long, experiment_name string, prompt_template string"
    configs_df = make_job_descriptions(create_local_dataframe(spark, jobs, ddl))
    response_table = AppendOnlyTable(spark, "answers")
    prompt_schema = StructType.fromDDL("prompt string")
    assert (
        read_retained_responses(
            store_reports(spark, []), response_table, prompt_schema
        ).collect()
        == []
    )

    def run(config):
        result = GenerationJob(spark, config, DigestModel()).run_and_keep(
            response_table, make_text_source(spark, ["a"])
        )
        if config.experiment_name == "run1":
            raise OSError("it fails after its answers were kept")
        return result

    reports_df = store_reports(spark, run_jobs(configs_df, str(tmp_path), run))
    assert sorted(collect_tuples(reports_df.select("run_id", "n_rows"))) == [
        (0, 1),
        (1, None),
        (2, 1),
    ]
    responses_df = read_retained_responses(reports_df, response_table, prompt_schema)
    assert sorted(collect_tuples(responses_df)) == [
        (0, "0 a"),
        (2, "2 a"),
    ] and "Union" not in get_executed_plan(responses_df)


def test_configured_jobs_return_exact_rows_when_one_job_fails(spark, tmp_path):
    split_key_ddl = "dataset_name string, subset_name string, split_name string"
    records_df = create_local_dataframe(
        spark,
        [("d", "default", "train", 7, "")],
        f"{split_key_ddl}, record_id bigint, context string",
    )
    records_df.write.parquet(str(tmp_path / "hub_records.parquet"))
    jobs = [
        (1, "context", "{text}", "csv"),
        (2, "context", "{text[0]}", None),
        (3, "record_id", "{text!r:>4}", None),
    ]
    ddl = "run_id bigint, text_column string, prompt_template string, output_format string"
    hub_columns = {"dataset_type": lit("huggingface"), "dataset_name": lit("d")}
    configs_df = make_job_descriptions(
        create_local_dataframe(spark, jobs, ddl).withColumns(hub_columns)
    )
    configs_df.write.parquet(str(tmp_path / "job_configs.parquet"))
    result_df = run_configured_jobs(spark, str(tmp_path))
    assert sorted(collect_tuples(result_df)) == [
        (1, 7, answer(""), ""),
        (3, 7, answer(" '7'"), " '7'"),
    ]


def test_presets_combine_with_overrides():
    config = cli.load_job_config(
        None,
        [
            "model.top_p=0.5",
            "model=vllm",
            "generation.prompt_template={text}",
            "seed=1",
        ],
    )
    assert (config.model["type"], config.model["top_p"], config.seed) == (
        "vllm",
        0.5,
        1,
    )
    assert (config.generation.prompt_template, config.generation.num_samples) == (
        "{text}",
        100,
    )
    assert (config.dataset.max_samples, config.experiment_name) == (
        1000,
        "default_experiment",
    )


def test_cli_runs_job_file(spark, tmp_path, capsys):
    (tmp_path / "notes.csv").write_text("text\nhello\n")
    job_config = {
        "dataset": {"type": "local", "path": str(tmp_path / "notes.csv")},
        "output_dir": str(tmp_path),
    }
    (tmp_path / "job.yaml").write_text(json.dumps(job_config))
    cli.main(
        [
            "--job-file",
            f"{tmp_path}/job.yaml",
            "model=vllm",
            "--rehearse",
            "--hand-over",
            f"{tmp_path}/pairs",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert report["n_rows"] == 1
    assert read_saved_records(report["pairs"]) == [
        {"prompt": "hello", "completion": answer("hello")}
    ]
