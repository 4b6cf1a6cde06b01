from pyspark.sql.functions import lit, pmod

from answerloom.plans.job_table import validate_jobs
from answerloom.plans.sweeps import sweep_seeds
from answerloom.reports.outputs import compare_experiments, summarize_outputs
from answerloom.reports.sources import duplicate_report, estimate_calls
from answerloom.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.support import (
    digest,
    make_job_descriptions,
    get_executed_plan,
    make_text_source,
    collect_tuples,
)

SAVED_OUTPUT_SCHEMA = "id int, experiment_name string, output_format string, text string, generated_response string, prompt string"


def saved(spark, records):
    return create_local_dataframe(
        spark,
        [(id_, *record) for id_, record in enumerate(records)],
        SAVED_OUTPUT_SCHEMA,
    )


def test_duplicate_report_includes_null_and_empty_texts(spark):
    rows = [
        (5, None, "a"),
        (2, None, "b"),
        (7, None, "b"),
        (3, "", "a"),
        (4, "", "a"),
        (1, "None", "a"),
    ]
    report_df = duplicate_report(
        create_local_dataframe(spark, rows, "id int, text string, split string"),
        "text",
        "id",
        ["split"],
    )
    assert sorted(collect_tuples(report_df)) == [(2, None, 3, 2, 2), (3, "", 2, 1, 1)]


def test_total_call_estimate_counts_shared_texts_once(spark):
    df = spark.range(300_000).select(
        pmod("id", lit(2)).cast("string").alias("name"),
        pmod("id", lit(100_001)).cast("string").alias("text"),
    )
    estimates_df = estimate_calls(df, "text", "name")
    assert get_executed_plan(estimates_df).count("Range") == 1
    assert all(abs(row.est_calls - 100_001) < 3000 for row in estimates_df.collect())
    assert collect_tuples(estimate_calls(df.limit(0), "text", "name")) == [
        (None, 0, 0, 0)
    ]


def test_summary_counts_missing_empty_and_echoed_responses(spark):
    records = [
        ("a", "jsonl", None, None, "p"),
        ("a", "jsonl", None, "", ""),
        ("a", "jsonl", "t", "p\N{ROCKET}", "p"),
        ("a", "jsonl", "T", "P", "p"),
        ("a", "tsv", "t", None, None),
    ]
    expected = [("a", "jsonl", 4, 3, 1, 1, 1, 1.0), ("a", "tsv", 1, 1, 1, 0, 0, None)]
    assert (
        sorted(collect_tuples(summarize_outputs(saved(spark, records), "text")))
        == expected
    )


def test_comparison_uses_preferred_format_and_first_response_per_experiment(spark):
    records = [
        ("old", "csv", None, None),
        ("old", "csv", None, "second"),
        ("old", "csv", "changed", ""),
        ("old", "csv", "dropped", None),
        ("old", "json", "added", "other format"),
        ("new", "json", None, None),
        ("new", "json", "changed", None),
        ("new", "json", "added", "r"),
    ]
    comparison_df = compare_experiments(
        saved(spark, [(*record, None) for record in records]),
        "old",
        "new",
        "text",
        "id",
    )
    expected = [
        (None, None, None, "same"),
        ("changed", "", None, "different"),
        ("dropped", None, None, "only_baseline"),
        ("added", None, "r", "only_candidate"),
    ]
    assert_same_rows(comparison_df.collect(), expected)


def test_seed_sweep_selects_same_rows_as_standalone_jobs(spark):
    texts = [None if id_ % 9 == 0 else str(id_ % 25) for id_ in range(80)]
    capped_ids = sorted(range(80), key=lambda id_: digest(f"src:42:{id_}"))[:40]
    runs = {}
    for seed in (1, 2):
        sampled = sorted((digest(f"gen:{seed}:{id_}"), id_) for id_ in capped_ids)[:15]
        runs[seed] = {texts[id_]: id_ for _, id_ in reversed(sampled)}
    expected = [
        (seed, id_, sum(text in run for run in runs.values()))
        for seed in runs
        for text, id_ in runs[seed].items()
    ]
    sweep_df = sweep_seeds(make_text_source(spark, texts), "text", [1, 2], 40, 15)
    assert_same_rows(sweep_df.select("seed", "id", "n_runs").collect(), expected)


def test_job_validation_reports_first_error(spark):
    jobs = [
        ("huggingface", "{text[0]!r:>9}", "api", "ok"),
        ("huggingface", "{text}}", "api", "template"),
        ("huggingface", "{{text}}", "API", "model_type"),
        ("HuggingFace", "{", None, "dataset_type"),
    ]
    ddl = "dataset_type string, prompt_template string, generation_type string, expected string"
    jobs_df = make_job_descriptions(create_local_dataframe(spark, jobs, ddl))
    assert all(
        row.verdict == row.expected
        for row in validate_jobs(jobs_df, ["text"]).collect()
    )
    assert validate_jobs(jobs_df, ["Text"]).first().verdict == "text_column"
