"""Compare the built-in queries on full tables against their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from answerloom.queries import (
    endpoints,
    generating,
    jobs,
    loading,
    recovery,
    runs,
    saving,
    selection,
    streams,
)
from tests.compare import assert_matches_sql, data_dir

QUERY_SQL_PAIRS = [
    (runs.run_hub_preset, runs.HUB_PRESET_SQL),
    (runs.run_hub_all_splits, runs.HUB_ALL_SPLITS_SQL),
    (runs.run_bundle_api, runs.BUNDLE_API_SQL),
    (runs.run_each_upload, runs.ANSWERED_UPLOADS_SQL),
    (runs.run_csv_to_csv, runs.CSV_TO_CSV_SQL),
    (runs.run_jsonl_quantized, runs.JSONL_QUANTIZED_SQL),
    (runs.run_json_to_json, runs.JSON_TO_JSON_SQL),
    (runs.run_parquet_passthrough, runs.PARQUET_PASSTHROUGH_SQL),
    (runs.run_and_hand_over, runs.EXPORTED_PAIRS_SQL),
    (runs.run_replace_experiment, runs.REPLACED_EXPERIMENT_SQL),
    (runs.run_competing_writers, runs.BOTH_OUTPUTS_SQL),
    (runs.run_ordered_output, runs.ORDERED_OUTPUT_SQL),
    (runs.count_stage_rows, runs.STAGE_ROWS_SQL),
    (jobs.run_configured_jobs, jobs.CONFIGURED_JOBS_SQL),
    (jobs.validate_job_configs, jobs.JOB_VALIDATION_SQL),
    (jobs.locate_experiment_outputs, jobs.LOCATED_OUTPUTS_SQL),
    (recovery.resume_from_api_replies, recovery.RESUMED_RUN_SQL),
    (recovery.merge_new_texts, recovery.MERGED_TEXTS_SQL),
    (recovery.refresh_revised_source, recovery.REFRESHED_RECORDS_SQL),
    (loading.scan_csv_bundles, loading.CSV_BUNDLES_SQL),
    (loading.infer_csv_schema, loading.CSV_SCHEMA_SQL),
    (loading.check_csv_files, loading.CSV_VALIDATION_SQL),
    (loading.scan_json_documents, loading.JSON_DOCUMENTS_SQL),
    (loading.scan_json_lines, loading.JSON_LINES_SQL),
    (loading.infer_jsonl_schema, loading.JSON_LINES_SCHEMA_SQL),
    (loading.check_jsonl_files, loading.JSON_LINES_VALIDATION_SQL),
    (loading.scan_hub_split, loading.HUB_SPLIT_SQL),
    (loading.reload_local_formats, loading.RELOADED_TEXTS_SQL),
    (loading.reload_streamed_arrays, loading.ALL_HUB_RECORDS_SQL),
    (loading.union_by_name, loading.UNIONED_TABLES_SQL),
    (selection.cap_each_split, selection.CAPPED_SPLITS_SQL),
    (selection.sample_exact_large, selection.HALF_SAMPLE_SQL),
    (selection.dedup_keep_first, selection.FIRST_RECORDS_SQL),
    (selection.dedup_whole_rows, selection.DISTINCT_ROWS_SQL),
    (selection.report_duplicate_texts, selection.DUPLICATE_TEXTS_SQL),
    (selection.sweep_sample_seeds, selection.SEED_SWEEP_SQL),
    (selection.top_up_distinct_sample, selection.TOPPED_UP_SAMPLE_SQL),
    (generating.generate_across_backends, generating.BACKEND_RESPONSES_SQL),
    (generating.generate_row_seeded, generating.SEEDED_RESPONSES_SQL),
    (generating.generate_within_context, generating.FITTING_PROMPTS_SQL),
    (generating.generate_from_mixed_sources, generating.MIXED_SOURCES_SQL),
    (generating.sweep_prompt_templates, generating.TEMPLATE_SWEEP_SQL),
    (generating.chain_generation_rounds, generating.CHAINED_GENERATIONS_SQL),
    (endpoints.generate_api_with_retries, endpoints.RETRIED_REQUESTS_SQL),
    (endpoints.extract_first_completion, endpoints.CALL_OUTCOMES_SQL),
    (endpoints.report_api_failures, endpoints.API_FAILURES_SQL),
    (saving.save_experiments_by_format, saving.RESTORED_RECORDS_SQL),
    (saving.save_jsonl_typed, saving.JSON_LINES_AS_WRITTEN_SQL),
    (saving.export_training_pairs, saving.TRAINING_PAIRS_SQL),
    (saving.summarize_saved_outputs, saving.OUTPUT_SUMMARY_SQL),
    (saving.compare_two_experiments, saving.COMPARED_RESPONSES_SQL),
    (streams.stream_generate_lines, streams.ANSWERED_LINES_SQL),
    (streams.stream_load_counts, streams.HOURLY_LOAD_COUNTS_SQL),
    (streams.stream_upsert_responses, streams.CURRENT_RESPONSES_SQL),
    (streams.stream_api_health, streams.HOURLY_HEALTH_SQL),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since running them serially would leave most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query, sql):
        assert_matches_sql(
            query(spark.newSession(), data_dir("sf0.01")), sql, data_dir("sf0.01")
        )

    pool = ThreadPoolExecutor(4)
    yield {
        query.__name__: pool.submit(compare, query, sql)
        for query, sql in QUERY_SQL_PAIRS
        if query.__name__ in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [query.__name__ for query, _ in QUERY_SQL_PAIRS])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
