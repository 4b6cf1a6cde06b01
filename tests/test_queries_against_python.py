"""Check built-in jobs against Python reference implementations where SQL cannot express the expected results."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from answerloom.queries import (
    endpoints,
    generating,
    prompting,
    recovery,
    saving,
    selection,
    sql,
    streams,
)
from tests.compare import assert_same_rows, connect, data_dir
from tests.next_word import candidates_by_token, greedy_tokens, nucleus_probabilities
from tests.small_tables import write_small_tables
from tests.support import answer, digest, max_burst_excess, collect_tuples


@pytest.fixture(scope="module", params=["built", "sf0.001"])
def folder(request, spark, tmp_path_factory):
    if request.param == "built":
        return write_small_tables(spark, tmp_path_factory.mktemp("tables"))
    return data_dir(request.param)


@pytest.fixture(scope="module")
def fetch(folder):
    connection = connect(folder)
    return lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def first_prompts(fetch):
    return fetch(
        f"SELECT record_id, instruction, prompt FROM {sql.first_instructions()}"
    )


@pytest.fixture(scope="module")
def candidates(fetch):
    return candidates_by_token(
        fetch("SELECT token, next_token, logit FROM model_weights")
    )


def last_word(prompt):
    return re.findall("[A-Za-z]+", prompt)[-1].lower()


def parsed(text, parse, null_text):
    return None if text == null_text else parse(text)


def test_restarted_run_matches_uninterrupted_run(spark, folder, first_prompts):
    rows = collect_tuples(recovery.run_restart_after_stop(spark, folder))
    assert_same_rows(
        [row[:-1] for row in rows],
        [(id_, text, answer(prompt), prompt) for id_, text, prompt in first_prompts],
    )
    assert {row[-1] for row in rows} == {1, 2}


def test_stream_generates_one_response_per_distinct_text(
    spark, folder, fetch, first_prompts
):
    rows = collect_tuples(streams.stream_dedup_generate(spark, folder))
    assert {row[:2] for row in rows} <= set(
        fetch("SELECT instruction, record_id FROM hub_records")
    )
    expected = [(text, answer(prompt), prompt) for _, text, prompt in first_prompts]
    assert_same_rows([(text, *rest) for text, _, *rest in rows], expected)


def test_sample_without_ids_has_exact_size_and_is_uniform(spark, folder, fetch):
    population = Counter(fetch("SELECT instruction, label FROM hub_records"))
    sample = Counter(collect_tuples(selection.sample_without_ids(spark, folder)))
    assert sample.total() == math.ceil(population.total() / 10)
    assert sample <= population
    assert all(
        abs(sample[row] - count / 10) <= 3 * math.sqrt(count)
        for row, count in population.items()
    )


def test_estimated_calls_approximate_distinct_counts(spark, folder, fetch):
    query = """SELECT dataset_name, count(*), count(DISTINCT [instruction])
               FROM hub_records GROUP BY ROLLUP (dataset_name)"""
    estimates = {
        row.dataset_name: row
        for row in selection.estimate_model_calls(spark, folder).collect()
    }
    assert len(estimates) == len(fetch(query))
    for name, n_rows, n_calls in fetch(query):
        row = estimates[name]
        assert (row.n_rows, row.est_max_tokens) == (n_rows, 512 * row.est_calls)
        assert row.est_calls == pytest.approx(n_calls, rel=0.03)


def test_length_quantile_rank_error_is_within_half_percent(spark, folder, fetch):
    lengths_by_dataset = defaultdict(list)
    for name, text in fetch("SELECT dataset_name, instruction FROM hub_records"):
        lengths_by_dataset[name].append(
            len(re.findall("[^ \t\r\n]+", f"Generate a response for: {text}"))
        )
    profiles = selection.estimate_prompt_lengths(spark, folder).collect()
    assert len(profiles) == len(lengths_by_dataset)
    for row in profiles:
        lengths = lengths_by_dataset[row.dataset_name]
        assert (row.n_prompts, row.max_tokens) == (len(lengths), max(lengths))
        assert [row.n_over_2048, row.n_over_4096] == [
            sum(length > limit for length in lengths) for limit in (2048, 4096)
        ]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths) / len(lengths)
                <= quantile + 0.005
            )
            assert (
                sum(length <= estimate for length in lengths) / len(lengths)
                >= quantile - 0.005
            )


def test_rendering_values_as_text_is_lossless(spark, folder, fetch):
    parsers = [datetime.fromisoformat, json.loads, json.loads]
    actual = [
        (
            *row[:5],
            *(parsed(text, parse, "None") for text, parse in zip(row[5:], parsers)),
        )
        for row in prompting.render_values_as_text(spark, folder).collect()
    ]
    source = fetch("SELECT * EXCLUDE (prompt) FROM parquet_rows")
    assert_same_rows(
        actual, [(row[0], *map(str, row[1:5]), *row[5:]) for row in source]
    )


def test_filled_templates_match_str_format(spark, folder, fetch):
    expected = [
        (
            id_,
            *(
                template.format(text=str(text))
                for template in prompting.TEMPLATES.values()
            ),
        )
        for id_, text in fetch("SELECT row_id, text FROM parquet_rows")
    ]
    assert_same_rows(prompting.fill_prompt_templates(spark, folder).collect(), expected)


def test_completion_request_fields_round_trip_through_json(spark, folder, fetch):
    prompts = dict(
        fetch(
            f"SELECT row_id, {sql.DETAILED_PROMPT_PREFIX} || coalesce(text, 'None') FROM parquet_rows"
        )
    )
    rows = prompting.build_completion_requests(spark, folder).collect()
    assert sorted(row.row_id for row in rows) == sorted(prompts)
    for id_, body, *values in rows:
        expected = {
            "model": "stand-in",
            "prompt": prompts[id_],
            "max_tokens": 512,
            "temperature": 0.7,
        }
        assert (json.loads(body), values) == (expected, list(expected.values()))


def test_greedy_responses_match_reference_implementation(
    spark, folder, first_prompts, candidates
):
    decoded = (
        (id_, prompt, greedy_tokens(candidates, last_word(prompt), 512))
        for id_, _, prompt in first_prompts
    )
    expected = [
        (
            id_,
            " ".join(tokens),
            prompt,
            len(tokens),
            "length" if len(tokens) == 512 else "stop",
        )
        for id_, prompt, tokens in decoded
    ]
    assert_same_rows(
        generating.generate_greedy_own_model(spark, folder).collect(), expected
    )


def test_sampled_responses_stay_in_nucleus_and_are_reproducible(
    spark, folder, fetch, candidates
):
    rows = collect_tuples(generating.generate_top_p_sampled(spark, folder))
    prompts = fetch(
        f"SELECT row_id, {sql.STANDARD_PROMPT_PREFIX} || coalesce(text, 'None') FROM parquet_rows"
    )
    assert_same_rows([(id_, prompt) for id_, _, prompt in rows], prompts)
    for _, response, prompt in rows:
        tokens = [last_word(prompt), *response.split(), "</s>"][:513]
        assert all(
            next_token in nucleus_probabilities(candidates, token)
            for token, next_token in pairwise(tokens)
        )
    assert_same_rows(generating.generate_top_p_sampled(spark, folder).collect(), rows)


def test_model_calls_are_deduplicated_by_text(spark, folder, fetch):
    rows = generating.generate_once_per_text(spark, folder).collect()
    expected = fetch(
        f"""SELECT record_id, dataset_name, min(record_id) OVER (PARTITION BY instruction),
                   {sql.STANDARD_PROMPT_PREFIX} || coalesce(instruction, 'None') FROM hub_records"""
    )
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*ids, answer(prompt), prompt) for *ids, prompt in expected],
    )
    calls = {(row.asked_record_id, row.call_tag) for row in rows}
    assert (
        len(calls) == len({id_ for id_, _ in calls}) == len({tag for _, tag in calls})
    )


def test_typed_values_round_trip_through_csv(spark, folder, fetch):
    parsers = [
        int,
        str,
        str,
        int,
        float,
        {"True": True, "False": False}.get,
        datetime.fromisoformat,
        *[json.loads] * 2,
    ]
    actual = [
        tuple(parsed(field, parse, "") for field, parse in zip(row, parsers))
        for row in saving.save_csv_typed(spark, folder).collect()
    ]
    nullify_exprs = "nullif(prompt, '') AS prompt, nullif(text, '') AS text, if(isnan(score), NULL, score) AS score"
    assert sorted(actual) == sorted(
        fetch(f"SELECT * REPLACE ({nullify_exprs}) FROM parquet_rows")
    )


def test_run_respects_rate_limit_and_retry_after(spark, folder, fetch):
    rows = endpoints.run_endpoint_rate_limited(spark, folder).collect()
    prompts = fetch(
        f"SELECT record_id, prompt FROM {sql.first_instructions(sql.DETAILED_PROMPT_PREFIX)}"
    )
    expected = [
        (id_, answer(prompt), prompt, 1 + digest(prompt).startswith("0"))
        for id_, prompt in prompts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        (row.retry_sent_ms or 0) - row.first_sent_ms >= 5000
        for row in rows
        if row.attempts == 2
    )
    send_times = [
        sent_ms / 1000 for row in rows for sent_ms in row[4:] if sent_ms is not None
    ]
    assert len(send_times) == sum(row.attempts for row in rows)
    assert (
        max_burst_excess(send_times, 10) <= 100
        and max(send_times) <= len(send_times) / 2 + 60
    )


def test_rerun_after_outage_resends_only_unsaved_prompts(spark, folder, fetch):
    rows = recovery.run_endpoint_after_failure(spark, folder).collect()
    prompts = fetch(
        f"SELECT record_id, prompt FROM {sql.first_instructions(sql.DETAILED_PROMPT_PREFIX)}"
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(id_, answer(prompt), prompt) for id_, prompt in prompts],
    )
    outcomes = Counter((row.saved_in, row.times_sent) for row in rows)
    assert (
        outcomes.keys() <= {(1, 1), (2, 1), (2, 2)}
        and outcomes[1, 1] >= 3 * len(rows) // 4
    )
    assert {row.n_sent_twice for row in rows} == {outcomes[2, 2]} and 1 <= outcomes[
        2, 2
    ] <= math.ceil(len(rows) / 10)


def test_batches_are_full_and_seeded_by_min_record_id(spark, folder, fetch):
    batches = defaultdict(list)
    for row in generating.generate_repeatable_batches(spark, folder).collect():
        assert row.batch_seed == int(digest(f"row:42:{row.batch_id}")[:8], 16)
        assert row.generated_response == row.prompt + answer(
            f"{row.batch_seed}:{row.slot}:{row.prompt}"
        )
        batches[row.batch_id].append(row)
    for batch_id, batch in batches.items():
        assert min(row.record_id for row in batch) == batch_id
        assert sorted(row.slot for row in batch) == list(range(4))[: len(batch)]
    prompts = fetch(
        f"SELECT record_id, {sql.STANDARD_PROMPT_PREFIX} || coalesce(instruction, 'None') FROM hub_records"
    )
    assert_same_rows(
        [(row.record_id, row.prompt) for batch in batches.values() for row in batch],
        prompts,
    )
    assert len(batches) <= len(prompts) / 3.9 + 1
