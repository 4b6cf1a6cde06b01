import math
import random
import re
from collections import Counter
from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from answerloom import Model
from answerloom.backends.model import ModelNotLoadedError, generate_responses, loaded
from answerloom.backends.next_word import NextWordModel
from answerloom.backends.runtimes import (
    RUNTIMES,
    VllmModel,
    TransformersModel,
    UnslothModel,
)
from answerloom.backends.stand_ins import (
    DigestModel,
    SeededDigestModel,
    create_stub_model,
)
from answerloom.operators.inference import generate, make_model_udf, task_count
from answerloom.operators.prompts import finalize_results, build_prompts
from tests.next_word import candidates_by_token, greedy_tokens, nucleus_probabilities
from tests.support import (
    TRICKY_TEXTS,
    RecordingModel,
    answer,
    digest,
    collect_ordered,
    make_text_source,
    collect_tuples,
)


def answers_of(model, prompts, seeds=None):
    with loaded(model) as loaded_model:
        return generate_responses(loaded_model, prompts, seeds or [0] * len(prompts))


def test_model_base_class_is_abstract():
    with pytest.raises(TypeError):
        Model()


def test_responses_align_with_prompt_rows(spark, tmp_path):
    model = RecordingModel(tmp_path, batch_size=4)
    generated_df = generate(
        build_prompts(make_text_source(spark, TRICKY_TEXTS).rows), model
    )
    result_df = generated_df.filter(col("generated_response") != "").select(
        "text", "generated_response"
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        (text, answer(text)) for text in TRICKY_TEXTS
    )
    assert model.asked() == sorted(TRICKY_TEXTS)
    assert max(map(len, model.journal.entries("call"))) == 4
    assert (
        len(model.journal.entries("load")) == len(model.journal.entries("unload")) == 3
    )


def test_tasks_without_prompts_skip_model_loading(spark, tmp_path):
    model = RecordingModel(tmp_path)
    prompts = build_prompts(
        make_text_source(spark, list("abcdefgh"), 6).rows
    ).withColumn("generated_response", lit("old"))
    result_df = generate(prompts, model, where=col("text") == "c").select(
        "text", "generated_response"
    )
    assert dict(collect_tuples(result_df)) == dict.fromkeys("abdefgh", "old") | {
        "c": answer("c")
    }
    assert len(model.journal.entries("load")) == 1


def test_model_is_unloaded_on_failure(spark, tmp_path):
    model = RecordingModel(tmp_path, fail_on="b")
    with pytest.raises(Exception, match="failed on purpose"):
        generate(
            build_prompts(make_text_source(spark, ["a", "b"], 1).rows), model
        ).collect()
    assert len(model.journal.entries("unload")) == 1


def test_model_udf_is_callable_from_sql(spark):
    spark.udf.register("ask", make_model_udf(DigestModel()))
    assert collect_tuples(spark.sql("SELECT ask(string(id), id) FROM range(2)")) == [
        (answer("0"),),
        (answer("1"),),
    ]


def test_response_count_mismatch_raises():
    class MissingResponseModel(DigestModel):
        def generate(self, prompts):
            return prompts[1:]

    with pytest.raises(ValueError, match="1 responses for 2 prompts"):
        answers_of(MissingResponseModel(), ["a", "b"])


@pytest.mark.parametrize("n_partitions", [1, 4])
def test_row_seeds_are_independent_of_partitioning(spark, n_partitions):
    generated_df = generate(
        build_prompts(make_text_source(spark, ["same"] * 9, n_partitions).rows),
        SeededDigestModel(),
        seed=5,
    )
    seeds = [int(digest(f"row:5:{id_}")[:8], 16) for id_ in range(9)]
    assert [row[2] for row in collect_ordered(generated_df)] == [
        answer(f"{seed}:same") for seed in seeds
    ]
    assert sorted(
        collect_tuples(finalize_results(generated_df).select("id", "row_seed"))
    ) == list(enumerate(seeds))


def test_task_count_uses_all_slots_and_caps_task_size_for_expensive_models(spark):
    model = TransformersModel(name="m", prompts_per_task=1000)
    n_slots = spark.sparkContext.defaultParallelism
    assert [task_count(spark, model, n) for n in (0, 1, 1000, 10**9)] == [
        1,
        1,
        n_slots,
        10**6,
    ]
    assert task_count(spark, DigestModel(), 10**9) is None


@pytest.mark.parametrize(
    ("model_type", "echoes"),
    [("hf_transformers", True), ("vllm", False), ("unsloth", True)],
)
def test_echo_prompt_defaults_per_runtime_and_can_be_overridden(model_type, echoes):
    assert answers_of(create_stub_model(model_type), ["hi"]) == [
        "hi" * echoes + answer("hi")
    ]
    overridden_model = create_stub_model(model_type, echo_prompt=not echoes)
    assert answers_of(overridden_model, ["hi"]) == ["hi" * (not echoes) + answer("hi")]


@pytest.mark.parametrize("runtime", RUNTIMES.values())
def test_runtime_library_is_imported_lazily_on_load(runtime):
    model = runtime(name="m", importer=MagicMock(side_effect=ImportError))
    with pytest.raises(ModelNotLoadedError):
        model.generate(["a"])
    with pytest.raises(ImportError, match=runtime.library):
        model.load()


def test_transformers_receives_batches_of_four_and_generation_settings():
    library = MagicMock()
    engine = library.pipeline.return_value
    engine.side_effect = lambda prompts, **_: [
        [{"generated_text": text}, {"generated_text": "no"}] for text in prompts
    ]
    model = TransformersModel(
        name="m", torch_dtype="unknown", importer=lambda _: library
    )
    assert answers_of(model, list("abcde")) == list("abcde")
    assert library.pipeline.call_args.kwargs == {
        "model": "m",
        "torch_dtype": library.float16,
        "device_map": "auto",
    }
    assert [call.args[0] for call in engine.call_args_list] == [list("abcd"), ["e"]]
    expected = {
        "max_new_tokens": 512,
        "temperature": 0.7,
        "top_p": 0.9,
        "do_sample": True,
        "batch_size": 4,
    }
    assert engine.call_args.kwargs.items() >= expected.items()


def test_vllm_receives_all_prompts_in_one_call_with_per_prompt_seeds():
    library = MagicMock(SamplingParams=dict)
    engine = library.LLM.return_value
    result = SimpleNamespace(
        outputs=[SimpleNamespace(text="first"), SimpleNamespace(text="second")]
    )
    engine.generate.return_value = [result, result]
    assert answers_of(
        VllmModel(name="m", importer=lambda _: library), ["a", "b"], [1, 2]
    ) == ["first", "first"]
    expected = {
        "max_model_len": 4096,
        "tensor_parallel_size": 1,
        "gpu_memory_utilization": 0.9,
    }
    assert library.LLM.call_args.kwargs == expected
    sampling_params = [
        {"seed": seed, "max_tokens": 512, "temperature": 0.7, "top_p": 0.9}
        for seed in (1, 2)
    ]
    assert engine.generate.call_args.args == (["a", "b"], sampling_params)


def test_unsloth_samples_one_prompt_at_a_time():
    library = MagicMock()
    mock_model = MagicMock()
    tokenizer = MagicMock()
    loader = library.FastLanguageModel.from_pretrained
    loader.return_value = mock_model, tokenizer
    tokenizer.return_value.to.return_value = {"input_ids": [[1]]}
    answers_of(UnslothModel(name="m", importer=lambda _: library), ["a", "b"], [1, 2])
    assert loader.call_args.kwargs == {
        "max_seq_length": 2048,
        "dtype": None,
        "load_in_4bit": True,
    }
    assert [call.args for call in tokenizer.call_args_list] == [("a",), ("b",)]
    assert [call.args for call in library.manual_seed.call_args_list] == [(1,), (2,)]
    expected = {
        "max_new_tokens": 512,
        "temperature": 0.7,
        "top_p": 0.9,
        "do_sample": True,
    }
    assert mock_model.generate.call_args.kwargs.items() >= expected.items()
    assert tokenizer.decode.call_args.kwargs == {"skip_special_tokens": True}


def make_next_word_model(folder, weights, **settings):
    path = folder / "weights.parquet"
    schema = pa.schema(
        {"token": pa.string(), "next_token": pa.string(), "logit": pa.float64()}
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in weights], schema),
        path,
    )
    return NextWordModel(weights_path=str(path), **settings)


def random_weights(tokens):
    rng = random.Random(len(tokens))
    vocab = [*"abcdefgh", "Z", "rowless", "\N{LATIN SMALL LETTER E WITH ACUTE}", "</s>"]
    return [
        (token, next_token, rng.randrange(4) / 2)
        for token in tokens
        for next_token in rng.sample(vocab, 5)
    ]


@pytest.mark.parametrize("tokens", [[*"abcdefgh", "<unk>"], list("abcdefg"), []])
def test_greedy_decoding_matches_reference_implementation(tmp_path, tokens):
    weights = random_weights(tokens)
    prompts = [
        *"abcdefgh",
        "x B!",
        "a 1\N{LATIN SMALL LETTER E WITH ACUTE}",
        "unseen",
        "rowless",
    ]
    expected = []
    for prompt in prompts:
        decoded = greedy_tokens(
            candidates_by_token(weights), re.findall("[A-Za-z]+", prompt)[-1].lower(), 6
        )
        expected.append(
            (" ".join(decoded), len(decoded), "length" if len(decoded) == 6 else "stop")
        )
    assert (
        answers_of(
            make_next_word_model(tmp_path, weights, do_sample=False, max_new_tokens=6),
            prompts,
        )
        == expected
    )


def test_sampling_matches_nucleus_distribution(tmp_path):
    weights = random_weights([*"abcdefgh", "<unk>"])
    model = make_next_word_model(tmp_path, weights, max_new_tokens=2)
    n_rows = 40_000
    observed = Counter(
        text for text, *_ in answers_of(model, ["a"] * n_rows, list(range(n_rows)))
    )
    expected = Counter()
    for first, p_first in nucleus_probabilities(
        candidates_by_token(weights), "a"
    ).items():
        next_probs = (
            {"</s>": 1}
            if first == "</s>"
            else nucleus_probabilities(candidates_by_token(weights), first)
        )
        for second, p_second in next_probs.items():
            expected[
                " ".join(token for token in (first, second) if token != "</s>")
            ] += (n_rows * p_first * p_second)
    assert observed.keys() == expected.keys()
    assert all(
        abs(observed[text] - count) < 4 * math.sqrt(count)
        for text, count in expected.items()
    )


def test_sampling_is_independent_of_batching(tmp_path):
    model = make_next_word_model(tmp_path, random_weights([*"abcdefgh", "<unk>"]))
    prompts = list("abcabc")
    seeds = [5, 6, 7, 8, 9, 10]
    unbatched = [
        answers_of(model, [prompt], [seed])[0] for prompt, seed in zip(prompts, seeds)
    ]
    assert answers_of(model, prompts, seeds) == unbatched
    with pytest.raises(ModelNotLoadedError):
        model.generate(["a"])
