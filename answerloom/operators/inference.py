"""Distributed inference on the executors.

Only the prompt and its seed or id are serialized to Python; all other columns stay in the JVM, where
each response is attached to its row. The result is lazy like any DataFrame, and every action calls the
backend again, so save or materialize it before reusing it.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    md5,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from answerloom.backends.endpoint import Endpoint, Share
from answerloom.backends.model import Model, generate_responses, loaded
from answerloom.columns import (
    ABORT,
    BATCH,
    FAILURE,
    PROMPT,
    RESPONSE,
    ROW_ID,
    with_detail,
    with_column_evaluated_once,
)
from answerloom.functions.completions import (
    extract_first_completion,
    is_http_error,
    classify_response,
    request_body,
)
from answerloom.functions.seeding import row_seed
from answerloom.session import task_slots

Backend = Model | Endpoint

# Fallback used when a limit is required and the backend does not specify one.
DEFAULT_PROMPTS_PER_TASK = 50_000

_ANSWER = "__answer"


def generate(
    rows: DataFrame, backend: Backend, *, seed: int = 42, where: Column | None = None
) -> DataFrame:
    """Set ``generated_response`` to the backend's response to ``prompt``, without shuffling the rows.

    With ``where``, only matching rows are sent to the backend; the others keep any existing response.
    Additional backend metadata goes in the ``DETAILS`` struct. An endpoint with ``set_failures_aside`` also
    populates ``FAILURE`` for rows that got no response, and one with ``share.defers_abort`` populates ``ABORT``.
    Rows from :func:`answerloom.operators.batches.form_batches` are sent in their assigned batches, each using the
    seed of its leader row.
    """
    row_id = col(ROW_ID) if ROW_ID in rows.columns else md5(PROMPT)
    is_selected = lit(True) if where is None else where
    if isinstance(backend, Endpoint):
        result_df = _call_endpoint(rows, backend, is_selected, row_id)
    else:
        seed_key = col(BATCH)["leader"] if BATCH in rows.columns else row_id
        result_df = _call_model(
            rows,
            backend,
            is_selected,
            row_seed(seed, seed_key) if backend.uses_seeds else lit(seed),
        )
    existing_response = (
        col(RESPONSE).cast("string") if RESPONSE in rows.columns else lit(None)
    )
    return result_df.withColumn(
        RESPONSE, when(is_selected, col(_ANSWER)).otherwise(existing_response)
    ).drop(_ANSWER)


def generate_with_token_limit(
    rows: DataFrame,
    backend: Backend,
    n_tokens: Column,
    max_tokens: int,
    *,
    seed: int = 42,
    where: Column | None = None,
) -> DataFrame:
    """Like :func:`generate`, but skip prompts longer than ``max_tokens`` rather than sending or truncating them.

    Skipped rows have ``FAILURE`` set to ``too_long``. Every row's ``n_tokens`` is added to ``DETAILS``.
    """
    is_selected = lit(True) if where is None else where
    too_long = is_selected & (col("__n_tokens") > max_tokens)
    result_df = generate(
        with_column_evaluated_once(rows, "__n_tokens", n_tokens),
        backend,
        seed=seed,
        where=is_selected & ~too_long,
    )
    failure = when(too_long, "too_long").otherwise(
        col(FAILURE) if FAILURE in result_df.columns else None
    )
    return (
        with_detail(result_df, "n_tokens", col("__n_tokens"))
        .withColumn(FAILURE, failure)
        .drop("__n_tokens")
    )


def task_count(spark: SparkSession, backend: Backend, n_prompts: int) -> int | None:
    """Return the number of tasks to use for roughly ``n_prompts``, or None if any partitioning is acceptable.

    Spark sizes partitions by bytes, which is a poor proxy for inference time.
    """
    if not has_task_sizing(backend):
        return None
    n_batches = ceil(n_prompts / backend.batch_size)
    concurrency = max_concurrent_tasks(backend) or task_slots(spark)
    return max(
        1,
        min(concurrency, n_batches),
        ceil(n_prompts / (backend.prompts_per_task or DEFAULT_PROMPTS_PER_TASK)),
    )


def has_task_sizing(backend: Backend) -> bool:
    return bool(backend.prompts_per_task or max_concurrent_tasks(backend))


def max_concurrent_tasks(backend: Backend) -> int | None:
    """Return the backend's task concurrency limit, or None if cluster capacity is the only limit."""
    return backend.max_tasks if isinstance(backend, Endpoint) else None


def fixed_batch_size(backend: Backend) -> int | None:
    """Return the batch size required for reproducible results, or None if each response depends only on its row."""
    has_shared_seed = (
        isinstance(backend, Model)
        and backend.seeds_whole_batch
        and backend.batch_size > 1
    )
    return backend.batch_size if has_shared_seed else None


def make_model_udf(model: Model) -> Callable[[Column, Column], Column]:
    """Wrap a model in a UDF that takes a prompt and a seed. Use ``spark.udf.register`` to call it from SQL.

    The UDF returns the response, or a struct of the response and the model's details. Null prompts are skipped.
    """
    response_type = _response_type(model)
    arrow_type = to_arrow_type(response_type)

    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        with loaded(model) as load:
            for prompts, seeds in batches:
                yield pa.array(
                    generate_responses(
                        load, prompts.to_pylist(), seeds.to_numpy().tolist()
                    ),
                    arrow_type,
                )

    # Spark may evaluate a deterministic UDF more than once, for example again in a filter.
    return arrow_udf(predict, response_type).asNondeterministic()


def _response_type(model: Model) -> DataType:
    return (
        StructType.fromDDL(f"{RESPONSE} string, {model.details}")
        if model.details
        else StringType()
    )


def _make_fixed_batch_udf(model: Model) -> Callable[[Column, Column, Column], Column]:
    """Like :func:`make_model_udf`, but start a model batch at each slot 0, regardless of Arrow batch boundaries."""
    response_type = _response_type(model)
    arrow_type = to_arrow_type(response_type)

    def predict(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        with loaded(model) as load:
            prompts, seeds = [], []
            for columns in batches:
                responses = []
                for prompt, seed, slot in zip(
                    *(values.to_pylist() for values in columns), strict=True
                ):
                    if slot == 0:
                        responses += generate_responses(load, prompts, seeds)
                        prompts, seeds = [], []
                    prompts.append(prompt)
                    seeds.append(seed)
                yield pa.array(responses, arrow_type)
            if prompts:
                yield pa.array(generate_responses(load, prompts, seeds), arrow_type)

    return arrow_udf(predict, response_type).asNondeterministic()


def _call_model(
    rows: DataFrame, model: Model, is_selected: Column, seed: Column
) -> DataFrame:
    prompt = when(is_selected, col(PROMPT))
    if BATCH in rows.columns:
        result_df = rows.withColumn(
            _ANSWER, _make_fixed_batch_udf(model)(prompt, seed, col(BATCH)["slot"])
        )
    else:
        result_df = rows.withColumn(_ANSWER, make_model_udf(model)(prompt, seed))
    if not model.details:
        return result_df
    for name in result_df.schema[_ANSWER].dataType.names[1:]:
        result_df = with_detail(result_df, name, col(_ANSWER)[name])
    return result_df.withColumn(_ANSWER, col(_ANSWER)[RESPONSE])


def _call_endpoint(
    rows: DataFrame, endpoint: Endpoint, is_selected: Column, row_id: Column
) -> DataFrame:
    if endpoint.requests_per_second and not endpoint.share:
        rows, endpoint = rows.coalesce(endpoint.max_tasks), replace(
            endpoint, share=Share(endpoint.max_tasks)
        )
    response_type = StructType.fromDDL(endpoint.reply_ddl)
    arrow_type = to_arrow_type(response_type)

    def send_requests(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        with endpoint.connect() as client:
            for bodies, row_ids in batches:
                for responses in client.send_all(
                    bodies.to_pylist(), row_ids.to_pylist()
                ):
                    yield pa.array(responses, arrow_type)

    request_udf = arrow_udf(send_requests, response_type).asNondeterministic()
    request = request_body(
        col(PROMPT), endpoint.model, endpoint.max_tokens, endpoint.temperature
    )
    status_code = col("__reply.status_code")
    body = col("__reply.body")
    completion = col(_ANSWER)
    result_df = rows.withColumn(
        "__reply", request_udf(when(is_selected, request), row_id)
    )
    result_df = result_df.withColumn(
        _ANSWER, extract_first_completion(status_code, body)
    )

    failed = is_selected & completion.isNull()
    http_failure = when(is_http_error(status_code), concat(lit("http_"), status_code))
    failure = coalesce(http_failure, classify_response(status_code, body, completion))
    if endpoint.set_failures_aside or endpoint.record_times:
        for name in response_type.names[2:]:
            result_df = with_detail(result_df, name, col("__reply")[name])
    if endpoint.set_failures_aside:
        return result_df.withColumn(FAILURE, when(failed, failure)).drop("__reply")
    message = format_string(
        "the endpoint gave no completion for row %s: %s", row_id, failure
    )
    if endpoint.share and endpoint.share.defers_abort:
        return result_df.withColumn(
            ABORT, when(failed & (col("__reply.attempts") > 0), message)
        ).drop("__reply")
    return result_df.withColumn(
        _ANSWER, when(failed, raise_error(message)).otherwise(completion)
    ).drop("__reply")
