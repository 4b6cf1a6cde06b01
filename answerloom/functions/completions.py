"""Build JSON requests for a completion endpoint and parse its responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    get_json_object,
    lit,
    struct,
    to_json,
    when,
)

from answerloom.functions.expressions import let
from answerloom.functions.json_text import is_json, get_variant_kind, parse_strict_json


def request_body(
    prompt: Column, model: str, max_tokens: int, temperature: float
) -> Column:
    """Build the request body for a prompt. It contains no API key, so it is safe to persist and log."""
    return to_json(
        struct(
            lit(model).alias("model"),
            prompt.alias("prompt"),
            lit(max_tokens).alias("max_tokens"),
            lit(temperature).alias("temperature"),
        )
    )


def is_http_error(status_code: Column) -> Column:
    return status_code.between(400, 599)


def extract_first_completion(status_code: Column, body: Column) -> Column:
    """Return the string at ``choices[0].text`` of a successful response, even if empty; otherwise null."""
    first_choice = get(
        parse_strict_json(body, "struct<choices: array<struct<text: variant>>>")[
            "value"
        ]["choices"],
        0,
    )
    # Fall back to parsing the first choice on its own, in case a later choice is not an object.
    raw_choice = get(
        parse_strict_json(body, "struct<choices: array<string>>")["value"]["choices"], 0
    )
    has_text = get_json_object(body, "$.choices[0].text").isNotNull()
    text = coalesce(
        first_choice["text"],
        when(
            has_text,
            parse_strict_json(raw_choice, "struct<text: variant>")["value"]["text"],
        ),
    )
    completion = let(
        text,
        lambda value: when(get_variant_kind(value) == "string", value.cast("string")),
    )
    return when(~is_http_error(status_code), completion)


def classify_response(status_code: Column, body: Column, completion: Column) -> Column:
    """Return ``ok``, or the reason :func:`extract_first_completion` returned null.

    The possible reasons are ``timeout``, ``http_error``, ``bad_json`` and ``no_text``.
    """
    return (
        when(completion.isNotNull(), "ok")
        .when(status_code.isNull(), "timeout")
        .when(is_http_error(status_code), "http_error")
        .when(is_json(body), "no_text")
        .otherwise("bad_json")
    )
