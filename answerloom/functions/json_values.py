"""Parse JSON records and values while preserving their original representation.

A record is stored as a *field map* from key to value, in source order. Each value has a ``kind`` and a ``text``,
which is the unquoted content for strings and compact JSON for other kinds. Both are null for a JSON null.

Parsing runs in Python because Spark's built-in readers sort nested keys, reformat numbers such as ``1.0`` and
``-0.0`` or cannot distinguish ``1`` from ``"1"``, and whether they accept duplicate keys depends on the session.
Here, a duplicate key at any depth keeps the position of its first occurrence and the value of its last.
"""

import json
from collections.abc import Callable, Collection
from json.encoder import encode_basestring
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    forall,
    length,
    lit,
    struct,
    substr,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from answerloom.functions.expressions import let
from answerloom.functions.json_text import get_variant_kind

FIELD_MAP_TYPE = MapType(
    StringType(), StructType().add("kind", StringType()).add("text", StringType())
)

# Column type for nested or mixed-type values. It stores their JSON, which is written out verbatim.
RAW_JSON_TYPE = StructType().add("__json", StringType())
# Column type that packs a set of columns that varies by row. It stores JSON object members such as ``"a":1,"b":2``.
JSON_MEMBERS_TYPE = StructType().add("__members", StringType())

_LITERALS = {None: "null", True: "true", False: "false"}


class _IntegerLiteral(str):
    """Source text of a number with no decimal point or exponent."""


class _DecimalLiteral(str):
    """Source text of a number with a decimal point or exponent."""


_KIND_BY_PYTHON_TYPE = {
    str: "string",
    _DecimalLiteral: "double",
    bool: "boolean",
    list: "array",
    dict: "struct",
}


def make_strict_decoder() -> json.JSONDecoder:
    """Create a JSON decoder that preserves the source text of numbers and rejects ``NaN`` and ``Infinity``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(
        parse_int=_IntegerLiteral,
        parse_float=_DecimalLiteral,
        parse_constant=reject_constant,
    )


def make_strict_parser() -> Callable[[bytes], Any]:
    """Create a parser that raises ``ValueError`` unless its input is exactly one strict JSON value in UTF-8."""
    decoder = make_strict_decoder()
    return lambda raw: decoder.decode(raw.decode())


def to_field_entries(record: dict) -> list[tuple]:
    """Convert a parsed object to ``FIELD_MAP_TYPE`` entries. Lone surrogates are invalid in UTF-8 and become ``?``."""
    return [
        (key.encode(errors="replace"), _describe(value))
        for key, value in record.items()
    ]


def _describe(value: Any) -> tuple[str | None, bytes | None]:
    if value is None:
        return None, None
    kind = _KIND_BY_PYTHON_TYPE.get(type(value)) or (
        "bigint" if len(value) < 21 and -(2**63) <= int(value) < 2**63 else "double"
    )
    return kind, (value if isinstance(value, str) else _to_compact_json(value)).encode(
        errors="replace"
    )


def _to_compact_json(value: Any) -> str:
    if type(value) is str:
        return encode_basestring(value)
    if type(value) is list:
        return f"[{','.join(map(_to_compact_json, value))}]"
    if type(value) is dict:
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring(key)}:{_to_compact_json(item)}"
                    for key, item in value.items()
                ]
            )
            + "}"
        )
    return _LITERALS.get(value, value)


def parse_object_fields(text: Column, keys: Collection[str] | None = None) -> Column:
    """Parse ``text`` into a field map, optionally restricted to ``keys``.

    Returns null unless ``text`` is exactly one strict JSON object.
    """
    arrow_type = to_arrow_type(FIELD_MAP_TYPE)

    def parse_record(
        parse: Callable[[bytes], Any], raw: bytes | None
    ) -> list[tuple] | None:
        try:
            record = parse(raw or b"")
            if isinstance(record, dict):
                return to_field_entries(
                    record
                    if keys is None
                    else {key: record[key] for key in keys if key in record}
                )
        except (ValueError, RecursionError):
            pass
        return None

    @arrow_udf(FIELD_MAP_TYPE)
    def read_objects(texts: pa.Array) -> pa.Array:
        parse = make_strict_parser()
        return pa.array(
            [parse_record(parse, raw) for raw in texts.to_pylist()], arrow_type
        )

    return read_objects(text.cast("binary"))


def cast_fields(fields: Column, schema: StructType) -> Column:
    """Cast the fields in ``schema`` to a struct of ``value0``, ``value1``, etc. Type mismatches become null."""
    values = (
        cast_json_value(fields[field.name], field.dataType).alias(f"value{i}")
        for i, field in enumerate(schema)
    )
    return when(fields.isNotNull(), struct(*values))


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a value to ``data_type``, returning null on a type mismatch. Strings are never coerced to numbers.

    Any value can be cast to ``RAW_JSON_TYPE``, or to a string, which returns its ``text``.
    """
    kind, text = value["kind"], value["text"]
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (NumericType, BooleanType)):
        return when(kind.isin(_compatible_kinds(data_type)), text.try_cast(data_type))
    json_text = when(kind == "string", scalar_to_json(text)).otherwise(text)
    if data_type == RAW_JSON_TYPE:
        return wrap_raw_json(json_text)
    return let(
        try_parse_json(json_text),
        lambda parsed: when(
            _matches_type(parsed, data_type), parsed.try_cast(data_type)
        ),
    )


def scalar_to_json(value: Column) -> Column:
    """Serialize a scalar, including null, to JSON."""
    return let(to_json(array(value)), without_brackets)


def without_brackets(written: Column) -> Column:
    return substr(written, lit(2), length(written) - 2)


def wrap_raw_json(written: Column) -> Column:
    """Wrap JSON text in a ``RAW_JSON_TYPE`` struct."""
    return when(written.isNotNull(), struct(written).cast(RAW_JSON_TYPE))


def raw_json_text(value: Column) -> Column:
    """Return the text of a ``RAW_JSON_TYPE`` value: unquoted content for strings, JSON for other kinds."""
    json_text = value["__json"]
    return when(
        json_text.startswith('"'), try_parse_json(json_text).cast("string")
    ).otherwise(json_text)


def _compatible_kinds(data_type: DataType) -> list[str]:
    kinds_by_type = (
        (IntegralType, ["bigint"]),
        (NumericType, ["bigint", "double"]),
        (BooleanType, ["boolean"]),
        (StringType, ["string"]),
        (StructType, ["struct"]),
    )
    return next(
        (
            kinds
            for spark_type, kinds in kinds_by_type
            if isinstance(data_type, spark_type)
        ),
        [],
    )


def _matches_type(variant: Column, data_type: DataType) -> Column:
    """Check whether a variant's kind is compatible with ``data_type``. Null input returns null."""
    if isinstance(data_type, ArrayType):
        items = variant.try_cast("array<variant>")
        return forall(
            items,
            lambda item: coalesce(
                _matches_type(item, data_type.elementType), lit(True)
            ),
        )
    kinds = _compatible_kinds(data_type)
    return get_variant_kind(variant).isin(kinds) if kinds else lit(True)
