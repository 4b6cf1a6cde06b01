"""Convert values of any type to text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from answerloom.functions.json_values import RAW_JSON_TYPE, raw_json_text

# Placeholders for null values in prompts. CSV sources use a different one.
NULL_TEXT = "None"
CSV_NULL_TEXT = "nan"

LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def as_text(value: Column, data_type: DataType) -> Column:
    """Format scalars as Python does, and arrays, structs and maps as JSON. Nulls are preserved."""
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, FloatType):
        # Cast via string so that 0.1 does not widen to 0.10000000149011612.
        return as_text(value.cast("string").cast("double"), DoubleType())
    if isinstance(data_type, DoubleType):
        return arrow_udf(_format_floats, StringType())(value)
    if data_type == RAW_JSON_TYPE:
        return raw_json_text(value)
    if isinstance(data_type, (ArrayType, StructType, MapType)):
        return to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def _format_floats(numbers: pa.Array) -> pa.Array:
    # The JVM does not always produce the shortest round-trip representation of a double.
    return pa.array(
        [None if number is None else repr(number) for number in numbers.to_pylist()],
        pa.string(),
    )


def as_prompt_text(
    value: Column, data_type: DataType, null_text: str = NULL_TEXT
) -> Column:
    """Apply :func:`as_text` and replace nulls with ``null_text``, so that every row gets a prompt."""
    return coalesce(as_text(value, data_type), lit(null_text))
