"""Parse CSV text into records and fields, and infer field types.

Fields are comma-delimited, records end with LF, CRLF or CR, and empty lines are skipped. A field that starts with
a double quote extends to its closing quote; embedded quotes are escaped by doubling. Backslashes and spaces
are treated literally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from answerloom.functions.expressions import constant, let
from answerloom.functions.json_values import scalar_to_json

# Values read as null, whether quoted or not. These match the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
CLOSED_FIELDS_PATTERN = rf"{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+"

# Bit flags for a field's candidate types. A column's candidates are the intersection across all of its fields.
_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4


def strip_bom(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split text into records without line terminators. An unclosed quote extends to the end of the text."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted field. It must start at a field boundary."""
    return ~text.rlike(rf"\A{CLOSED_FIELDS_PATTERN}\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"({_UNQUOTED_CONTENT})', group)
        for group in (1, 2)
    )
    quote, escaped_quote = lit('"'), lit('""')
    # Skip the regex when the field ends with its closing quote. Slicing bytes also avoids counting characters.
    inner_text = substr(field.cast("binary"), lit(2), octet_length(field) - 2).cast(
        "string"
    )
    is_fully_quoted = field.endswith(quote) & ~replace(
        inner_text, escaped_quote
    ).contains(quote)
    return (
        when(~field.startswith(quote), field)
        .when(is_fully_quoted, replace(inner_text, escaped_quote, quote))
        .otherwise(concat(replace(quoted_text, escaped_quote, quote), suffix))
    )


def deduplicate_column_names(header: Column) -> Column:
    """Make the column names in a header unique, following pandas conventions.

    An empty name becomes ``Unnamed: <index>``. A duplicate gets the first unused suffix of ``.1``, ``.2``, ...
    """

    def append_unique_name(names: Column, name: Column) -> Column:
        base_name = when(name == "", concat(lit("Unnamed: "), size(names))).otherwise(
            name
        )
        suffixed_names = transform(
            sequence(lit(1), size(header)),
            lambda suffix: concat_ws(".", base_name, suffix),
        )
        unused_names = array_except(
            array_prepend(suffixed_names, base_name), concat(header, names)
        )
        return array_append(
            names,
            when((name == "") | array_contains(names, name), unused_names[0]).otherwise(
                name
            ),
        )

    is_valid_header = size(array_distinct(array_append(header, ""))) > size(header)
    return when(is_valid_header, header).otherwise(
        aggregate(header, array().cast("array<string>"), append_unique_name)
    )


def is_null_token(field: Column, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    return array_contains(constant(null_tokens, "array<string>"), field)


def null_if_token(field: Column, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    return when(~is_null_token(field, null_tokens), field)


def candidate_type_mask(field: Column) -> Column:
    """Return a bitmask of the field's candidate types, to aggregate with ``bit_and``. Null input returns null."""
    return (
        when(
            field.rlike(r"\A[+-]?[0-9]++\z") & field.try_cast("bigint").isNotNull(),
            _BIGINT | _DOUBLE,
        )
        .when(
            field.rlike(
                r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|inf)\z"
            ),
            _DOUBLE,
        )
        .when(field.rlike(r"\A(?i:true|false)\z"), _BOOLEAN)
        .when(field.isNotNull(), 0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a :func:`candidate_type_mask`. An all-null column is ``double``."""
    return (
        when(type_mask.bitwiseAND(_BIGINT) != 0, "bigint")
        .when(type_mask.isNull() | (type_mask == _DOUBLE), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def is_castable(field: Column, type_name: str) -> Column:
    """Check whether a field is a valid value of ``type_name``: ``bigint``, ``double`` or ``boolean``."""
    return (
        candidate_type_mask(field).bitwiseAND(
            {"bigint": _BIGINT, "double": _DOUBLE, "boolean": _BOOLEAN}[type_name]
        )
        != 0
    )


def field_to_json(field: Column, type_name: Column) -> Column:
    """Serialize a field to JSON using its column's :func:`narrowest_type`, which can vary by row."""
    finite_text = let(
        field.try_cast("double"),
        lambda number: when(F.abs(number) < float("inf"), number.cast("string")),
    )
    json_text = (
        when(type_name == "string", scalar_to_json(field))
        .when(type_name == "bigint", field.try_cast("bigint").cast("string"))
        .when(type_name == "double", finite_text)
        .otherwise(lower(field))
    )
    return coalesce(json_text, lit("null"))
