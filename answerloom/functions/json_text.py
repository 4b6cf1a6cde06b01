"""Strict JSON parsing and validation in the JVM."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    map_values,
    schema_of_variant,
    struct,
    substring,
    try_validate_utf8,
    when,
)

from answerloom.functions.expressions import constant, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL = secrets.token_hex(6)

# Maps the first three letters of a JSON value's inferred Spark type to its kind.
_KIND_BY_TYPE_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "STR": "string",
    "ARR": "array",
    "OBJ": "struct",
}


def parse_strict_json(text: Column, ddl: str) -> Column:
    """Parse ``text`` as ``struct<value: ddl>`` if it is exactly one strict JSON value of that type; otherwise null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped between two
    sentinel keys that cannot occur in the data, and is accepted only if the parser finds nothing else between them.
    """
    prefix = lit(f'{{"slots":{{"<{_SENTINEL}":')
    suffix = lit(f',">{_SENTINEL}":null}}}}')
    wrapped = concat(prefix, try_validate_utf8(text), suffix)
    parsed = from_json(
        wrapped, f"slots map<string, {ddl}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        has_only_sentinels = map_keys(result["slots"]) == array(
            lit(f"<{_SENTINEL}"), lit(f">{_SENTINEL}")
        )
        value = get(map_values(result["slots"]), 0)
        return when(
            result["corrupt"].isNull() & has_only_sentinels,
            struct(value.alias("value")),
        )

    return let(parsed, unwrap)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value."""
    return parse_strict_json(text, "string").isNotNull()


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only JSON whitespace."""
    return ltrim(text, lit(" \t\r\n")) == ""


def get_variant_kind(variant: Column) -> Column:
    """Return a variant's kind: ``bigint``, ``double``, ``boolean``, ``string``, ``array`` or ``struct``.

    Null input returns null.
    """
    return constant(_KIND_BY_TYPE_PREFIX, "map<string, string>")[
        substring(schema_of_variant(variant), 1, 3)
    ]
