"""Convert JSON records from any source to typed columns.

Each record has a ``fields`` column that holds all of the object's fields or, if a schema was declared, its
typed values. See :mod:`answerloom.functions.json_values`.
"""

import re
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    map_keys,
    map_values,
    posexplode,
    schema_of_variant_agg,
    size,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import NullType, StructType

from answerloom.columns import (
    ROW_ID,
    ROW_ORDER,
    column,
    alias_with_unique_names,
    quoted,
    spelling,
)
from answerloom.functions.json_values import (
    RAW_JSON_TYPE,
    cast_json_value,
    raw_json_text,
)
from answerloom.operators.identity import assign_row_ids
from answerloom.sources.source import collect_columns


def describe_columns(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per top-level key, with its type inferred from all of its values.

    ``column_type`` is the values' common type, ``double`` for a mix of integers and decimals,
    ``mixed`` for any other combination, and ``void`` if all are null. ``n_present`` counts the records with the
    key and ``n_null`` those where it is null. ``first_seen`` sorts the keys by first appearance.
    """
    *leading_sort_keys, last_sort_key = order_by
    # There are few distinct record schemas, so aggregate by schema before exploding the keys.
    schema_counts = records.groupBy(
        *leading_sort_keys,
        map_keys("fields").alias("column_name"),
        map_values("fields")["kind"].alias("kind"),
    ).agg(count("*").alias("n"), F.min(last_sort_key).alias(last_sort_key))
    keys = schema_counts.select(
        *order_by,
        "n",
        posexplode(arrays_zip("column_name", "kind")).alias("place", "key"),
    )
    value_types = array_sort(collect_set("key.kind"))
    column_type = (
        when(size(value_types) <= 1, coalesce(get(value_types, 0), lit("void")))
        .when(value_types == lit(["bigint", "double"]), "double")
        .otherwise("mixed")
    )
    return keys.groupBy("key.column_name").agg(
        column_type.alias("column_type"),
        F.sum("n").alias("n_present"),
        F.sum(when(col("key.kind").isNull(), col("n")).otherwise(0)).alias("n_null"),
        F.min(struct(*order_by, "place")).alias("first_seen"),
    )


def to_columns(
    records: DataFrame,
    id_columns: Sequence[str],
    schema: StructType | None,
    text_column: str | None = None,
    keep: Sequence[str] = (),
    exact_numbers: bool = True,
) -> DataFrame:
    """Expand ``fields`` into typed columns, retain the ``keep`` columns and assign row ids.

    Rows with a null id only contribute column names. Without a schema, every key becomes a column, in order of first
    appearance. Nested and mixed columns use ``RAW_JSON_TYPE`` so that they round-trip unchanged. With
    ``exact_numbers``, so do columns that would lose precision as ``double``, and a ``text_column`` containing any
    decimal number, where ``1`` and ``1.0`` must remain distinct. A dataset without keys has only its ``text_column``.
    """
    fields = col("fields")
    if schema is not None:
        exprs = {name: fields[f"value{i}"] for i, name in enumerate(schema.names)}
    else:
        inferred_types = collect_columns(
            describe_columns(records, id_columns).select(
                "column_name", "column_type", "first_seen"
            )
        )
        double_columns = {
            name
            for name, dtype in inferred_types
            if dtype == "double" and exact_numbers
        }
        raw_columns = double_columns & {text_column} | _find_lossy_columns(
            records, double_columns - {text_column}
        )
        exprs = {
            name: _cast_to_inferred_type(
                fields[name], "mixed" if name in raw_columns else dtype
            )
            for name, dtype in inferred_types
        }
        if not exprs and text_column:
            exprs[text_column] = lit(None).cast("string")
    passthrough_columns = [*keep, ROW_ID, ROW_ORDER]
    return assign_row_ids(records.dropna(subset=list(id_columns)), *id_columns).select(
        *map(quoted, passthrough_columns),
        *alias_with_unique_names(exprs, taken=passthrough_columns),
    )


def _find_lossy_columns(records: DataFrame, column_names: set[str]) -> set[str]:
    """Return the subset of ``column_names`` that would lose precision if cast to double."""
    if not column_names:
        return set()

    @arrow_udf("boolean")
    def loses_precision(numbers: pa.Array) -> pa.Array:
        return pa.array(
            map(_loses_precision_as_double, numbers.to_pylist()), pa.bool_()
        )

    # Numbers with at most 15 digits and an exponent of at most two digits always round-trip.
    may_be_lossy = (length("value.text") > 15) | col("value.text").rlike(
        "[eE][+-]?[0-9]{3}"
    )
    candidates = records.select(explode("fields")).filter(
        col("key").isin(column_names) & may_be_lossy
    )
    return {
        name
        for (name,) in candidates.filter(loses_precision("value.text"))
        .select("key")
        .distinct()
        .collect()
    }


def _loses_precision_as_double(written: str | None) -> bool:
    try:
        return written is not None and Decimal(written) != Decimal(repr(float(written)))
    except (ArithmeticError, ValueError):
        return True


def _cast_to_inferred_type(value: Column, column_type: str) -> Column:
    if column_type in ("array", "struct", "mixed"):
        return cast_json_value(value, RAW_JSON_TYPE)
    return lit(None) if column_type == "void" else value["text"].try_cast(column_type)


def cast_to_parquet_types(df: DataFrame, text_column: str) -> DataFrame:
    """Cast each ``RAW_JSON_TYPE`` or void column to a standard Parquet-compatible type that fits all of its values.

    Conflicting types at any nesting level fall back to string. So does the text column, because prompts must not
    depend on the output format.
    """
    casts = {
        field.name: lit(None).cast("string")
        for field in df.schema
        if isinstance(field.dataType, NullType)
    }
    raw_fields = [field for field in df.schema if field.dataType == RAW_JSON_TYPE]
    variants = [try_parse_json(column(field.name)["__json"]) for field in raw_fields]
    variant_ddls = (
        df.agg(*map(schema_of_variant_agg, variants)).first() if raw_fields else []
    )
    for field, variant, ddl in zip(
        raw_fields, variants, map(_to_parquet_ddl, variant_ddls)
    ):
        is_text = ddl == "STRING" or spelling(field) == text_column
        casts[field.name] = (
            raw_json_text(column(field.name)) if is_text else variant.cast(ddl)
        )
    field_exprs = (
        (field, casts.get(field.name, column(field.name))) for field in df.schema
    )
    return df.select(
        *(
            expr.alias(field.name, metadata=field.metadata)
            for field, expr in field_exprs
        )
    )


def _to_parquet_ddl(variant_ddl: str) -> str:
    def replace_type(match: re.Match) -> str:
        return {"text": "STRING", "record": "STRUCT<", "number": "DOUBLE"}.get(
            match.lastgroup, match[0]
        )

    name_pattern = r"(?:`[^`]*`)+:|\w+:"
    type_pattern = r"(?P<text>OBJECT<>|VARIANT|VOID)|(?P<record>OBJECT<)|(?P<number>DECIMAL\(\d+,[1-9]\d*\))"
    return re.sub(f"{name_pattern}|{type_pattern}", replace_type, variant_ddl)
