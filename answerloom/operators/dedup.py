"""Exact deduplication that keeps the first row per key with all of its columns."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    map_entries,
    row_number,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)

from answerloom.columns import ROW_ORDER, column, data_fields, find_field
from answerloom.functions.json_values import RAW_JSON_TYPE, raw_json_text
from answerloom.storage.scratch import materialize_with_count

log = logging.getLogger(__name__)

_HASH = "__key_hash"
_POSITION = "__place"
_RENDERED_TEXT = "__shown"


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str] | None = None, order_by: str = ROW_ORDER
) -> DataFrame:
    """Keep the first row for each distinct value of ``columns`` (default: all data columns except ``order_by``).

    Values are compared exactly and in full. Null equals null, NaN equals NaN and -0.0 equals 0.0.
    Spark deduplicates within each input partition before the shuffle, so even a heavily skewed key
    shuffles only one row per partition.
    """
    if columns is None:
        fields = [field for field in data_fields(df) if field.name != order_by]
    else:
        fields = [find_field(df, name) for name in columns]
    keys = [to_comparable(column(field.name), field.dataType) for field in fields]
    # Leading with a hash means the sort compares long texts only when they are almost certainly equal.
    key_window = Window.partitionBy(_HASH, *keys).orderBy(column(order_by))
    return (
        df.withColumn(_HASH, xxhash64(*keys))
        .withColumn(_POSITION, row_number().over(key_window))
        .filter(col(_POSITION) == 1)
        .drop(_HASH, _POSITION)
    )


def deduplicate_by_text(
    df: DataFrame, text_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`deduplicate_rows`, but compare rendered prompt text: ``1`` equals ``"1"``, and -0.0 is not 0.0."""
    field = find_field(df, text_column, "text_column")
    if field.dataType not in (RAW_JSON_TYPE, DoubleType(), FloatType()):
        return deduplicate_rows(df, [*within, text_column])
    text = (
        raw_json_text(column(field.name))
        if field.dataType == RAW_JSON_TYPE
        else column(field.name).cast("string")
    )
    return deduplicate_rows(
        df.withColumn(_RENDERED_TEXT, text), [*within, _RENDERED_TEXT]
    ).drop(_RENDERED_TEXT)


class DedupResult(NamedTuple):
    rows: DataFrame
    n_before: int
    n_after: int


def deduplicate(
    df: DataFrame, columns: Sequence[str] | None = None, order_by: str = ROW_ORDER
) -> DedupResult:
    """Run :func:`deduplicate_rows` eagerly and return the materialized result with before and after row counts."""
    deduplicated_df, n_after = materialize_with_count(
        deduplicate_rows(df, columns, order_by), "survivors"
    )
    result = DedupResult(deduplicated_df, df.count(), n_after)
    log.info("deduplication kept %d of %d rows", result.n_after, result.n_before)
    return result


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a type Spark can group by: maps become sorted entries and variants become JSON."""
    if _is_comparable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return array_sort(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    struct_fields = (
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*struct_fields))


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
