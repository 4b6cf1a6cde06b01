"""Union datasets with different schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
)

from answerloom.columns import (
    ROW_ID,
    ROW_ORDER,
    column,
    data_fields,
    alias_with_unique_names,
    spelling,
)
from answerloom.functions.text import as_text


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with row ids in the given order, keeping every row.

    Columns are matched by exact name, ordered by first appearance, and filled with null where missing.
    Columns with conflicting types are widened to a common numeric type, or else converted to strings.
    """
    schemas = [{spelling(field): field for field in data_fields(df)} for df in dfs]
    names = dict.fromkeys(name for schema in schemas for name in schema)
    types = {
        name: _common_type(
            [schema[name].dataType for schema in schemas if name in schema]
        )
        for name in names
    }
    order_types = [df.schema[ROW_ORDER].dataType.simpleString() for df in dfs]

    def align_schema(index: int) -> DataFrame:
        aligned_cols = {
            name: _cast_field(schemas[index].get(name), data_type)
            for name, data_type in types.items()
        }
        # Inputs may have different sort key types, so each type gets its own struct field.
        order_fields = [
            (
                col(ROW_ORDER) if ddl == order_types[index] else lit(None).cast(ddl)
            ).alias(f"order{i}")
            for i, ddl in enumerate(dict.fromkeys(order_types))
        ]
        return dfs[index].select(
            *alias_with_unique_names(aligned_cols),
            concat(lit(f"{index}:"), ROW_ID).alias(ROW_ID),
            struct(lit(index).alias("table_no"), *order_fields).alias(ROW_ORDER),
        )

    return reduce(DataFrame.union, map(align_schema, range(len(dfs))))


def _common_type(types: list[DataType]) -> DataType:
    known_types = [
        data_type for data_type in types if not isinstance(data_type, NullType)
    ]
    if known_types and all(
        data_type.simpleString() == known_types[0].simpleString()
        for data_type in known_types
    ):
        return ArrayType(known_types[0]).toNullable().elementType
    if known_types and all(
        isinstance(data_type, IntegralType) for data_type in known_types
    ):
        return LongType()
    if known_types and all(
        isinstance(data_type, (IntegralType, FloatType, DoubleType))
        for data_type in known_types
    ):
        return DoubleType()
    return StringType()


def _cast_field(field: StructField | None, data_type: DataType) -> Column:
    if field is None:
        return lit(None).cast(data_type)
    if isinstance(data_type, StringType):
        return as_text(column(field.name), field.dataType)
    return column(field.name).cast(data_type)
