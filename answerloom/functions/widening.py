"""Schema merging and type widening for columns whose type has changed, without losing fields or precision."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from answerloom.functions.text import as_text

_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOAT_TYPES = (FloatType(), DoubleType())
_MAX_PRECISION = 38


class TypeConflictError(ValueError):
    """Raised when a column has incompatible types across files."""

    def __init__(self, name: str, left: DataType, right: DataType):
        details = (
            f"{left.simpleString()} in some files and {right.simpleString()} in others"
        )
        super().__init__(f"the column {name!r} is {details}, and no type holds both")


def merge_schemas(schemas: list[StructType]) -> StructType:
    """Merge columns and nested fields by exact name, in first-seen order, widening each to a common type.

    Integers and decimals widen to a larger integer or decimal, integers with floating-point types to ``double``,
    dates with ``timestamp_ntz`` to ``timestamp_ntz``, and strings with other non-binary scalars to ``string``.
    Any other combination raises :class:`TypeConflictError`.
    """
    return reduce(
        lambda merged, schema: _merge_types(merged, schema, ""), schemas
    ).toNullable()


def widen(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    name: str,
    in_lambda: bool = False,
) -> Column:
    """Cast a value to its type from :func:`merge_schemas`. Fail the job if an integer loses precision as a double."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, NullType):
        return lit(None).cast(target_type)
    if isinstance(target_type, StructType):
        fields = (
            _widen_field(value, source_type, field, name, in_lambda).alias(field.name)
            for field in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: widen(
                item, source_type.elementType, target_type.elementType, name, True
            ),
        )
    if isinstance(target_type, MapType):
        rekeyed = transform_keys(
            value,
            lambda key, _: widen(
                key, source_type.keyType, target_type.keyType, name, True
            ),
        )
        return transform_values(
            rekeyed,
            lambda _, item: widen(
                item, source_type.valueType, target_type.valueType, name, True
            ),
        )
    # Spark cannot call a Python UDF inside a lambda, so floating-point values use JVM formatting there.
    if isinstance(target_type, StringType) and not (
        in_lambda and source_type in _FLOAT_TYPES
    ):
        return as_text(value, source_type)
    if (source_type, target_type) == (LongType(), DoubleType()):
        loses_precision = ~value.cast(target_type).try_cast(source_type).eqNullSafe(
            value
        ) | (value == 2**63 - 1)
        message = concat(
            lit(f"the column {name!r} is double in other files, which would round "),
            value,
        )
        return when(loses_precision, raise_error(message)).otherwise(
            value.cast(target_type)
        )
    return value.cast(target_type)


def _widen_field(
    record: Column,
    source_type: StructType,
    field: StructField,
    name: str,
    in_lambda: bool,
) -> Column:
    if field.name not in source_type.names:
        return lit(None).cast(field.dataType)
    return widen(
        record[field.name],
        source_type[field.name].dataType,
        field.dataType,
        f"{name}.{field.name}",
        in_lambda,
    )


def _merge_types(left: DataType, right: DataType, name: str) -> DataType:
    match left, right:
        case (NullType(), other_type) | (other_type, NullType()):
            return other_type
        case StructType(), StructType():
            merged_fields: dict[str, StructField] = {}
            for field in (*left, *right):
                existing = merged_fields.setdefault(field.name, field)
                merged_type = _merge_types(
                    existing.dataType,
                    field.dataType,
                    f"{name}.{field.name}".removeprefix("."),
                )
                merged_fields[field.name] = StructField(
                    field.name, merged_type, metadata=existing.metadata
                )
            return StructType(list(merged_fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(_merge_types(left.elementType, right.elementType, name))
        case MapType(), MapType():
            return MapType(
                _merge_types(left.keyType, right.keyType, name),
                _merge_types(left.valueType, right.valueType, name),
            )
        case AtomicType(), AtomicType() if merged_type := _merge_scalar_types(
            {left, right}
        ):
            return merged_type
    raise TypeConflictError(name, left, right)


def _merge_scalar_types(types: set[DataType]) -> DataType | None:
    if len(types) == 1:
        return next(iter(types))
    if types <= _INTEGER_PRECISION.keys():
        return max(types, key=_INTEGER_PRECISION.get)
    if types <= {*_INTEGER_PRECISION, *_FLOAT_TYPES}:
        return DoubleType()
    if all(
        dtype in _INTEGER_PRECISION or isinstance(dtype, DecimalType) for dtype in types
    ):
        decimal_types = [
            (
                DecimalType(_INTEGER_PRECISION[dtype])
                if dtype in _INTEGER_PRECISION
                else dtype
            )
            for dtype in types
        ]
        scale = max(dtype.scale for dtype in decimal_types)
        precision = (
            max(dtype.precision - dtype.scale for dtype in decimal_types) + scale
        )
        return DecimalType(precision, scale) if precision <= _MAX_PRECISION else None
    if types == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    return StringType() if StringType() in types and BinaryType() not in types else None
