"""Write DataFrames as JSON Lines, CSV, Parquet or JSON arrays, and read them back.

Spark's defaults would trim whitespace, drop null fields and write ``NaN`` into JSON. The files written here
preserve strings exactly and can be read by any standard tool:

* JSON keeps null fields. Dates and timestamps are epoch milliseconds; NaN and infinities are null.
* CSV has a header in every file and escapes quotes by doubling them. Nested values are serialized as JSON.
  Null, the empty string and NaN are all written as an empty field.
* With the ``json`` format, every file is one array of records; see :mod:`answerloom.sinks.json_arrays`.
"""

import json
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    isnan,
    lit,
    nullif,
    replace,
    struct,
    to_json,
    transform,
    transform_values,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from answerloom.columns import column, quoted, spelling
from answerloom.functions import json_values
from answerloom.functions.expressions import let
from answerloom.functions.json_text import is_json
from answerloom.functions.json_values import JSON_MEMBERS_TYPE, RAW_JSON_TYPE
from answerloom.functions.text import LOSSLESS_JSON_OPTIONS, as_text
from answerloom.functions.times import TIME_TYPES, from_epoch_millis, to_epoch_millis
from answerloom.sinks.json_arrays import extract_array_records, write_json_arrays
from answerloom.storage.filesystem import literal_path

# Listed in lookup order, which applies when an output's format is not specified.
FORMATS = ("jsonl", "csv", "parquet", "json")

STANDARD_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# Writer options per compression codec. At its default level, gzip would dominate a job's runtime.
_COMPRESSION_OPTIONS = {
    None: {},
    "gzip": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
}

_NESTED_TYPES = (ArrayType, MapType, StructType)
_JSON_INCOMPATIBLE_TYPES = (*TIME_TYPES, DoubleType, FloatType)
_ALREADY_JSON = (RAW_JSON_TYPE, JSON_MEMBERS_TYPE)
_PARTITION_COLUMN = "answerloom_output"


def check_format(output_format: str) -> None:
    if output_format not in FORMATS:
        raise ValueError(
            f"output_format is {output_format!r}, but must be one of {', '.join(FORMATS)}"
        )


def check_compression(compression: str | None) -> None:
    if compression not in list(_COMPRESSION_OPTIONS):
        raise ValueError(
            f"compression is {compression!r}, but must be gzip or left out"
        )


def write_records(
    df: DataFrame,
    path: str,
    output_format: str,
    split_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write part files to a new folder, partitioned into one subfolder per value of ``split_by`` if given."""
    check_format(output_format)
    schema = StructType([field for field in df.schema if field.name != split_by])
    if "json" not in output_format and common_columns(schema) != schema:
        raise ValueError(
            "rows that each have columns of their own can only be saved as jsonl or json"
        )
    partition_columns = [] if split_by is None else [_PARTITION_COLUMN]
    if partition_columns:
        df = df.withColumnRenamed(split_by, _PARTITION_COLUMN).select(
            *map(quoted, schema.names), _PARTITION_COLUMN
        )
    codec_options = _COMPRESSION_OPTIONS[compression]
    if output_format == "parquet":
        df.write.partitionBy(*partition_columns).options(**codec_options).parquet(path)
    elif output_format == "csv":
        csv_df = _convert_columns(df, schema, _is_non_string, _to_csv_field).toDF(
            *map(spelling, schema), *partition_columns
        )
        # Quote single-column output: an unquoted empty field would be a blank line, which readers skip.
        csv_df.write.partitionBy(*partition_columns).options(
            **STANDARD_CSV_OPTIONS, **codec_options
        ).csv(path, quoteAll=len(schema) == 1)
    elif output_format == "json":
        write_json_arrays(
            _to_json_lines(df, schema, partition_columns), path, **codec_options
        )
    elif _supports_native_json(schema):
        json_df = _convert_columns(df, schema, _needs_json_conversion, _to_json_value)
        json_df.write.partitionBy(*partition_columns).options(
            **LOSSLESS_JSON_OPTIONS, **codec_options
        ).json(path)
    else:
        _to_json_lines(df, schema, partition_columns).write.partitionBy(
            *partition_columns
        ).options(**codec_options).text(path)


def read_records(
    spark: SparkSession, paths: Sequence[str], output_format: str, schema: StructType
) -> DataFrame:
    """Read files that :func:`write_records` wrote with the given schema, restoring the original types."""
    check_format(output_format)
    reader = spark.read.options(recursiveFileLookup=True, mode="FAILFAST")
    paths = list(map(literal_path, paths))
    if output_format == "parquet":
        return reader.schema(schema).parquet(*paths)
    if output_format == "csv":
        string_schema = StructType(
            [
                StructField(field.name, StringType(), metadata=field.metadata)
                for field in schema
            ]
        )
        return _convert_columns(
            reader.options(**STANDARD_CSV_OPTIONS).csv(paths, string_schema),
            schema,
            _is_non_string,
            from_csv_field,
        )
    if output_format == "jsonl" and _supports_native_json(schema):
        return _restore_time_columns(
            reader.json(paths, _replace_leaf_types(schema, TIME_TYPES, LongType())),
            schema,
        )
    return parse_json_lines(reader.text(paths), output_format, schema)


def to_named_lines(df: DataFrame, name_column: str) -> DataFrame:
    """Serialize each row to a JSON line as :func:`write_records` would, with ``name_column`` as a separate column."""
    return _to_json_lines(
        df.withColumnRenamed(name_column, _PARTITION_COLUMN),
        df.drop(name_column).schema,
        [_PARTITION_COLUMN],
    )


def parse_json_lines(
    lines_df: DataFrame, output_format: str, schema: StructType
) -> DataFrame:
    """Parse records like :func:`read_records`, from a DataFrame with one ``json`` or ``jsonl`` line per ``value``."""
    raw_json_keys = {
        field.name: spelling(field)
        for field in schema
        if field.dataType == RAW_JSON_TYPE
    }
    storage_schema = _replace_leaf_types(schema, TIME_TYPES, LongType())
    for name in raw_json_keys:
        storage_schema[name].dataType = StringType()
    lines_df = extract_array_records(lines_df) if output_format == "json" else lines_df
    json_schema = StructType(
        [StructField(spelling(field), field.dataType) for field in storage_schema]
    )
    record = from_json("value", json_schema, {"mode": "FAILFAST"}).cast(storage_schema)
    raw_fields = json_values.parse_object_fields(
        col("__line"), list(raw_json_keys.values())
    )
    raw_columns = {
        name: json_values.cast_json_value(raw_fields[key], RAW_JSON_TYPE)
        for name, key in raw_json_keys.items()
    }
    records_df = lines_df.select(
        col("value").alias("__line"), inline(array(record))
    ).select(
        *(
            raw_columns.get(field.name, column(field.name)).alias(
                field.name, metadata=field.metadata
            )
            for field in schema
        )
    )
    return _restore_time_columns(records_df, schema)


def scan_without_columns(
    spark: SparkSession, paths: Sequence[str], output_format: str
) -> DataFrame:
    """Scan files of any schema, returning one row per record with only its source ``file`` URI."""
    reader = spark.read.options(recursiveFileLookup=True).schema("unused string")
    file_format, options = {
        "jsonl": ("json", {}),
        "csv": ("csv", STANDARD_CSV_OPTIONS),
        "parquet": ("parquet", {}),
        "json": ("json", {"multiLine": "true"}),
    }[output_format]
    records_df = reader.options(**options).load(
        list(map(literal_path, paths)), file_format
    )
    return records_df.select(col("_metadata.file_path").alias("file"))


def common_columns(schema: StructType) -> StructType:
    """Return the columns shared by all rows, excluding any ``JSON_MEMBERS_TYPE`` fields."""
    return StructType(
        [field for field in schema if field.dataType != JSON_MEMBERS_TYPE]
    )


def _to_json_lines(
    df: DataFrame, schema: StructType, partition_columns: Sequence[str]
) -> DataFrame:
    """Serialize each row to a JSON object. Columns that already contain JSON are embedded verbatim."""
    members = []
    for is_serialized, fields in groupby(
        schema, lambda field: field.dataType in _ALREADY_JSON
    ):
        if is_serialized:
            members += map(_to_json_members, fields)
        else:
            record = struct(
                *(column(field.name).alias(spelling(field)) for field in fields)
            )
            members.append(
                let(
                    to_json(record, LOSSLESS_JSON_OPTIONS), json_values.without_brackets
                )
            )
    line = concat(lit("{"), concat_ws(",", *members), lit("}"))
    return _convert_columns(df, schema, _needs_json_conversion, _to_json_value).select(
        line.alias("line"), *partition_columns
    )


def _to_json_members(field: StructField) -> Column:
    json_text = column(field.name)[field.dataType.names[0]]
    if field.dataType == JSON_MEMBERS_TYPE:
        return nullif(json_text, lit(""))
    return concat(
        lit(json.dumps(spelling(field), ensure_ascii=False) + ":"),
        coalesce(json_text, lit("null")),
    )


def _supports_native_json(schema: StructType) -> bool:
    """Return whether Spark's built-in JSON reader and writer can handle the schema.

    They reject names that differ only in case, and cannot pass raw JSON through.
    """
    return all(
        spelling(field) == field.name and field.dataType not in _ALREADY_JSON
        for field in schema
    )


def _convert_columns(
    df: DataFrame,
    schema: StructType,
    needs_conversion: Callable[[DataType], bool],
    convert: Callable[[Column, DataType], Column],
) -> DataFrame:
    """Apply ``convert`` to the columns whose type in ``schema`` satisfies ``needs_conversion``."""
    converted = {
        field.name: convert(column(field.name), field.dataType).alias(
            field.name, metadata=field.metadata
        )
        for field in schema
        if needs_conversion(field.dataType)
    }
    return (
        df.select(*(converted.get(name, quoted(name)) for name in df.columns))
        if converted
        else df
    )


def _restore_time_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return _convert_columns(
        df,
        schema,
        lambda data_type: _contains_type(data_type, TIME_TYPES),
        _from_json_value,
    )


def _is_non_string(data_type: DataType) -> bool:
    return not isinstance(data_type, StringType)


def _needs_json_conversion(data_type: DataType) -> bool:
    return _contains_type(data_type, _JSON_INCOMPATIBLE_TYPES)


def _to_csv_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(
            ~isnan(value), replace(value.cast("string"), lit("Infinity"), lit("inf"))
        )
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return as_text(value, data_type)


def from_csv_field(field: Column, data_type: DataType) -> Column:
    """Deserialize a field produced by the CSV writer, returning null if it is not a valid ``data_type`` value."""
    if data_type == RAW_JSON_TYPE:
        json_text = when(field.isNull() | is_json(field), field).otherwise(
            json_values.scalar_to_json(field)
        )
        return json_values.wrap_raw_json(json_text)
    if isinstance(data_type, _NESTED_TYPES):
        return from_json(field, data_type)
    if isinstance(data_type, BinaryType):
        return unhex(field)
    return (
        field
        if isinstance(data_type, (StringType, NullType, VariantType))
        else field.try_cast(data_type)
    )


def _to_json_value(value: Column, data_type: DataType) -> Column:
    def convert(leaf: Column, leaf_type: DataType) -> Column:
        if isinstance(leaf_type, TIME_TYPES):
            return to_epoch_millis(leaf, leaf_type)
        return when(F.abs(leaf) < float("inf"), leaf)

    return _map_leaves(value, data_type, _JSON_INCOMPATIBLE_TYPES, convert)


def _from_json_value(value: Column, data_type: DataType) -> Column:
    return _map_leaves(value, data_type, TIME_TYPES, from_epoch_millis)


def _map_leaves(
    value: Column,
    data_type: DataType,
    leaf_types: tuple,
    convert: Callable[[Column, DataType], Column],
) -> Column:
    """Recursively apply ``convert`` to every value whose type is in ``leaf_types``."""
    if isinstance(data_type, leaf_types):
        return convert(value, data_type)
    if not _contains_type(data_type, leaf_types):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda item: _map_leaves(item, data_type.elementType, leaf_types, convert),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value,
            lambda _, item: _map_leaves(item, data_type.valueType, leaf_types, convert),
        )
    fields = (
        _map_leaves(value[field.name], field.dataType, leaf_types, convert).alias(
            field.name
        )
        for field in data_type
    )
    return when(value.isNotNull(), struct(*fields))


def _contains_type(data_type: DataType, leaf_types: tuple) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_type(data_type.elementType, leaf_types)
    if isinstance(data_type, MapType):
        return _contains_type(data_type.valueType, leaf_types)
    if isinstance(data_type, StructType):
        return any(_contains_type(field.dataType, leaf_types) for field in data_type)
    return isinstance(data_type, leaf_types)


def _replace_leaf_types(
    data_type: DataType, leaf_types: tuple, replacement: DataType
) -> DataType:
    """Return a fully nullable version of ``data_type`` with ``replacement`` substituted for the ``leaf_types``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _replace_leaf_types(data_type.elementType, leaf_types, replacement)
        )
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType,
            _replace_leaf_types(data_type.valueType, leaf_types, replacement),
        )
    if isinstance(data_type, StructType):
        new_types = (
            _replace_leaf_types(field.dataType, leaf_types, replacement)
            for field in data_type
        )
        return StructType(
            [
                StructField(field.name, new_type, metadata=field.metadata)
                for field, new_type in zip(data_type, new_types)
            ]
        )
    return replacement if isinstance(data_type, leaf_types) else data_type
