"""Load folders of Parquet shards whose schemas may differ.

Spark either infers a folder's schema from a single file or fails to merge schemas on any type mismatch. Here, tasks
read every footer in file name order and report only the schema changes. Shards whose common columns have matching
types share a scan, so predicate pushdown and column pruning work as usual.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import reduce
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import aggregate, col, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    NullType,
    StructField,
    StructType,
)

from answerloom.columns import (
    ROW_ID,
    ROW_ORDER,
    column,
    alias_with_unique_names,
    spelling,
)
from answerloom.functions.expressions import constant
from answerloom.functions.widening import merge_schemas, widen
from answerloom.operators.identity import assign_row_ids
from answerloom.session import create_local_dataframe, map_concurrently, task_slots
from answerloom.sources.file_table import map_files
from answerloom.sources.listing import find_files, is_accessible_from_tasks
from answerloom.sources.positions import relative_name_from_uri
from answerloom.sources.source import Source
from answerloom.sources.staging import stage_footers
from answerloom.storage.filesystem import FileSystem, literal_path, unescape_path
from answerloom.storage.task_files import TaskFiles

# A folder with more schema changes than this, in file name order, is assumed to mix datasets and is rejected.
MAX_SCHEMA_CHANGES = 100_000

_FOOTERS_PER_TASK = 2_000
_MAX_TASKS = 10_000
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_FOOTER_RUN_SCHEMA = "fingerprint string, untyped array<array<string>>"


def load_shards(
    spark: SparkSession, path: str, id_columns: Sequence[str] = ()
) -> Source:
    """Load a Parquet file, folder or glob pattern, combining the shard schemas with :func:`merge_schemas`.

    Without ``id_columns``, row IDs and order come from the shard name and row index. Shards with a corrupt footer
    are rejected. On file systems that only Spark can access, Spark's native schema merging is tried first; if that
    fails, the files are read an extra time to extract their footers.
    """
    storage = FileSystem(spark, path)
    file_name = relative_name_from_uri(spark, path, col("_metadata.file_path"))
    position_key = file_name, col("_metadata.row_index")
    if storage.is_file(unescape_path(path)):
        return Source(
            assign_row_ids(spark.read.parquet(path), *(id_columns or position_key))
        )
    if (
        not is_accessible_from_tasks(spark, path)
        and (merged_df := _try_merge_schema_scan(spark, path)) is not None
    ):
        return Source(assign_row_ids(merged_df, *(id_columns or position_key)))

    runs = _find_schema_runs(spark, path)
    run_by_fingerprint = {run.fingerprint: run for run in runs if run.fingerprint}
    if not run_by_fingerprint:
        raise FileNotFoundError(f"there is no sound Parquet file in {path}")
    schemas = map_concurrently(
        spark, lambda run: _read_run_schema(spark, run), run_by_fingerprint.values()
    )
    scan_schemas, scan_indices = _plan_shared_scans(schemas)
    scan_by_fingerprint = dict(zip(run_by_fingerprint, scan_indices, strict=True))
    scan_index = _lookup_run_value(
        file_name,
        [run.file_name for run in runs],
        [scan_by_fingerprint.get(run.fingerprint, -1) for run in runs],
    )

    merged_schema = merge_schemas(schemas)
    scans = (
        _align_to_schema(
            assign_row_ids(
                spark.read.schema(_to_physical_schema(scan_schema))
                .parquet(path)
                .where(scan_index == i),
                *position_key,
            ),
            scan_schema,
            merged_schema,
        )
        for i, scan_schema in enumerate(scan_schemas)
    )
    df = reduce(DataFrame.union, scans)
    corrupt_files = [
        (run.file_name, "bad_footer") for run in runs if not run.fingerprint
    ]
    rejected_df = (
        create_local_dataframe(spark, corrupt_files, "file_name string, reason string")
        if corrupt_files
        else None
    )
    return Source(
        assign_row_ids(df, *id_columns) if id_columns else df, rejected=rejected_df
    )


def _try_merge_schema_scan(spark: SparkSession, path: str) -> DataFrame | None:
    """Read all shards with ``mergeSchema``, or return None if their types conflict or a footer is corrupt."""
    try:
        return spark.read.parquet(path, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error) or "CANNOT_READ_FILE_FOOTER" in str(
            error
        ):
            return None
        raise


def _find_schema_runs(spark: SparkSession, path: str) -> list[Row]:
    """Return the first shard of each run of consecutive shards with the same schema ``fingerprint``.

    Shards are ordered by file name. Each corrupt shard forms its own run, with a null fingerprint.
    """

    def read_footers(shards: Iterator[dict], storage: TaskFiles) -> Iterator[dict]:
        return _firsts(shard | _describe_footer(shard, storage) for shard in shards)

    files = (
        find_files(spark, path)
        if is_accessible_from_tasks(spark, path)
        else stage_footers(spark, path)
    )
    shards_df = (
        files.rows
        if "original" in files.keys
        else files.rows.withColumn("original", col("path"))
    )
    n_tasks = max(
        min(files.n_files // 16, task_slots(spark)),
        files.n_files // _FOOTERS_PER_TASK,
        1,
    )
    sorted_df = shards_df.repartitionByRange(
        min(n_tasks, _MAX_TASKS), "file_name"
    ).sortWithinPartitions("file_name")
    changes_df = map_files(
        sorted_df, read_footers, ["file_name", "original"], _FOOTER_RUN_SCHEMA
    )
    runs = changes_df.orderBy("file_name").limit(MAX_SCHEMA_CHANGES + 1).collect()
    if len(runs) > MAX_SCHEMA_CHANGES:
        raise ValueError(
            f"the schema changes more than {MAX_SCHEMA_CHANGES} times in {path}; load its datasets one by one"
        )
    return list(_firsts(iter(runs)))


def _firsts(shards: Iterator) -> Iterator:
    return (
        next(run)
        for _, run in groupby(
            shards, lambda shard: shard["fingerprint"] or [shard["file_name"]]
        )
    )


def _describe_footer(shard: dict, storage: TaskFiles) -> dict:
    with storage.open(shard["path"], shard["start"], shard["size"]) as opened, suppress(
        pa.ArrowInvalid, OSError
    ):
        footer = pq.read_metadata(opened)
        schema = footer.schema.to_arrow_schema()
        # Skip the first line of the Parquet schema string, which contains the Python object's memory address.
        schema_bytes = str(footer.schema).partition("\n")[2].encode() + (
            footer.metadata or {}
        ).get(_SPARK_SCHEMA_KEY, b"")
        return {
            "fingerprint": sha256(schema_bytes).hexdigest(),
            "untyped": list(_find_null_typed_fields(pa.struct(schema), [])),
        }
    return {"fingerprint": None}


def _find_null_typed_fields(
    data_type: pa.DataType, field_path: list[str]
) -> Iterator[list[str]]:
    """Yield the paths of null-typed fields (e.g. all-null pandas columns), which Spark would read as integers."""
    if pa.types.is_null(data_type):
        yield field_path
    elif pa.types.is_struct(data_type):
        for field in data_type:
            yield from _find_null_typed_fields(field.type, [*field_path, field.name])
    elif pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        yield from _find_null_typed_fields(data_type.value_type, field_path)


def _read_run_schema(spark: SparkSession, run: Row) -> StructType:
    schema = spark.read.parquet(literal_path(run.original)).schema
    return _map_leaf_types(
        schema,
        lambda leaf, field_path: NullType() if field_path in run.untyped else leaf,
        [],
    )


def _to_physical_schema(schema: StructType) -> StructType:
    return _map_leaf_types(
        schema,
        lambda leaf, field_path: IntegerType() if leaf == NullType() else leaf,
        [],
    )


def _map_leaf_types(
    data_type: DataType,
    transform: Callable[[DataType, list[str]], DataType],
    field_path: list[str],
) -> DataType:
    if isinstance(data_type, StructType):
        types = (
            _map_leaf_types(field.dataType, transform, [*field_path, field.name])
            for field in data_type
        )
        return StructType(
            [
                StructField(field.name, field_type, True, field.metadata)
                for field, field_type in zip(data_type, types)
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_map_leaf_types(data_type.elementType, transform, field_path))
    return transform(data_type, field_path)


def _plan_shared_scans(schemas: list[StructType]) -> tuple[list[StructType], list[int]]:
    """Greedily group compatible schemas into scans. Return the scan schemas and each input schema's scan index."""
    scans: list[dict[str, StructField]] = []
    scan_indices = []
    for schema in schemas:
        # Spark resolves columns case-insensitively, so names that differ only in case cannot share a scan.
        fields_by_name = {field.name.lower(): field for field in schema}
        compatible_indices = (
            i
            for i, scan in enumerate(scans)
            if all(
                scan.get(key, field) == field for key, field in fields_by_name.items()
            )
        )
        scan_indices.append(next(compatible_indices, len(scans)))
        if scan_indices[-1] == len(scans):
            scans.append({})
        scans[scan_indices[-1]] |= fields_by_name
    return [StructType(list(scan.values())) for scan in scans], scan_indices


def _lookup_run_value(
    file_name: Column, run_starts: list[str], values: list[int]
) -> Column:
    """Look up the value for a shard's run by binary search. Spark evaluates this during file listing."""
    if len(set(values)) == 1:
        return lit(values[0])
    boundaries = constant(run_starts, "array<string>")
    steps = lit([1 << bit for bit in reversed(range(len(values).bit_length()))])
    run_index = aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(boundaries, index + step) <= file_name, index + step
        ).otherwise(index),
    )
    return get(constant(values, "array<int>"), run_index)


def _align_to_schema(
    df: DataFrame, scan_schema: StructType, merged_schema: StructType
) -> DataFrame:
    """Select the columns of the merged schema, widened to its types, followed by any partition columns."""
    expressions = {}
    for field in _to_physical_schema(merged_schema):
        data_type = (
            scan_schema[field.name].dataType
            if field.name in scan_schema.names
            else NullType()
        )
        expressions[spelling(field)] = widen(
            column(field.name), data_type, field.dataType, field.name
        )
    expressions |= {
        name: column(name)
        for name in df.columns
        if name not in (*scan_schema.names, ROW_ID, ROW_ORDER)
    }
    return df.select(*alias_with_unique_names(expressions), ROW_ID, ROW_ORDER)
