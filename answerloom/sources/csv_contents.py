"""Parse CSV file contents stored in a DataFrame, where each file has its own header.

Spark's CSV reader matches columns across files by position and silently reads past unclosed quotes.
This module validates each file as a whole and resolves fields by name against that file's header. A file is
invalid if it has a ``bad_encoding`` (not UTF-8), ``no_header``, an ``open_quote``, or a ``long_record`` with
more fields than the header. The ``verdict`` column holds the first of these errors that applies.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    find_in_set,
    get,
    inline_outer,
    is_valid_utf8,
    lit,
    posexplode_outer,
    raise_error,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    url_encode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from answerloom.columns import (
    PROMPT,
    RESPONSE,
    ROW_ID,
    ROW_ORDER,
    alias_with_unique_names,
    quoted,
)
from answerloom.functions import csv_text
from answerloom.functions.expressions import let
from answerloom.functions.json_values import JSON_MEMBERS_TYPE, scalar_to_json
from answerloom.functions.text import CSV_NULL_TEXT
from answerloom.operators.identity import assign_row_ids
from answerloom.operators.lookup import join_lookup
from answerloom.operators.numbering import number_rows
from answerloom.sinks.formats import from_csv_field
from answerloom.sources.source import MAX_COLUMNS, Source, collect_columns
from answerloom.storage.scratch import materialize_measured

OK = "ok"
HEADER_RECORD_NO = -1


def _split(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``verdict`` and ``lines`` (the header and records, or null for invalid files)."""
    raw_records = col("written")
    lines = col("lines")
    validation_status = (
        when(~is_valid_utf8("content"), "bad_encoding")
        .when(size(raw_records) == 0, "no_header")
        .when(
            csv_text.ends_inside_quotes(try_element_at(raw_records, lit(-1))),
            "open_quote",
        )
        .when(
            array_max(transform(lines, array_size)) > size(get(lines, 0)), "long_record"
        )
        .otherwise(OK)
    )
    return (
        files.withColumn(
            "written", csv_text.split_records(csv_text.strip_bom(col("content")))
        )
        .withColumn("lines", transform(raw_records, csv_text.split_fields))
        .withColumn("verdict", validation_status)
        .withColumn("lines", when(col("verdict") == OK, lines))
        .drop("content", "written")
    )


def _profile_columns(lines: Column, null_tokens: tuple[str, ...]) -> Column:
    """Profile each column of a file: its position (``place``), non-null count and bitmask of compatible ``types``."""
    header = get(lines, 0)

    def summarize_values(values: Column) -> Column:
        def narrow_types(acc: Column, value: Column) -> Column:
            return when(acc == 0, 0).otherwise(
                acc.bitwiseAND(csv_text.candidate_type_mask(value))
            )

        type_mask = when(size(values) > 0, aggregate(values, lit(-1), narrow_types))
        return struct(size(values).alias("n_values"), type_mask.alias("types"))

    def profile_column(name: Column, position: Column) -> Column:
        fields = transform(lines, lambda line, i: when(i > 0, get(line, position)))
        values = F.filter(
            fields, lambda field: ~csv_text.is_null_token(field, null_tokens)
        )
        return struct(
            name.alias("column_name"),
            position.alias("place"),
            let(values, summarize_values).alias("values"),
        )

    def is_first_occurrence(profile: Column) -> Column:
        return array_position(header, profile["column_name"]) == profile["place"] + 1

    return F.filter(transform(header, profile_column), is_first_occurrence)


def _describe(
    profiles: DataFrame, file_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-file profiles into one row per file group and column."""
    # An inner explode would make Spark parse each file again just to null-check the profile.
    columns = profiles.select(
        *within, file_column, "n_records", inline_outer("profile")
    ).dropna(subset="place")
    return columns.groupBy(*within, "column_name").agg(
        csv_text.narrowest_type(bit_and("values.types")).alias("column_type"),
        F.min(struct(file_column, "place")).alias("first_seen"),
        F.count("*").alias("n_files"),
        F.sum("values.n_values").alias("n_values"),
        F.sum(when(col("place") == 0, col("n_records"))).alias("n_led"),
    )


def _count_records(lines: Column) -> Column:
    return (array_size(lines) - 1).cast("bigint")


def validate_files(files: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace ``content`` with its validation status (``verdict``) and, for valid files, summary metrics."""
    lines = col("lines")
    header = get(lines, 0)
    metrics = {
        "n_columns": array_size(header),
        "n_records": _count_records(lines),
        "n_short": array_size(
            F.filter(lines, lambda line: size(line) < size(header))
        ).cast("bigint"),
        "has_text": array_contains(header, text_column),
    }
    return _split(files).withColumns(metrics).drop("lines")


def describe_bundles(
    files: DataFrame,
    bundle_column: str,
    file_column: str,
    null_tokens: tuple[str, ...] = csv_text.NULL_TOKENS,
) -> DataFrame:
    """Return one row per bundle and column name, profiled over all values in the bundle's valid files.

    ``column_no`` ranks the columns by first appearance. ``column_type`` is the first of ``bigint``, ``double``,
    ``boolean`` and ``string`` that fits. ``n_null`` counts the bundle's records where the column is null or missing.
    """
    lines = col("lines")
    profiles = _split(files).withColumns(
        {
            "n_records": _count_records(lines),
            "profile": _profile_columns(lines, null_tokens),
        }
    )
    bundle_window = Window.partitionBy(bundle_column)
    # Each file has exactly one first column, so ``n_led`` sums to the bundle's record count.
    return _describe(profiles, file_column, [bundle_column]).select(
        bundle_column,
        "column_name",
        (row_number().over(bundle_window.orderBy("first_seen")) - 1).alias("column_no"),
        "column_type",
        "n_files",
        (F.sum("n_led").over(bundle_window) - col("n_values")).alias("n_null"),
    )


def parse_contents(
    files: DataFrame,
    null_tokens: tuple[str, ...] = csv_text.NULL_TOKENS,
    *,
    infer_types: bool = True,
    rename_repeats: bool = False,
) -> DataFrame:
    """Explode each ``content`` into rows of ``record_no`` and ``fields``, with the file's ``header`` as one string.

    Every file, valid or not, also gets a row numbered ``HEADER_RECORD_NO``. Only that row holds the file's
    ``verdict``, ``n_records`` and, with ``infer_types``, its ``profile``. Duplicate column names resolve to the
    first occurrence, unless ``rename_repeats`` is set to make the names unique.
    """
    lines = col("lines")
    line_index = coalesce("at", lit(0))
    summary = {
        "header": array_join(transform(get(lines, 0), url_encode), ","),
        "n_records": _count_records(lines),
    }
    if infer_types:
        summary["profile"] = _profile_columns(lines, null_tokens)
    split_df = _split(files)
    if rename_repeats:
        split_df = split_df.withColumn(
            "lines",
            transform(
                lines,
                lambda line, i: when(
                    i == 0, csv_text.deduplicate_column_names(line)
                ).otherwise(line),
            ),
        )
    return (
        split_df.withColumns(summary)
        .select("*", posexplode_outer(lines).alias("at", "fields"))
        .withColumns(
            {
                name: when(line_index == 0, col(name))
                for name in ["verdict", *summary]
                if name != "header"
            }
        )
        .withColumn("record_no", (line_index + HEADER_RECORD_NO).cast("bigint"))
        .drop("lines", "at")
    )


@dataclass(frozen=True)
class CsvFiles:
    """The materialized result of :func:`parse_contents`. ``file_column`` identifies and orders the files."""

    parsed: DataFrame
    file_column: str
    null_tokens: tuple[str, ...]
    n_records: int | None
    n_broken: int

    @classmethod
    def parse(
        cls,
        files: DataFrame,
        file_column: str,
        null_tokens: tuple[str, ...] = csv_text.NULL_TOKENS,
        **options: bool,
    ) -> "CsvFiles":
        """Parse the ``content`` column and materialize the result. ``options`` are passed to :func:`parse_contents`."""
        parsed = parse_contents(files, null_tokens, **options)
        parsed, counts = materialize_measured(parsed, "csv-records", **cls.counts())
        return cls(parsed, file_column, null_tokens, **counts)

    @staticmethod
    def counts() -> dict[str, Column]:
        return {
            "n_records": count_if(col("record_no") > HEADER_RECORD_NO),
            "n_broken": count_if(col("verdict") != OK),
        }

    def recounted(self) -> "CsvFiles":
        counts = self.parsed.agg(
            *(count.alias(name) for name, count in self.counts().items())
        ).first()
        return replace(self, **counts.asDict())

    def union(self, other: "CsvFiles") -> "CsvFiles":
        n_records = self.n_records + other.n_records
        n_broken = self.n_broken + other.n_broken
        return replace(
            self,
            parsed=self.parsed.unionByName(other.parsed),
            n_records=n_records,
            n_broken=n_broken,
        )

    def field(self, name: str) -> Column:
        """Return a record's raw value for the exact column name, or null if it is missing or a null token."""
        position = find_in_set(url_encode(lit(name)), col("header")) - 1
        return csv_text.null_if_token(get("fields", position), self.null_tokens)

    def records(self) -> DataFrame:
        return self.parsed.filter(col("record_no") > HEADER_RECORD_NO)

    def sound(self) -> DataFrame:
        """Return one row per valid file."""
        return self.parsed.filter(col("verdict") == OK)

    def broken(self) -> DataFrame:
        """Return one row per invalid file, with the failure ``reason``."""
        invalid_df = self.parsed.filter(col("verdict") != OK).withColumnRenamed(
            "verdict", "reason"
        )
        return invalid_df.drop("header", "n_records", "profile", "record_no", "fields")

    def numbered_records(self, within: Sequence[str] = ()) -> DataFrame:
        """Return the records with a ``row_no`` that is consecutive across the files of each group."""
        record_counts = self.sound().select(*within, self.file_column, "n_records")
        offsets = number_rows(
            record_counts,
            [self.file_column],
            "row_no",
            within=within,
            weight=col("n_records"),
        )
        records = join_lookup(
            self.records(),
            offsets.select(self.file_column, "row_no"),
            [self.file_column],
        )
        return records.withColumn("row_no", col("row_no") + col("record_no"))

    def as_source(self, schema: StructType | None = None) -> Source:
        """Combine all files into one dataset, inferring types unless a schema is given.

        Schema columns are resolved by name in each file. Missing values and type mismatches become null.
        """
        if schema is None:
            inferred_columns = _describe(self.sound(), self.file_column).select(
                "column_name", "column_type", "first_seen"
            )
            # Spark may evaluate a predicate on these values before filtering out header rows, so casts must not fail.
            values = {
                name: self.field(name).try_cast(column_type)
                for name, column_type in collect_columns(inferred_columns)
            }
        else:
            values = {
                field.name: _cast_to_declared_type(
                    self.field(field.name), field.dataType
                )
                for field in schema
            }
        return self._source(self.records(), values, [])

    def as_bundles(
        self, bundle_column: str, text_column: str, keep: Sequence[str] = ()
    ) -> Source:
        """Combine multiple datasets, each with its own schema, into one table to be saved in a JSON format.

        The text column keeps its raw value and is null in bundles that lack it. The columns before and after it are
        serialized as ``JSON_MEMBERS_TYPE``, so each row holds only the columns of its own bundle.
        """
        passthrough_columns = [bundle_column, *keep]
        name = col("column_name")
        key = when(name == "", concat(lit("Unnamed: "), "first_seen.place")).otherwise(
            name
        )
        key = when(name.isin(passthrough_columns), concat(name, lit("_1"))).otherwise(
            key
        )
        column_spec = struct(
            "first_seen",
            url_encode(name).alias("name"),
            scalar_to_json(key).alias("key"),
            "column_type",
        )
        other_columns = sort_array(
            collect_list(when(~name.isin(text_column, PROMPT, RESPONSE), column_spec))
        )
        column_limit_error = raise_error(
            concat(
                lit(f"more than {MAX_COLUMNS} columns are in the bundle "),
                bundle_column,
            )
        )
        bundle_schemas = (
            _describe(self.sound(), self.file_column, [bundle_column])
            .groupBy(bundle_column)
            .agg(
                when(F.count("*") > MAX_COLUMNS, column_limit_error)
                .otherwise(other_columns)
                .alias("others"),
                F.min(when(name == text_column, col("first_seen"))).alias("text_seen"),
            )
        )

        def to_json_member(spec: Column) -> Column:
            field = get("fields", find_in_set(spec["name"], col("header")) - 1)
            nullable_field = let(
                field, lambda raw: csv_text.null_if_token(raw, self.null_tokens)
            )
            return concat_ws(
                ":",
                spec["key"],
                let(
                    nullable_field,
                    lambda value: csv_text.field_to_json(value, spec["column_type"]),
                ),
            )

        def build_json_members(after_text: bool) -> Column:
            specs = F.filter(
                "others",
                lambda spec: (spec["first_seen"] > col("text_seen")).eqNullSafe(True)
                == after_text,
            )
            return struct(array_join(transform(specs, to_json_member), ",")).cast(
                JSON_MEMBERS_TYPE
            )

        values = {
            "__before": build_json_members(False),
            text_column: self.field(text_column),
            "__after": build_json_members(True),
        }
        source = self._source(
            join_lookup(self.records(), bundle_schemas, [bundle_column]),
            values,
            passthrough_columns,
        )
        return replace(
            source,
            members=self.parsed.filter(col("record_no") == HEADER_RECORD_NO).select(
                bundle_column
            ),
        )

    def _source(
        self, records: DataFrame, values: dict[str, Column], keep: Sequence[str]
    ) -> Source:
        passthrough_columns = [*keep, ROW_ID, ROW_ORDER]
        rows = assign_row_ids(records, self.file_column, "record_no").select(
            *map(quoted, passthrough_columns),
            *alias_with_unique_names(values, passthrough_columns),
        )
        return Source(
            rows,
            CSV_NULL_TEXT,
            self.broken() if self.n_broken else None,
            self.n_records,
        )


def _cast_to_declared_type(field: Column, data_type: DataType) -> Column:
    for spark_type, type_name in (
        (IntegralType, "bigint"),
        (FractionalType, "double"),
        (BooleanType, "boolean"),
    ):
        if isinstance(data_type, spark_type):
            return let(
                field,
                lambda raw: when(
                    csv_text.is_castable(raw, type_name), raw.try_cast(data_type)
                ),
            )
    return from_csv_field(field, data_type)
