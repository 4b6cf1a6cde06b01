"""The common return type of all dataset loaders."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from answerloom.columns import (
    ROW_ORDER,
    column,
    alias_with_unique_names,
    spelling,
    with_detail,
)
from answerloom.functions.text import NULL_TEXT
from answerloom.operators.identity import assign_row_ids
from answerloom.storage.scratch import materialize_with_count

MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class Source:
    """A loaded dataset.

    ``rows`` holds the records with row IDs assigned. ``rejected`` lists the files or lines that failed to load, each
    with a ``reason``, or is None if nothing failed. ``n_rows`` is set if the rows were already counted during loading.
    For a source with multiple datasets, ``members`` may list them all, including empty ones.
    """

    rows: DataFrame
    null_text: str = NULL_TEXT
    rejected: DataFrame | None = None
    n_rows: int | None = None
    members: DataFrame | None = None

    @classmethod
    def from_table(cls, df: DataFrame, *id_columns: str) -> "Source":
        """Create a source from a DataFrame, deriving row IDs and order from the unique key ``id_columns``.

        Without ``id_columns``, the DataFrame is materialized once and its row positions at that time are used instead.
        """
        if id_columns:
            return cls(assign_row_ids(df, *id_columns))
        indexed_df, n_rows = materialize_with_count(
            df.withColumn("__place", monotonically_increasing_id()), "source"
        )
        return cls(assign_row_ids(indexed_df, "__place").drop("__place"), n_rows=n_rows)

    def with_column(self, name: str) -> "Source":
        """Return the source with column ``name``, adding it as an all-null column if it is missing."""
        expressions = {
            spelling(field): column(field.name) for field in self.rows.schema
        }
        if name in expressions:
            return self
        return replace(
            self,
            rows=self.rows.select(
                *alias_with_unique_names(expressions | {name: lit(None).cast("string")})
            ),
        )

    def with_origin(self, file_column: str, position_column: str) -> "Source":
        """Add each row's source file and position as the last output columns. Rows must be keyed by those values."""
        df = with_detail(self.rows, file_column, col(ROW_ORDER)["part0"])
        return replace(
            self, rows=with_detail(df, position_column, col(ROW_ORDER)["part1"])
        )

    def count(self) -> int:
        return self.rows.count() if self.n_rows is None else self.n_rows

    def require_whole(self) -> None:
        """Raise ``ValueError`` reporting the first rejected file or line, if any."""
        if self.rejected is not None:
            errors_df = self.rejected.drop("raw_line")
            raise ValueError(
                f"part of the dataset does not load: {errors_df.orderBy(errors_df.columns).first().asDict()}"
            )


def collect_columns(columns_df: DataFrame) -> list[Row]:
    """Collect the column metadata used to build a schema: one row per column, ordered by ``first_seen``."""
    columns = (
        columns_df.orderBy(col("first_seen"))
        .limit(MAX_COLUMNS + 1)
        .drop("first_seen")
        .collect()
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the dataset has more than {MAX_COLUMNS} columns; declare a schema with those you need"
        )
    return columns
