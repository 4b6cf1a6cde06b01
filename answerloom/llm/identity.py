"""Row identity helpers for operators that compare rows with each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from answerloom.columns import column


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct(*map(column, df.columns)).alias("row")


def has_duplicate_ids(df: DataFrame, id_column: str) -> bool:
    ids = df.select(id_column).dropna()
    return ids.groupBy(id_column).count().filter(col("count") > 1).count() > 0


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose other columns sort first.

    Checking the ids first avoids shuffling texts or vectors when there are no duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if not has_duplicate_ids(df, id_column):
        return df
    other_columns = struct(*(name for name in df.columns if name != id_column))
    return (
        df.groupBy(id_column)
        .agg(F.min(other_columns).alias("others"))
        .select(id_column, "others.*")
    )
