"""Shared helpers for reading embeddings consistently across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from answerloom.columns import column
from answerloom.llm.identity import deduplicate_by_id


def select_ids_and_vectors(
    df: DataFrame, id_column: str, vector_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``id``, ``vector`` (as doubles) and ``extra_columns``, deduplicated by id.

    All other columns are dropped to avoid name collisions.
    """
    vector = column(vector_column).cast("array<double>").alias("vector")
    return deduplicate_by_id(
        df.select(column(id_column).cast("long").alias("id"), vector, *extra_columns),
        "id",
    )


def is_finite(vector: Column) -> Column:
    """True if the vector is non-null and has no null, infinite or NaN component. Spark orders NaN above infinity."""
    return forall(vector, lambda component: F.abs(component) < float("inf")).eqNullSafe(
        True
    )
