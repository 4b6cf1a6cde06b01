"""Deterministic pseudorandom values derived from a seed and row ID, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def random_sort_key(salt: str, row_id: Column) -> Column:
    """Return a sort key of 32 uniformly distributed hex digits. Each salt gives a different random row order."""
    return md5(concat(lit(f"{salt}:"), row_id.cast("string")))


def row_seed(seed: int, row_id: Column) -> Column:
    """Derive the unsigned 32-bit seed that the model uses to generate this row's response."""
    return conv(substring(random_sort_key(f"row:{seed}", row_id), 1, 8), 16, 10).cast(
        "bigint"
    )
