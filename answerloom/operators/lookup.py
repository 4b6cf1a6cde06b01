"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.types import BooleanType, NumericType

from answerloom.columns import column
from answerloom.operators.salting import ROWS_PER_SALT, salt, salt_count
from answerloom.storage.scratch import materialize_measured

MAX_BROADCAST_BYTES = 32 << 20

_FIELD_OVERHEAD_BYTES = 16
_SALT = "__salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality on ``keys``.

    ``how`` is ``inner`` or ``left``. The lookup table is materialized exactly once, and its size is
    estimated during the write. A small table is broadcast. Otherwise both sides are shuffled for a salted
    join: each hot key is spread over several tasks, and its lookup row is replicated for every salt.
    """
    lookup_df, metrics = materialize_measured(
        lookup_df, "lookup", n_bytes=F.sum(_estimate_row_bytes(lookup_df))
    )
    if (metrics["n_bytes"] or 0) <= max_broadcast_bytes:
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    n_salts = salt_count(df, keys, rows_per_salt)
    salted_df = df.withColumn(_SALT, salt(df, n_salts))
    replicated_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    # Force a sort-merge join: Spark would use the lookup table's compressed size and might still broadcast it.
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that null keys match each other."""
    right_aliases = {key: f"__right_{i}" for i, key in enumerate(keys)}
    join_condition = reduce(
        and_,
        (column(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {
                key: coalesce(column(key), col(alias))
                for key, alias in right_aliases.items()
            }
        )
    return joined_df.drop(*right_aliases.values())


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    sizes = (
        coalesce(octet_length(column(name).cast("string")), lit(0))
        for name in variable_width_cols
    )
    return reduce(
        add, sizes, lit(_FIELD_OVERHEAD_BYTES * len(df.columns)).cast("bigint")
    )
