"""Key salting to spread hot keys across multiple tasks."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, pmod, when, xxhash64

from answerloom.columns import ROW_ID, column
from answerloom.functions.expressions import constant
from answerloom.operators.dedup import to_comparable
from answerloom.session import shuffle_partitions

ROWS_PER_SALT = 20_000
# Only the most frequent keys are salted. Any key outside this limit accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000

_SALTS_PER_PARTITION = 4


def salt_count(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    n_partitions: int | None = None,
) -> Column:
    """Return the number of salts per key as an expression over ``keys``. Eagerly computes key frequencies."""
    key_hash = xxhash64(*map(column, keys))
    hot_keys_df = df.groupBy(key_hash).count().filter(col("count") > rows_per_salt)
    max_salts = (
        n_partitions or shuffle_partitions(df.sparkSession)
    ) * _SALTS_PER_PARTITION
    salt_counts = {
        hash_value: min(ceil(count / rows_per_salt), max_salts)
        for hash_value, count in hot_keys_df.orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    }
    # Map lookups are linear scans, so check set membership first to skip them for unsalted keys.
    hot_key_salt_count = constant(salt_counts, "map<string, int>")[
        key_hash.cast("string")
    ]
    return when(key_hash.isin(list(salt_counts)), hot_key_salt_count).otherwise(1)


def salt(df: DataFrame, n_salts: Column) -> Column:
    """Return each row's salt. It depends only on the row, so task retries send the row to the same partition."""
    fields = [df.schema[ROW_ID]] if ROW_ID in df.columns else df.schema.fields
    row_hash = xxhash64(
        *(to_comparable(column(field.name), field.dataType) for field in fields)
    )
    return when(n_salts > 1, pmod(row_hash, n_salts).cast("int")).otherwise(0)


def balanced_partition_key(
    df: DataFrame, keys: Sequence[str], n_rows: int, n_tasks: int
) -> Column:
    """Return a partition key that balances rows with row ids across ``n_tasks`` without splitting small groups."""
    n_salts = salt_count(
        df, keys, max(n_rows // (n_tasks * _SALTS_PER_PARTITION), 1), n_tasks
    )
    return xxhash64(*map(column, keys), salt(df, n_salts))


def cluster_by(
    df: DataFrame, keys: Sequence[str], n_salts: Column | None = None
) -> DataFrame:
    """Rebalance for a write partitioned by ``keys``: small keys get one file, and hot keys span multiple tasks."""
    n_salts = salt_count(df, keys) if n_salts is None else n_salts
    return (
        df.withColumn("__salt", salt(df, n_salts))
        .hint("rebalance", *keys, "__salt")
        .drop("__salt")
    )
