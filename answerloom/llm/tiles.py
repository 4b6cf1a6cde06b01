"""Split the pairwise comparisons within a group into tasks of bounded size, regardless of group size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from answerloom.session import shuffle_partitions
from answerloom.storage.scratch import materialize

# Every member is replicated once per block, so beyond this many blocks it is cheaper to make them larger.
_BLOCK_GROWTH_THRESHOLD = 8


def assign_blocks(
    members: DataFrame, group_column: str, row_weight: Column, max_growth: int = 1
) -> DataFrame:
    """Split each group into ``n_blocks`` by hashing ``id``. ``row_weight`` is the fraction of a block a row fills.

    Blocks of a very large group can grow by a factor of up to ``max_growth``. The block counts are materialized first,
    so that adaptive query execution can split the skewed join on such a group.
    """
    n_blocks = ceil(
        greatest(
            least(F.sum(row_weight), lit(_BLOCK_GROWTH_THRESHOLD)),
            F.sum(row_weight) / max_growth,
        )
    )
    block_counts = materialize(
        members.groupBy(group_column).agg(n_blocks.cast("int").alias("n_blocks")),
        "blocks",
    )
    return members.join(block_counts, group_column).withColumn(
        "block", pmod(xxhash64("id", group_column), "n_blocks").cast("int")
    )


def group_by_tile(blocked: DataFrame, group_column: str) -> GroupedData:
    """Group rows by (group, low block, high block). Each pair of members is compared in exactly one such tile,
    provided a tile of two different blocks only compares across them. Most groups have one block and one tile.
    """
    replicated = blocked.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tiled = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    # Assign a group's tiles to tasks round-robin; hash partitioning could put the largest ones in the same task.
    n_tasks = shuffle_partitions(blocked.sparkSession)
    tile_index = expr("high * (high + 1L) div 2 + low")
    assigned = tiled.withColumn(
        "task", pmod(F.hash(group_column) + tile_index, lit(n_tasks)).cast("int")
    )
    return (
        assigned.drop("other", "n_blocks")
        .repartitionById(n_tasks, col("task"))
        .groupBy("task", group_column, "low", "high")
    )
