"""Hub datasets: Parquet shards on shared storage, keyed by dataset name, subset and split.

Downloaded shards can simply be copied to ``<root>/<name>/<subset>/<split>``. A table that holds many
datasets is staged with :func:`stage_shards`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answerloom.operators.salting import cluster_by
from answerloom.storage.filesystem import FileSystem, list_partition_folders

SPLIT_KEY_COLUMNS = ("dataset_name", "subset_name", "split_name")
DEFAULT_SUBSET = "default"
DEFAULT_SPLIT = "train"


def stage_shards(records: DataFrame, root: str) -> None:
    """Write Parquet shards partitioned by ``SPLIT_KEY_COLUMNS`` to ``root``, which must not exist yet."""
    cluster_by(records, SPLIT_KEY_COLUMNS).write.partitionBy(
        *SPLIT_KEY_COLUMNS
    ).parquet(root)


def split_path(
    spark: SparkSession,
    root: str,
    name: str,
    subset: str | None = None,
    split: str | None = None,
) -> str:
    """Return the folder containing a split's shards, without listing or reading the files of other splits."""
    fs = FileSystem(spark, root)
    folder = root
    split_key = _build_split_key(name, subset, split)
    direct_path = "/".join([root, *split_key.values()])
    if all(split_key.values()) and fs.is_folder(direct_path):
        return direct_path
    for key_column, value in split_key.items():
        partitions = list_partition_folders(fs, folder)
        if value not in partitions:
            raise FileNotFoundError(
                f"{key_column} {value!r} is not staged under {root}; there are {sorted(partitions)}"
            )
        folder = partitions[value]
    return folder


def select_split(
    records: DataFrame, name: str, subset: str | None = None, split: str | None = None
) -> DataFrame:
    """Filter a table to a single split. The predicate is pushed down to the scan."""
    for key_column, value in _build_split_key(name, subset, split).items():
        records = records.filter(col(key_column) == value)
    return records


def _build_split_key(
    name: str, subset: str | None, split: str | None
) -> dict[str, str]:
    values = (
        name,
        DEFAULT_SUBSET if subset is None else subset,
        DEFAULT_SPLIT if split is None else split,
    )
    return dict(zip(SPLIT_KEY_COLUMNS, values))
