from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, reflect

from answerloom import DatasetConfig
from answerloom.session import create_local_dataframe
from answerloom.sources.hub import stage_shards
from answerloom.sources.loader import load_dataset
from answerloom.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_steps,
    scratch_path,
)
from answerloom.storage.tables import UpsertTable, VersionedTable
from tests.support import collect_ordered, collect_tuples


def mock_cluster_session(spark, settings):
    context = SimpleNamespace(
        master="yarn", applicationId="cluster", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    cluster_session = mock_cluster_session(spark, {CHECKPOINT_SETTING: str(tmp_path)})
    first_path = scratch_path(cluster_session, "x")
    second_path = scratch_path(cluster_session, "x")
    assert first_path != second_path
    assert first_path.startswith(f"{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_path(mock_cluster_session(spark, {}), "x")


def test_materialized_rows_are_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(5).select(
            reflect(lit("java.lang.System"), lit("nanoTime")).alias("t")
        ),
        "x",
    )
    assert sorted(collect_tuples(materialized_df)) == sorted(
        collect_tuples(materialized_df)
    )


def test_materialize_steps_keeps_only_final_output(spark):
    result_df = materialize_steps(
        spark.range(2), [(name, lambda df: df.union(df)) for name in "abc"]
    )
    steps_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert (result_df.count(), [folder.name[0] for folder in steps_dir.iterdir()]) == (
        16,
        ["c"],
    )


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    original_df = table.read()
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "on purpose").isNull())
        )
    assert (table.version(), table.read().count()) == (0, 3)
    table.replace(original_df.union(original_df))
    assert (original_df.count(), table.read().count(), len(table.superseded())) == (
        3,
        6,
        1,
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), add_up, max_pending=2)
    for version, n_keys in enumerate([20_000, 1, 1, 1, 1]):
        table.upsert(
            spark.range(n_keys).select(
                col("id").alias("key"), lit(1).cast("bigint").alias("n")
            ),
            version,
        )
    assert collect_tuples(table.read().filter("n > 1")) == [(0, 5)]
    assert (table.read().count(), len(table.superseded())) == (20_000, 2)
    assert len(list(tmp_path.glob("*snapshot*"))) == 1


def test_upserts_are_idempotent_and_compacted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), add_up, max_pending=2)
    for version in range(5):
        changes_df = create_local_dataframe(
            spark, [("all", 1), (f"own{version}", 1)], "key string, n bigint"
        )
        assert table.upsert(changes_df, version)
        assert not table.upsert(changes_df, version)
        assert dict(collect_tuples(table.read())) == {"all": version + 1} | {
            f"own{i}": 1 for i in range(version + 1)
        }
    assert len(table.superseded()) == 3
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(changes_df, 0)


def test_hub_split_reads_only_matching_shards(spark, tmp_path):
    records = [
        ("me/tasks", "default", "train", "wanted"),
        ("me/tasks", "default", "test", "other split"),
        ("me/tasks", "01", "train", "other subset"),
        ("you/tasks", "default", "train", "other owner"),
    ]
    root = str(tmp_path / "hub")
    ddl = "dataset_name string, subset_name string, split_name string, text string"
    stage_shards(create_local_dataframe(spark, records, ddl), root)

    def load_split(**options):
        return load_dataset(
            spark, DatasetConfig(type="huggingface", cache_dir=root, **options)
        ).rows

    assert collect_ordered(load_split(name="me/tasks")) == [("wanted",)]
    assert len(load_split(name="me/tasks").inputFiles()) == 1
    assert collect_ordered(load_split(name="me/tasks", subset="01")) == [
        ("other subset",)
    ]
    for options, missing_level in (
        ({"name": "tasks"}, "dataset_name"),
        ({"name": "you/tasks", "split": "test"}, "split_name"),
    ):
        with pytest.raises(FileNotFoundError, match=missing_level):
            load_split(**options)


def test_loads_shards_copied_into_cache_dir(spark, tmp_path):
    create_local_dataframe(spark, [("a",)], "text string").write.parquet(
        str(tmp_path / "me" / "tasks" / "default" / "train")
    )
    source = load_dataset(
        spark,
        DatasetConfig(type="huggingface", cache_dir=str(tmp_path), name="me/tasks"),
    )
    assert collect_ordered(source.rows) == [("a",)]
