from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from answerloom import DatasetConfig
from answerloom.columns import data_fields, spelling
from answerloom.functions.widening import TypeConflictError
from answerloom.sources.loader import load_dataset
from tests.support import collect_ordered, get_executed_plan, collect_tuples


def write_shards(folder, *shards):
    folder.mkdir(parents=True, exist_ok=True)
    for i, shard in enumerate(shards):
        pq.write_table(pa.table(shard), folder / f"shard {i:03}%41+.parquet")


def load(spark, folder, *shards):
    write_shards(folder, *shards)
    return load_dataset(
        spark, DatasetConfig(type="local", path=str(folder), format="parquet")
    )


def get_column_types(source):
    return [
        (spelling(field), field.dataType.simpleString())
        for field in data_fields(source.rows)
    ]


def test_merges_added_columns_in_single_scan_with_predicate_pushdown(spark, tmp_path):
    source = load(
        spark,
        tmp_path,
        {"text": ["a", "b"]},
        {"label": [1], "text": ["c"]},
        {"a.b": [True]},
    )
    assert get_column_types(source) == [
        ("text", "string"),
        ("label", "bigint"),
        ("a.b", "boolean"),
    ]
    assert collect_ordered(source.rows) == [
        ("a", None, None),
        ("b", None, None),
        ("c", 1, None),
        (None, None, True),
    ]
    plan = get_executed_plan(source.rows.filter("label = 1").select("label"))
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(label,1)" in plan
        and "text" not in plan
    )


def test_widens_types_without_precision_loss(spark, tmp_path):
    day = date(2025, 3, 1)
    noon = datetime(2025, 3, 1, 12)
    large_int = 2**53 + 1
    columns = {
        "size": (pa.array([1], pa.int32()), [2**40], "bigint", [1, 2**40]),
        "label": ([large_int], ["x"], "string", [str(large_int), "x"]),
        "score": ([2**60], [0.5], "double", [2.0**60, 0.5]),
        "shown": ([1e7], ["x"], "string", ["10000000.0", "x"]),
        "price": (
            [large_int],
            [Decimal("0.25")],
            "decimal(21,2)",
            [large_int, Decimal("0.25")],
        ),
        "time": ([day], [noon], "timestamp_ntz", [datetime(2025, 3, 1), noon]),
        "tags": ([None], [["x"]], "array<string>", [None, ["x"]]),
        "flags": ([[]], [[True]], "array<boolean>", [[], [True]]),
        "items": (
            [[{"n": 1}, None]],
            [[{"m": True, "n": "x"}]],
            "array<struct<n:string,m:boolean>>",
            [[("1", None), None], [("x", True)]],
        ),
    }
    source = load(
        spark,
        tmp_path,
        *({name: spec[i] for name, spec in columns.items()} for i in (0, 1)),
    )
    assert get_column_types(source) == [
        (name, spec[2]) for name, spec in columns.items()
    ]
    assert collect_ordered(source.rows) == list(
        zip(*(spec[3] for spec in columns.values()))
    )


def test_type_conflict_error_includes_column_name(spark, tmp_path):
    with pytest.raises(
        TypeConflictError,
        match="'origin.site' is string in some files and array<string>",
    ):
        load(
            spark,
            tmp_path / "nested",
            {"origin": [{"site": "a"}]},
            {"origin": [{"site": ["a"]}]},
        )
    with pytest.raises(
        Exception,
        match="'id' is double in other files, which would round 9007199254740993",
    ):
        load(
            spark, tmp_path / "rounded", {"id": [2**53 + 1]}, {"id": [0.5]}
        ).rows.collect()


def test_reads_shards_with_alternating_schemas_once_in_filename_order(spark, tmp_path):
    source = load(
        spark, tmp_path, *({"n": [i if i % 7 % 3 else str(i)]} for i in range(70))
    )
    assert collect_ordered(source.rows) == [(str(i),) for i in range(70)]
    assert get_executed_plan(source.rows).count("FileScan") == 2


def test_merges_columns_case_sensitively_and_rejects_corrupt_shards(spark, tmp_path):
    # Simulate the truncated and empty files left by an interrupted copy.
    (tmp_path / "shard 000x.parquet").write_bytes(b"PAR1 half a file")
    (tmp_path / "shard 000y.parquet").touch()
    source = load(spark, tmp_path, {"Text": ["upper"]}, {"text": ["lower"]})
    assert get_column_types(source) == [("Text", "string"), ("text", "string")]
    assert collect_ordered(source.rows) == [("upper", None), (None, "lower")]
    assert collect_tuples(source.rejected) == [
        ("shard 000x.parquet", "bad_footer"),
        ("shard 000y.parquet", "bad_footer"),
    ]


def test_hub_split_unions_shards_and_keeps_partition_columns(spark, tmp_path):
    write_shards(tmp_path / "owner/set/default/train/year=2024", {"text": [1]})
    write_shards(
        tmp_path / "owner/set/default/train/year=2025",
        {"text": ["b"], "label": ["late"]},
    )
    source = load_dataset(
        spark,
        DatasetConfig(type="huggingface", name="owner/set", cache_dir=str(tmp_path)),
    )
    assert collect_ordered(source.rows) == [("1", None, 2024), ("b", "late", 2025)]
