"""Test loading datasets from a Hadoop ViewFS mount, which only Spark can open. Some files are deliberately corrupt."""

import gzip
import uuid

import pytest

from answerloom import DatasetConfig
from answerloom.sources import staging
from answerloom.sources.bundles import MissingFileError
from answerloom.sources.loader import load_dataset
from tests.support import collect_ordered, collect_tuples
from tests.test_listed_bundles import FILES, LISTED_FILES, load
from tests.test_parquet_shards import get_column_types, write_shards


@pytest.fixture
def mounted(spark, tmp_path):
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_bundle_files_load_in_listed_order(spark, tmp_path, mounted, monkeypatch):
    monkeypatch.setattr(staging, "PATHS_PER_SCAN", 4)
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"text\npacked\n"))
    # This unlisted file is too large for Spark, so any attempt to read it would fail.
    with (tmp_path / "unlisted.csv").open("wb") as sparse_file:
        sparse_file.truncate(3 << 30)

    source = load(spark, mounted, [*LISTED_FILES, "packed.csv.gz", "./packed.csv.gz"])
    assert [text for (text,) in collect_ordered(source.rows)] == [
        "b1",
        "b2",
        "a",
        "b1",
        "b2",
        "packed",
        "packed",
    ]
    reasons = {name: reason for _, name, reason in collect_tuples(source.rejected)}
    assert reasons == {
        "empty.csv": "no_header",
        "_train.csv": "hidden",
        ".100%25.txt": "hidden",
    }
    with pytest.raises(MissingFileError, match="part=1"):
        load(spark, mounted, ["empty.csv", "part=1", "z.csv", None])


def test_widens_conflicting_types_and_rejects_corrupt_shards(spark, tmp_path, mounted):
    dataset = DatasetConfig(type="local", path=mounted, format="parquet")
    write_shards(tmp_path, {"text": [2**53 + 1]}, {"label": [0.5], "text": ["b"]})
    expected = [("9007199254740993", None), ("b", 0.5)]
    source = load_dataset(spark, dataset)
    assert (get_column_types(source), collect_ordered(source.rows)) == (
        [("text", "string"), ("label", "double")],
        expected,
    )

    (tmp_path / "a.parquet").write_bytes(b"PAR1 half a file")
    (tmp_path / "z.parquet").write_bytes(b"PA")
    source = load_dataset(spark, dataset)
    assert collect_ordered(source.rows) == expected
    assert collect_tuples(source.rejected) == [
        ("a.parquet", "bad_footer"),
        ("z.parquet", "bad_footer"),
    ]


def test_staging_copies_only_parquet_footers(spark, tmp_path, mounted):
    write_shards(tmp_path, {"number": range(100_000)})
    assert staging.stage_footers(spark, mounted).n_bytes < 2_000
