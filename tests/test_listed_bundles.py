"""Tests for loading bundles from a file list. All files are synthetic, and some are intentionally corrupt."""

import gzip
import os
import zipfile

import pytest

from answerloom.config import BUNDLE, DatasetConfig
from answerloom.session import create_local_dataframe
from answerloom.sources.bundles import MissingFileError
from answerloom.sources.csv_files import parse_files
from answerloom.sources.listing import check_paths
from answerloom.sources.loader import load_listed_bundle
from answerloom.storage.filesystem import FileSystem
from tests.support import collect_ordered, collect_tuples

FILES = {
    "b.csv": "text\nb1\nb2\n",
    "part=1/a [1]+.csv": "text\na\n",
    "empty.csv": "",
    "_train.csv": "text\nunderscore\n",
    ".100%25.txt": "text\ndot\n",
    "unlisted.csv": "other\nunlisted\n",
}
LISTED_FILES = [
    "b.csv",
    "part=1/a [1]+.csv",
    "empty.csv",
    "_train.csv",
    ".100%25.txt",
    "b.csv",
]
EXPECTED_TEXTS = [("b1",), ("b2",), ("a",), ("underscore",), ("dot",), ("b1",), ("b2",)]


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    return tmp_path


def write_archive(path, members):
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def load(spark, download_dir, file_names, **settings):
    entries_df = create_local_dataframe(
        spark, enumerate(file_names, 2**40), "file_no long, file_name string"
    ).repartition(2)
    return load_listed_bundle(
        entries_df,
        DatasetConfig(type=BUNDLE, download_dir=str(download_dir), **settings),
    )


def test_loads_files_in_listed_order_without_per_file_exists_calls(
    spark, folder, monkeypatch
):
    checked_paths = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    source = load(spark, folder, LISTED_FILES)
    assert (collect_ordered(source.rows), source.count()) == (
        EXPECTED_TEXTS,
        len(EXPECTED_TEXTS),
    )
    assert collect_tuples(source.rejected) == [(2**40 + 2, "empty.csv", "no_header")]
    assert checked_paths == []


def test_unlisted_files_are_not_opened(spark, folder):
    (folder / "damaged.csv.gz").write_bytes(b"no gzip")
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"text\npacked\n"))
    # A symlink loop cannot be resolved, so even listing the directory with file sizes would fail.
    os.symlink("loop.csv", folder / "loop.csv")
    source = load(spark, folder, ["packed.csv.gz", "b.csv", "packed.csv.gz"])
    assert (collect_ordered(source.rows), source.rejected) == (
        [("packed",), ("b1",), ("b2",), ("packed",)],
        None,
    )


@pytest.mark.parametrize(("below", "lacking"), [("", "z.csv"), ("absent", "b.csv")])
def test_error_reports_first_missing_file(spark, folder, below, lacking):
    with pytest.raises(MissingFileError) as exc_info:
        load(
            spark,
            folder / below,
            ["b.csv", "z.csv", "c.csv", "part=1", "b.csv/x", "n" * 999, "\x00", None],
        )
    assert exc_info.value.file_name == lacking


def test_parses_only_listed_large_files(spark, folder):
    listing = check_paths(
        create_local_dataframe(
            spark, [(0, f"file:{folder}/b.csv")], "file_no int, path string"
        ),
        1,
    )
    files = parse_files(listing, "file_no", max_whole_file_bytes=8)
    assert sorted(row.text for row in files.as_source().rows.collect()) == ["b1", "b2"]


def test_loads_listed_files_directly_from_archives(spark, tmp_path):
    write_archive(tmp_path / "1.zip", FILES | {"b.csv": "text\nsuperseded\n"})
    write_archive(tmp_path / "2.zip", {"b.csv": FILES["b.csv"]})
    (tmp_path / "1.zip").write_bytes(
        (tmp_path / "1.zip").read_bytes().replace(b"other\n", b"OTHER\n")
    )
    source = load(spark, tmp_path, LISTED_FILES, archives="*.zip")
    assert (collect_ordered(source.rows), collect_tuples(source.rejected)) == (
        EXPECTED_TEXTS,
        [(2**40 + 2, "empty.csv", "no_header")],
    )

    (tmp_path / "3.zip").write_bytes(b"no archive")
    rejected_df = load(spark, tmp_path, ["unlisted.csv"], archives="*.zip").rejected
    assert set(collect_tuples(rejected_df)) == {
        (2**40, "unlisted.csv", "bad_archive"),
        (None, "3.zip", "bad_archive"),
    }
    for pattern in ("*.zip", "none*.zip"):
        with pytest.raises(MissingFileError, match="B.csv"):
            load(spark, tmp_path, ["B.csv"], archives=pattern)
