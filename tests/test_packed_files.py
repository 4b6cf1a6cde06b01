"""Tests for reading compressed files and archives. All files are synthetic, and some are deliberately corrupt."""

import bz2
import gzip
import io
import lzma
import tarfile
import zipfile

import pyarrow as pa
import pytest

from answerloom import DatasetConfig
from answerloom.columns import ROW_ID
from answerloom.sources import listing
from answerloom.sources.csv_files import read_csv_files
from answerloom.sources.listing import find_files
from answerloom.sources.loader import load_dataset
from answerloom.storage.filesystem import literal_path
from tests.support import collect_ordered, collect_tuples

CONTENTS = {
    "csv": b'\xef\xbb\xbftext\r\n"a\nb"\rc',
    "json": b'\xef\xbb\xbf[{"text": "a\\nb"}, {"text": "c"}]',
    "jsonl": b'\xef\xbb\xbf{"text": "a\\nb"}\r\n\r{"text": "c"}',
}


def zipped(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("folder")
        for i, content in enumerate(contents):
            archive.writestr(f"folder/{i}", content)
    return buffer.getvalue()


def tarred(*contents):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for i, content in enumerate(contents):
            entry = tarfile.TarInfo(str(i))
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


PACKERS = {
    "": bytes,
    ".ZIP": zipped,
    ".bz2": bz2.compress,
    ".gz": lambda content: gzip.compress(content[:5]) + gzip.compress(content[5:]),
    ".tar": tarred,
    ".tar.gz": lambda content: gzip.compress(tarred(content)),
    ".tar.xz": lambda content: lzma.compress(tarred(content)),
    ".xz": lzma.compress,
    ".zst": lambda content: pa.compress(content, "zstd", asbytes=True),
}


@pytest.mark.parametrize("file_format", CONTENTS)
def test_reads_compressed_files_and_rejects_invalid_archives(
    spark, tmp_path, file_format
):
    content = CONTENTS[file_format]
    invalid_files = {
        "cut.gz": (gzip.compress(content)[:-8], "cut_off"),
        "cut.tar.gz": (gzip.compress(tarred(content))[:-8], "cut_off"),
        "cut.xz": (lzma.compress(content)[:-8], "cut_off"),
        "cut.zip": (zipped(content)[:-8], "bad_archive"),
        "cut.zst": (PACKERS[".zst"](content)[:-3], "bad_archive"),
        "plain.bz2": (content, "bad_archive"),
        "none.zip": (zipped(), "empty_archive"),
        "two.zip": (zipped(content, content), "several_files"),
        "two.tar": (tarred(content, content), "several_files"),
    }
    valid_files = {
        f"5%41+{suffix}": compress(content) for suffix, compress in PACKERS.items()
    }
    for name, data in (
        valid_files | {name: data for name, (data, _) in invalid_files.items()}
    ).items():
        (tmp_path / name).write_bytes(data)
    source = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path), format=file_format)
    )
    positions = (1, 3) if file_format == "jsonl" else (0, 1)
    expected = [
        (text, f"{name}:{pos}")
        for name in valid_files
        for text, pos in zip(["a\nb", "c"], positions)
    ]
    assert (
        collect_ordered(source.rows.withColumn("id", source.rows[ROW_ID])) == expected
    )
    reasons = {name: reason for name, (_, reason) in invalid_files.items()}
    assert (
        dict(collect_tuples(source.rejected.select("file_name", "reason"))),
        source.count(),
    ) == (reasons, len(expected))


@pytest.mark.parametrize("file_format", CONTENTS)
def test_loads_hidden_file_by_explicit_path(spark, tmp_path, file_format):
    (tmp_path / "_train").write_bytes(CONTENTS[file_format])
    source = load_dataset(
        spark,
        DatasetConfig(type="local", path=str(tmp_path / "_train"), format=file_format),
    )
    assert collect_ordered(source.rows) == [("a\nb",), ("c",)]


def test_rejects_invalid_utf8_line_in_compressed_file(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(
        gzip.compress(b'{"text":"\xe9"}\n{"text":"\xc3\xa9\xc2\x85"}\n')
    )
    source = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path / "a.gz"), format="jsonl")
    )
    assert (
        collect_ordered(source.rows),
        collect_tuples(source.rejected.select("line_no")),
    ) == ([("\xe9\x85",)], [(1,)])


def test_parses_large_compressed_file_in_chunks(spark, tmp_path):
    texts = [f"line\n{i}" for i in range(500)]
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(["text", *(f'"{text}"' for text in texts)]).encode())
    )
    files = read_csv_files(
        spark, [str(tmp_path)], max_whole_file_bytes=2000, piece_bytes=500
    )
    assert (
        collect_ordered(files.as_source().rows) == list(zip(texts))
        and files.sound().count() > 9
    )


def test_directory_and_glob_listing_matches_spark(spark, tmp_path):
    root = tmp_path / "[x]"
    for name in (
        "a.csv",
        "b.txt",
        "_c.csv",
        ".d.csv",
        "sub/e.csv",
        "sub/f*.csv",
        "../by/k=1/j=2/g",
    ):
        (root / name).resolve().parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("text")
    for pattern in (
        "",
        "/../by",
        "/*.csv",
        "/[^a].*",
        "/s?b/*",
        "/{a.csv,sub/e.csv,*.csv}",
        r"/sub/f\*.csv",
    ):
        path = literal_path(str(root)) + pattern
        expected = set(
            collect_tuples(
                spark.read.format("binaryFile").load(path).select("path", "length")
            )
        )
        assert sorted(
            collect_tuples(find_files(spark, path).rows.select("path", "size"))
        ) == sorted(expected)
    for pattern in ("/absent", "/*.json"):
        with pytest.raises(FileNotFoundError):
            find_files(spark, literal_path(str(root)) + pattern)


def test_stages_files_that_tasks_cannot_open_directly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "tasks_can_open", lambda path: False)
    (tmp_path / "a.csv").write_bytes(b"text\na")
    (tmp_path / "b.csv.zip").write_bytes(zipped(b"text\nb"))
    assert not any(
        str(tmp_path) in row.path
        for row in find_files(spark, str(tmp_path)).rows.collect()
    )
    assert collect_ordered(
        load_dataset(spark, DatasetConfig(type="local", path=str(tmp_path))).rows
    ) == [("a",), ("b",)]
