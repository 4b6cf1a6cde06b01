import csv
import io
import random
import re

import pandas as pd
import pytest

from answerloom import DatasetConfig
from answerloom.columns import data_fields, spelling
from answerloom.functions.csv_text import NULL_TOKENS
from answerloom.session import create_local_dataframe, session_settings
from answerloom.sources import csv_files
from answerloom.sources.csv_contents import CsvFiles, validate_files, describe_bundles
from answerloom.sources.csv_files import read_csv_files
from answerloom.sources.csv_pieces import cut_into_pieces
from answerloom.sources.loader import load_dataset
from answerloom.storage.scratch import materialize_measured
from tests.compare import assert_same_rows
from tests.support import TRICKY_TEXTS, collect_ordered, collect_tuples

BOM = "\N{BYTE ORDER MARK}"


def reference_parse_csv(content):
    """Parse CSV content character by character and return its validation status and data records."""
    records = []
    fields = []
    field = ""
    state = "record start"
    for char in content.removeprefix(BOM) + "\n":
        if state == "quoted":
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif char not in "\r\n":
            field, state = field + char, "plain"
        elif state != "record start":
            records = [*records, [*fields, field]]
            fields = []
            field = ""
            state = "record start"
    if state == "quoted":
        return "open_quote", []
    if not records:
        return "no_header", []
    return (
        ("long_record", [])
        if max(map(len, records)) > len(records[0])
        else ("ok", records[1:])
    )


def as_csv(rows, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(rows)
    return buffer.getvalue()


def random_contents(n_files, n_tokens):
    """Generate random, often malformed, file contents from characters that affect CSV parsing."""
    rng = random.Random(n_tokens)
    tokens = [
        "a",
        "b ",
        "\\",
        "\N{ROCKET}",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        ',"',
        '",',
        '"\n',
        '"x\n\ny"',
    ]
    headers = [
        "",
        "\n\r\n\n",
        BOM,
        *["h1,h2,h3,h4,h5,h6,h7\n"] * 4,
        '\n\n"h\n1",h2,h3,h4,h5,h6,h7\r\n',
    ]
    return [
        rng.choice(headers) + "".join(rng.choices(tokens, k=n_tokens))
        for _ in range(n_files)
    ]


def assert_read_as_expected(files, contents, get_file_index):
    expected = [reference_parse_csv(content) for content in contents]
    malformed_files = files.broken().select(files.file_column, "reason").collect()
    assert_same_rows(
        [(get_file_index(file), reason) for file, reason in malformed_files],
        [
            (index, status)
            for index, (status, _) in enumerate(expected)
            if status != "ok"
        ],
    )
    records = files.records().select(files.file_column, "record_no", "fields").collect()
    assert_same_rows(
        [(get_file_index(file), *record) for file, *record in records],
        [
            (index, *record)
            for index, (_, file_records) in enumerate(expected)
            for record in enumerate(file_records)
        ],
    )
    assert (files.n_broken, files.n_records) == (len(malformed_files), len(records))


def make_contents_df(spark, contents):
    files = [("bundle", *file) for file in enumerate(contents)]
    return create_local_dataframe(spark, files, "bundle string, id int, content string")


def test_parsing_matches_reference_parser(spark):
    contents = [
        "",
        BOM,
        "a",
        as_csv([["text"], *zip(TRICKY_TEXTS)]),
        *random_contents(1500, 9),
    ]
    assert_read_as_expected(
        CsvFiles.parse(make_contents_df(spark, contents), "id"), contents, int
    )


def test_long_field_does_not_overflow_stack(spark):
    text = 'word "quoted"\n' * 100_000
    files = CsvFiles.parse(make_contents_df(spark, [as_csv([["text"], [text]])]), "id")
    assert files.records().select(files.field("text")).first()[0] == text


@pytest.mark.parametrize("piece_bytes", [1, 40])
def test_splitting_large_files_preserves_parse_results(spark, tmp_path, piece_bytes):
    contents = [
        "a\n1",
        "\n" * 30,
        as_csv([["text"], *zip(TRICKY_TEXTS[:-1])], "\r\n"),
        *random_contents(120, 60),
    ]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content.encode())
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 64, "spark.sql.files.maxPartitionNum": 8},
    ):
        files = read_csv_files(
            spark, [str(tmp_path)], max_whole_file_bytes=10, piece_bytes=piece_bytes
        )
    assert_read_as_expected(files, contents, lambda uri: int(uri.rpartition("/")[2]))


def test_fields_are_resolved_by_per_file_header(spark):
    null_tokens_csv = as_csv([["text"], *zip(NULL_TOKENS)])
    contents = [
        "label,text,text\n1,first,second\n2",
        'Text,"a,b"\nupper,comma',
        "text\n NA\nnone",
        null_tokens_csv,
    ]
    files = CsvFiles.parse(make_contents_df(spark, contents), "id")
    records_df = files.numbered_records(["bundle"]).orderBy("row_no")
    expected = [
        ("first", None),
        (None, None),
        (None, "comma"),
        (" NA", None),
        ("none", None),
    ] + [(None, None)] * 19
    actual = collect_tuples(
        records_df.select("row_no", files.field("text"), files.field("a,b"))
    )
    assert actual == [(row_no, *fields) for row_no, fields in enumerate(expected)]


def test_validation_reports_metrics_only_for_valid_files(spark):
    contents = ["text,a\n1\n\n2,3\n", "Text", "a\n1,", 'a\n1,2\n"', "\r\n"]
    assert collect_tuples(
        validate_files(make_contents_df(spark, contents)).drop("bundle", "id")
    ) == [
        ("ok", 2, 2, 1, True),
        ("ok", 1, 0, 0, False),
        ("long_record", None, None, None, None),
        ("open_quote", None, None, None, None),
        ("no_header", None, None, None, None),
    ]


def test_column_type_is_inferred_from_all_values(spark):
    columns = {
        "whole": (["007", "-1", "+5"], "bigint"),
        "huge": (["1", "9223372036854775808", "NA"], "double"),
        "decimal": ([".5", "1.", "-2.5e-03"], "double"),
        "infinite": (["inf", "-inf", "1"], "double"),
        "truth": (["TRUE", "false", ""], "boolean"),
        "blend": (["true", "1", "0"], "string"),
        "padded": (["1", " 2", "3\n"], "string"),
        "date": (["2025-03-01"] * 3, "string"),
        "void": (["", "null", "NaN"], "double"),
    }
    first_csv = as_csv([columns, *zip(*(values for values, _ in columns.values()))])
    files_df = make_contents_df(
        spark, [first_csv, "late,whole\nx,1", "broken\n1,2", "lone"]
    )
    profile_df = describe_bundles(files_df, "bundle", "id")
    expected = [
        (
            name,
            dtype,
            1 + (name == "whole"),
            sum(value in NULL_TOKENS for value in values) + (name != "whole"),
        )
        for name, (values, dtype) in columns.items()
    ]
    actual = collect_tuples(profile_df.orderBy("column_no").drop("bundle", "column_no"))
    assert actual == [*expected, ("late", "string", 1, 3), ("lone", "double", 1, 4)]


def test_loading_local_file_matches_pandas(spark, tmp_path):
    texts = [text for text in TRICKY_TEXTS if "\x00" not in text]
    rows = [[text, i, i / 4, i > 3] for i, text in enumerate(texts)]
    path = tmp_path / "data set+1.csv"
    path.write_bytes(
        (BOM + as_csv([["text", "label", "score", "flag"], *rows], "\r\n")).encode()
    )
    source = load_dataset(
        spark, DatasetConfig(type="local", path=str(path), format="CSV")
    )
    expected = pd.read_csv(path).astype(object)
    assert collect_ordered(source.rows) == list(
        expected.where(expected.notna(), None).itertuples(index=False, name=None)
    )
    types = [field.dataType.simpleString() for field in data_fields(source.rows)]
    assert types == ["string", "bigint", "double", "boolean"]
    assert source.null_text == "nan"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_explicit_and_inferred_schemas_produce_same_rows_and_ids(
    spark, tmp_path, line_end
):
    for name in ("b.csv", "a.csv"):
        rows = [
            ["text", "n"],
            *((name + text, i) for i, text in enumerate(TRICKY_TEXTS)),
            ["NA", ""],
        ]
        (tmp_path / name).write_bytes(as_csv(rows, line_end).encode())
    inferred_df, explicit_df = (
        load_dataset(
            spark, DatasetConfig(type="local", path=str(tmp_path), schema=schema)
        ).rows
        for schema in (None, "text string, n bigint")
    )
    assert_same_rows(
        explicit_df.select(inferred_df.columns).collect(), inferred_df.collect()
    )


@pytest.mark.parametrize("schema", [None, "id bigint, text string"])
def test_handles_mixed_line_endings_and_malformed_files_with_or_without_schema(
    spark, tmp_path, schema
):
    contents = [
        "id,text\n1,a\r\n2,b\n",
        "text\r\na\nb\nc\r\n",
        'id,text\n1,"a\n2,b\n3,c\n',
        "id,text\n1\n2,b\n",
        "",
    ]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content.encode())
    source = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path), schema=schema)
    )
    assert collect_ordered(source.rows) == [
        (1, "a"),
        (2, "b"),
        (None, "a"),
        (None, "b"),
        (None, "c"),
        (1, None),
        (2, "b"),
    ]
    assert dict(collect_tuples(source.rejected.select("file_name", "reason"))) == {
        "2": "open_quote",
        "4": "no_header",
    }


def test_bundle_schema_resolves_columns_by_name_and_nulls_invalid_values(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "score,other,text,text\n-inf,x,007,second\nInfinity,x,1.0\n1d\n"
    )
    schema = "text string, score double, absent int"
    config = DatasetConfig(
        type="kaggle", download_dir=str(tmp_path), files=("a.csv",), schema=schema
    )
    source = load_dataset(spark, config)
    assert collect_ordered(source.rows) == [
        ("007", float("-inf"), None),
        ("1.0", None, None),
        (None, None, None),
    ]


def test_parsing_large_file_does_not_shuffle_text(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df, label, **metrics):
        df.explain("formatted")
        return materialize_measured(df, label, **metrics)

    monkeypatch.setattr(csv_files, "materialize_measured", explain_and_materialize)
    (tmp_path / "0").write_text(
        as_csv([["text"], *([f"{i:01000}\n,"] for i in range(10_000))])
    )
    files = read_csv_files(spark, [str(tmp_path)])
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and not re.search(
        r"\b(text|content|fields|inside|outside)#", "\n".join(exchanges)
    )
    assert (files.n_records, files.n_broken, files.sound().count()) == (10_000, 0, 10)


def test_large_file_with_cr_line_endings_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    content = as_csv([["text"], *([f"line\r{i}"] for i in range(400))], "\r")
    (tmp_path / "0").write_bytes(content.encode())
    chunk_dfs = []
    monkeypatch.setattr(
        csv_files,
        "cut_into_pieces",
        lambda df: chunk_dfs.append(df) or cut_into_pieces(df),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        files = read_csv_files(
            spark,
            [str(tmp_path)],
            infer_types=False,
            max_whole_file_bytes=10,
            piece_bytes=200,
        )
        splits = sorted({chunk.split for chunk in chunk_dfs[0].collect()})
    n_splits = len(splits)
    max_bytes = max(
        end - start for start, end in zip(splits, [*splits[1:], len(content)])
    )
    assert n_splits > 3 and max_bytes < 300
    assert_read_as_expected(files, [content], lambda uri: 0)


@pytest.mark.parametrize("max_whole_file_bytes", [1, 1000])
def test_encoding_error_takes_precedence_regardless_of_file_size(
    spark, tmp_path, max_whole_file_bytes
):
    # These synthetic files are intentionally malformed.
    (tmp_path / "0").write_bytes(b"a\n1,2\n\xe9\n")
    (tmp_path / "1").write_bytes(b'a\n\xe9\n1\n"open\n')
    files = read_csv_files(
        spark, [str(tmp_path)], max_whole_file_bytes=max_whole_file_bytes, piece_bytes=1
    )
    assert [row.reason for row in files.broken().collect()] == ["bad_encoding"] * 2


def test_bundle_unions_files_in_listed_order(spark, tmp_path):
    files = {
        "z[1].csv": "text,label\nfirst,1\n",
        "a.csv": "label,Text,text\ngood,upper,007\n",
        "other.csv": "x\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    listed_files = ("z[1].csv", "a.csv", "z[1].csv")
    source = load_dataset(
        spark,
        DatasetConfig(type="kaggle", download_dir=str(tmp_path), files=listed_files),
    )
    assert list(map(spelling, data_fields(source.rows))) == ["text", "label", "Text"]
    assert collect_ordered(source.rows) == [
        ("first", "1", None),
        ("007", "good", "upper"),
        ("first", "1", None),
    ]
    assert source.count() == 3


@pytest.mark.parametrize(
    ("name", "content"),
    [("empty.csv", ""), ("_long.csv", "text\nb,c\n"), ("missing.csv", None)],
)
def test_missing_or_malformed_listed_file_raises(spark, tmp_path, name, content):
    (tmp_path / "a.csv").write_text("text\na\n")
    if content is not None:
        (tmp_path / name).write_text(content)
    config = DatasetConfig(
        type="kaggle", download_dir=str(tmp_path), files=("a.csv", name)
    )
    with pytest.raises(Exception, match=name):
        load_dataset(spark, config).require_whole()


def test_empty_bundle_has_no_rows_or_columns(spark):
    source = load_dataset(spark, DatasetConfig(type="kaggle"))
    assert (data_fields(source.rows), source.rows.count()) == ([], 0)


def test_unnamed_column_gets_pandas_default_name(spark, tmp_path):
    pd.DataFrame({"text": ["a"]}).to_csv(tmp_path / "a.csv")
    df = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path / "*.csv"))
    ).rows
    assert list(map(spelling, data_fields(df))) == list(
        pd.read_csv(tmp_path / "a.csv").columns
    )


def test_columns_with_duplicate_names_are_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,a,a.1,,Unnamed: 3,a\n0,1,2,3,4,5\n")
    df = load_dataset(spark, DatasetConfig(type="local", path=str(tmp_path))).rows
    assert list(map(spelling, data_fields(df))) == list(
        pd.read_csv(tmp_path / "a.csv").columns
    )
    assert collect_ordered(df) == [(0, 1, 2, 3, 4, 5)]


def test_na_values_override_default_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text\nNA\n-\n")
    source = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path), na_values=("-",))
    )
    assert collect_ordered(source.rows) == [("NA",), (None,)]
