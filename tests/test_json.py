import json
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from answerloom import DatasetConfig
from answerloom.backends.stand_ins import DigestModel
from answerloom.columns import ROW_ID, data_fields, spelling
from answerloom.functions.json_text import is_json
from answerloom.operators.prompts import render_text
from answerloom.session import create_local_dataframe, session_settings
from answerloom.sources.json_documents import load_documents
from answerloom.sources.json_lines import (
    check_files,
    load_lines,
    filter_loaded_lines,
    parse_lines,
)
from answerloom.sources.json_records import describe_columns
from answerloom.sources.loader import load_dataset
from tests.support import (
    TRICKY_TEXTS,
    collect_ordered,
    make_job,
    part_files,
    parse_strict_json,
    read_saved_records,
    collect_tuples,
)

SCHEMA = "text string, label bigint, score double, tags array<string>"
PARAMETRIZE_PARSE_MODES = pytest.mark.parametrize(
    "ddl", [None, "struct<>", "text string, Text string, a string, n double"]
)

# Synthetic malformed lines that a lenient parser would fully or partially accept.
MALFORMED = [
    '{"a":1}{"a":2}',
    '{"a":1} x',
    '{"a":1},{"a":2}',
    '{"a":1},"b":{}',
    '{"a":1}}',
    '{"a":1}}}',
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"\t"}',
    '{"a":"x\t,"b":1}',
    '{"a":"\\x"}',
    '{"a":1',
    '{"a":1}//',
    "\f{}",
    '[{"a":1}]',
    "null",
    "3",
    '"text"',
    '""',
]
EQUIVALENT_JSON_VALUES = [
    "[1.0,2]",
    "[1,2]",
    "-0.0",
    "0.0",
    "1e2",
    "100.0",
    '{"b":1,"a":2}',
    '{"a":2,"b":1}',
]


def make_lines_df(spark, lines):
    return create_local_dataframe(
        spark, enumerate(lines), "line_id bigint, raw_line string"
    ).repartition(3)


@PARAMETRIZE_PARSE_MODES
def test_loads_only_lines_with_exactly_one_valid_json_object(spark, ddl):
    lines = ["", " \t", "{}", ' {"a": 1}\r\n', *MALFORMED]
    parsed_df = parse_lines(
        make_lines_df(spark, lines), ddl and StructType.fromDDL(ddl)
    ).orderBy("line_id")
    statuses = [row.status for row in parsed_df.select("status").collect()]
    assert statuses == ["blank"] * 2 + ["loaded"] * 2 + ["malformed"] * len(MALFORMED)


@PARAMETRIZE_PARSE_MODES
def test_validation_matches_python_parser_on_fuzzed_lines(spark, ddl):
    # Fuzz a synthetic line by generating thousands of variants, each with a small mutation.
    rng = random.Random(3)
    valid_line = '{"text": "a\\n\\u00e9", "n": [-1.5e3, 0, true, null], "m": {"k": ""}}'
    lines = []
    for _ in range(4000):
        offset = rng.randrange(len(valid_line) + 1)
        lines.append(
            valid_line[:offset]
            + rng.choice(["", *'{}[]",:\\ \t0-.e+'])
            + valid_line[offset + rng.randrange(3) :]
        )

    def validate_with_python(line):
        try:
            return True, isinstance(parse_strict_json(line), dict)
        except ValueError:
            return False, False

    lines_df = make_lines_df(spark, lines).withColumn(
        "is_json", is_json(col("raw_line"))
    )
    parsed_df = parse_lines(lines_df, ddl and StructType.fromDDL(ddl))
    actual_df = parsed_df.orderBy("line_id").select(
        "is_json", col("status") == "loaded"
    )
    assert list(zip(lines, collect_tuples(actual_df))) == [
        (line, validate_with_python(line)) for line in lines
    ]


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    cases = {
        '{"text":"a","label":9007199254740993,"score":1,"tags":["x",null]}': (
            "a",
            2**53 + 1,
            1.0,
            ["x", None],
        ),
        '{"text":7,"label":"1","score":"0.5","tags":[1]}': ("7", None, None, None),
        '{"text":1.0,"label":1.0,"score":2.5e-07,"tags":"x"}': (
            "1.0",
            None,
            2.5e-7,
            None,
        ),
        '{"text":[1, "a"],"label":9223372036854775808,"score":true,"tags":[]}': (
            '[1,"a"]',
            None,
            None,
            [],
        ),
        '{"Text":"upper","meta":{"text":"inner"},"label":null,"tags":[["x"]]}': (
            None,
            None,
            None,
            None,
        ),
        '{"text":"first","label":1,"text":"null"}': ("null", 1, None, None),
        '{"text":{"z":1.0, "a":2},"meta":{"k":1,"k":2}}': (
            '{"z":1.0,"a":2}',
            None,
            None,
            None,
        ),
        '{"text":false,"score":0.1234567890123456789}': (
            "false",
            None,
            0.1234567890123456789,
            None,
        ),
    }
    source = load_lines(
        make_lines_df(spark, cases), "line_id", schema=StructType.fromDDL(SCHEMA)
    )
    assert collect_ordered(source.rows.drop("line_id")) == list(cases.values())
    assert source.rejected is None


def test_columns_are_described_in_order_of_first_appearance(spark):
    lines = [
        '{"b":1,"a":null,"b":"last"}',
        "cut {",
        '{"B":true,"n":1,"a":null,"list":[],"any":1}',
        '{"n":1.5,"any":"1","record":{},"big":18446744073709551616,"b":null}',
    ]
    column_stats_df = describe_columns(
        filter_loaded_lines(parse_lines(make_lines_df(spark, lines))), ["line_id"]
    )
    assert collect_tuples(column_stats_df.orderBy("first_seen").drop("first_seen")) == [
        ("b", "string", 2, 1),
        ("a", "void", 2, 2),
        ("B", "boolean", 1, 0),
        ("n", "double", 2, 0),
        ("list", "array", 1, 0),
        ("any", "mixed", 2, 0),
        ("record", "struct", 1, 0),
        ("big", "double", 1, 0),
    ]


def test_duplicate_nested_key_keeps_last_value(spark):
    lines_df = make_lines_df(spark, ['{"text":{"k":1,"k":2}}', '{"text":1.0}'])
    df = load_lines(lines_df, "line_id", text_column="text").rows
    assert collect_ordered(df.withColumn("text", render_text(df, "text"))) == [
        (0, '{"k":2}'),
        (1, "1.0"),
    ]


@pytest.mark.parametrize("ddl", [None, "text string"])
def test_equivalent_values_stay_distinct_regardless_of_schema_or_session_config(
    spark, ddl
):
    lines = [
        f'{{"text": {text}, "meta": {{"k": 1, "k": 2}}}}'
        for text in EQUIVALENT_JSON_VALUES
    ]
    schema = ddl and StructType.fromDDL(ddl)
    documents_df = create_local_dataframe(
        spark, [(0, f"[{','.join(lines)}]")], "id int, content string"
    )
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        jsonl_source = load_lines(make_lines_df(spark, lines), "line_id", schema=schema)
        for source in (jsonl_source, load_documents(documents_df, "id", schema=schema)):
            rendered_rows = collect_ordered(
                source.rows.withColumn("shown", render_text(source.rows, "text"))
            )
            assert (source.rejected, [row[-1] for row in rendered_rows]) == (
                None,
                EQUIVALENT_JSON_VALUES,
            )


@pytest.mark.parametrize("output_format", ["jsonl", "json"])
def test_saved_nested_values_preserve_number_format_and_key_order(
    spark, tmp_path, output_format
):
    lines = [
        f'{{"text":{text},"meta":{{"z":1.0,"k":2}},"none":null'
        for text in [*EQUIVALENT_JSON_VALUES, '"0.0"']
    ]
    source = load_lines(make_lines_df(spark, [line + "}" for line in lines]), "line_id")
    result = make_job(spark, tmp_path, DigestModel(), output_format=output_format).run(
        source
    )
    output_text = "".join(part.read_text() for part in part_files(result.output.path))
    assert [line[1:] in output_text for line in lines] == [True] * len(
        EQUIVALENT_JSON_VALUES
    ) + [False]
    actual_df = result.rows.orderBy("line_id").select(
        render_text(result.rows, "text"), render_text(result.rows, "meta")
    )
    assert collect_tuples(actual_df) == [
        (text, '{"z":1.0,"k":2}') for text in EQUIVALENT_JSON_VALUES
    ]


def test_json_key_colliding_with_id_column_is_renamed(spark):
    df = load_lines(
        make_lines_df(spark, ['{"line_id":"theirs","a.b":1}']), "line_id"
    ).rows
    assert list(map(spelling, data_fields(df))) == ["line_id", "line_id_1", "a.b"]
    assert collect_ordered(df) == [(0, "theirs", 1)]


def test_check_files_reports_first_malformed_line(spark):
    lines = [
        ("a", 10, ""),
        ("a", 30, "oops"),
        ("a", 20, '{"text":null}'),
        ("a", 20, '{"text":null}'),
        ("a", 40, "[]"),
    ]
    df = create_local_dataframe(
        spark,
        [*lines, ("b", 50, '{"text":""}')],
        "file_name string, line_id bigint, raw_line string",
    )
    assert sorted(collect_tuples(check_files(df))) == [
        ("a", 4, 1, 2, 1, 3, False),
        ("b", 1, 0, 0, 0, None, True),
    ]


@pytest.mark.parametrize("split_bytes", [100, 1 << 20])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, split_bytes):
    texts = TRICKY_TEXTS[:-1]
    names = ["a b.jsonl", "a+.jsonl", "a.jsonl"]
    for name in names:
        (tmp_path / name).write_text(
            "\n".join(["", "oops", *(json.dumps({"text": text}) for text in texts)])
        )
    split_config = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 5,
    }
    with session_settings(spark, split_config):
        source = load_dataset(
            spark, DatasetConfig(type="local", path=str(tmp_path), format="jsonl")
        )
    actual = collect_ordered(source.rows.withColumn("id", col(ROW_ID)))
    assert actual == [
        (text, f"{name}:{line_no}")
        for name in names
        for line_no, text in enumerate(texts, start=3)
    ]
    assert sorted(collect_tuples(source.rejected)) == [
        (name, 2, "bad_json", "oops") for name in names
    ]
    with pytest.raises(ValueError, match="'a b.jsonl', 'line_no': 2"):
        source.require_whole()


def test_loads_supported_layouts_and_rejects_invalid_documents(spark):
    valid_cases = {
        ' [{"text":"a","label":1},{}] ': [
            (0, "records", "a", 1),
            (1, "records", None, None),
        ],
        '{"label":[1,"2"],"text":[null,5]}': [
            (0, "lists", None, 1),
            (1, "lists", "5", None),
        ],
        '{"x\\"":{"9":0},"text":{"4":"a"},"label":{"4":2}}': [
            (4, "indexed", "a", 2),
            (9, "indexed", None, None),
        ],
        '{"text":["old"],"text":["new"]}': [(0, "lists", "new", None)],
        '{"text":{"1":"x"},"label":{"01":5}}': [(1, "indexed", "x", 5)],
        "[]": [],
        "{}": [],
        '{"text":[]}': [],
    }
    invalid_cases = {
        " ": "empty",
        '[{"text":"a"},{"te': "bad_json",
        '{"text":["a"]}\n{"text":["b"]}': "bad_json",
        '{"text":["a"],"label":[]}': "uneven_columns",
        '[{"text":"a"},null]': "unknown_layout",
        '[{"text":"a"},1]': "unknown_layout",
        '{"error":"expired"}': "unknown_layout",
        '[["a"]]': "unknown_layout",
        '{"text":{"9223372036854775808":"a"}}': "unknown_layout",
        '{"text":{"first":"a"}}': "unknown_layout",
        '{"text":{"0":"a"},"label":null}': "unknown_layout",
        '{"text":{"0":"a"},"label":[1]}': "unknown_layout",
    }
    documents_df = create_local_dataframe(
        spark, enumerate([*valid_cases, *invalid_cases]), "id int, content string"
    )
    schema = StructType.fromDDL("text string, label bigint")
    source = load_documents(
        documents_df, "id", keep=["record_no", "layout"], schema=schema
    )
    assert collect_ordered(source.rows) == [
        record for records in valid_cases.values() for record in records
    ]
    assert [reason for _, reason in sorted(collect_tuples(source.rejected))] == list(
        invalid_cases.values()
    )


def test_large_documents_yield_same_records_in_every_layout(spark):
    texts = [f"text {i}" for i in range(20_000)]
    layouts = [
        [{"text": text, "label": i} for i, text in enumerate(texts)],
        {"text": texts, "label": list(range(len(texts)))},
        {
            "text": dict(enumerate(texts)),
            "label": {i: i for i in reversed(range(len(texts)))},
        },
    ]
    documents_df = create_local_dataframe(
        spark, enumerate(map(json.dumps, layouts)), "id int, content string"
    )
    assert (
        collect_ordered(load_documents(documents_df, "id").rows)
        == [(text, i) for i, text in enumerate(texts)] * 3
    )


def test_document_files_load_as_one_dataset_with_inferred_schema(spark, tmp_path):
    (tmp_path / "2.json").write_text(
        '{"text": {"10": "c", "9": "b"}, "id": {"9": "007"}}'
    )
    (tmp_path / "1.json").write_text(
        '\N{BYTE ORDER MARK}[\n  {"votes": 1, "text": "a"}\n]'
    )
    df = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path), format="json")
    ).rows
    assert list(map(spelling, data_fields(df))) == ["votes", "text", "id"]
    assert collect_ordered(df) == [
        (1, "a", None),
        (None, "b", "007"),
        (None, "c", None),
    ]


def test_loads_array_of_arrays_and_rejects_empty_file(spark, tmp_path):
    (tmp_path / "grid.json").write_text('[["a", 1], [], ["b"]]')
    (tmp_path / "no bytes.json").touch()
    source = load_dataset(
        spark, DatasetConfig(type="local", path=str(tmp_path), format="json")
    )
    assert list(map(spelling, data_fields(source.rows))) == ["0", "1"]
    assert collect_ordered(source.rows) == [("a", 1), (None, None), ("b", None)]
    assert collect_tuples(source.rejected) == [("no bytes.json", "empty")]


@pytest.mark.parametrize("file_format", ["jsonl", "json"])
def test_preserves_exact_numbers_when_cast_to_double_is_lossy(
    spark, tmp_path, file_format
):
    texts = ["1", "1.0", "2.5", "9007199254740993", "9007199254740992"]
    records = [
        f'{{"text":{text},"id":{2**64 - i},"score":{i or 0.1 + 0.2}}}'
        for i, text in enumerate(texts)
    ]
    (tmp_path / "data").write_text(
        "\n".join(records) if file_format == "jsonl" else f"[{','.join(records)}]"
    )
    dataset = {"type": "local", "path": str(tmp_path / "data"), "format": file_format}
    result = make_job(spark, tmp_path, DigestModel(), dataset).run()
    saved_rows = [
        (record["prompt"], record["id"])
        for record in read_saved_records(result.output.path)
    ]
    assert sorted(saved_rows) == sorted(
        (text, 2**64 - i) for i, text in enumerate(texts)
    )
    assert dict(result.rows.dtypes)["score"] == "double"
    parquet_df = (
        make_job(spark, tmp_path, DigestModel(), dataset, output_format="parquet")
        .run()
        .rows
    )
    assert sorted(collect_tuples(parquet_df.select("text", "id"))) == sorted(saved_rows)
    assert (
        make_job(spark, tmp_path, DigestModel(), dataset | {"exact_numbers": False})
        .run()
        .counts.saved
        == 3
    )
