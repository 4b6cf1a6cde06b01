"""Tests for loading large JSON documents. All documents are synthetic, and many are intentionally malformed."""

import io
import json
import random
import tracemalloc
from collections import deque

import pyarrow as pa
import pytest

from answerloom.columns import data_fields
from answerloom.functions.json_cursor import JsonCursor
from answerloom.session import create_local_dataframe
from answerloom.sources import json_documents
from answerloom.sources.json_documents import load_document_files, parse_documents
from answerloom.sources.json_layouts import read_document, stream_document
from tests.compare import assert_same_rows
from tests.support import TRICKY_TEXTS

VALID_DOCUMENTS = [
    json.dumps(
        [{"text": text, "n": 1.5e-7} for text in TRICKY_TEXTS[:-1]], ensure_ascii=False
    ),
    '\N{BYTE ORDER MARK} [ {"text":"\\ud83d\\ude80","text":[1,{"a":null}]} , {} ]\n',
    '[["a",true],[],[-12.5e+3]]',
    '{"n":[0],"text":["a",false],"n":[1,22222]}',
    '{"text":7,"n":{},"text":{"10":"c","9":"b","09":"later"}}',
    '{"late":[],"text":[]}',
]
EDGE_CASE_DOCUMENTS = [
    "",
    " \n",
    "[]",
    "{}",
    "12",
    '"a"',
    "[{},1]",
    "[{},]",
    "[{}][]",
    '{"a":[1],"b":[]}',
    '{"a":{"x":1}}',
    "[NaN]",
]


def test_streaming_and_whole_file_reads_yield_same_records_and_rejections(
    spark, tmp_path
):
    rng = random.Random(0)
    contents = [
        text.encode()
        for text in [*VALID_DOCUMENTS, *EDGE_CASE_DOCUMENTS, "[" * 3000 + "]" * 3000]
    ]
    for content in rng.choices(contents[1 : len(VALID_DOCUMENTS)], k=300):
        offset = rng.randrange(len(content))
        inserted_bytes = bytes(rng.choices(b'",:[]{}1 \\\xff', k=rng.randint(0, 1)))
        contents.append(
            content[:offset]
            + inserted_bytes
            + content[rng.choice([offset, offset + 1, len(content)]) :]
        )
    for i, content in enumerate(contents):
        (tmp_path / f"{i:03}").write_bytes(content)
    in_memory = load_document_files(spark, str(tmp_path))
    streamed = load_document_files(
        spark, str(tmp_path), max_whole_file_bytes=0, buffer_bytes=3
    )
    assert (
        data_fields(streamed.rows) == data_fields(in_memory.rows)
        and streamed.count() == in_memory.count() > 100
    )
    assert_same_rows(streamed.rows.collect(), in_memory.rows.collect())
    assert_same_rows(streamed.rejected.collect(), in_memory.rejected.collect())


@pytest.mark.parametrize(
    ("opening", "element", "closing", "last_row"),
    [
        ("[", '{"text":"%s"}', "]", {"record_no": 9999}),
        ('{"text":[', '"%s"', "]}", {"record_no": 9999}),
        ("[", '{"text":"%s"}', ",{", {"reason": "bad_json"}),
        ('[{"text" "early"},', '{"text":"%s"}', "]", {"reason": "bad_json"}),
    ],
)
def test_streaming_memory_usage_is_bounded(opening, element, closing, last_row):
    content = (opening + ",".join([element % ("x" * 1000)] * 10_000) + closing).encode()
    tracemalloc.start()
    rows = stream_document(lambda: JsonCursor(io.BytesIO(content), 1 << 14))
    ((last_index, actual_last_row),) = deque(enumerate(rows), maxlen=1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        last_row.items() <= actual_last_row.items() and peak_bytes < len(content) // 50
    )
    assert (last_index == 0) == ("reason" in last_row)


def test_parsed_documents_do_not_accumulate_in_task_memory(spark, monkeypatch):
    def read_and_measure_memory(*args):
        return read_document(*args) | {"reason": str(pa.total_allocated_bytes())}

    monkeypatch.setattr(json_documents, "read_document", read_and_measure_memory)
    contents = [
        (i, json.dumps([{"n": i, "text": "word " * 1000}])) for i in range(2000)
    ]
    documents_df = create_local_dataframe(
        spark, contents, "id bigint, content string"
    ).repartition(1)
    parsed_rows = (
        parse_documents(documents_df).select("id", "fields.n.text", "reason").collect()
    )
    assert sorted(row[:2] for row in parsed_rows) == [(i, str(i)) for i in range(2000)]
    allocated_bytes = [int(row.reason) for row in parsed_rows]
    assert max(allocated_bytes) - min(allocated_bytes) < 2 << 20
