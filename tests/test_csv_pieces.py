"""Test CSV chunk analysis and field splitting against a character-by-character reference parser."""

from itertools import product

from pyspark.sql.functions import col

from answerloom.functions.csv_text import split_fields
from answerloom.session import create_local_dataframe
from answerloom.sources.csv_pieces import examine_chunk
from tests.support import collect_tuples


def all_texts(alphabet, max_length):
    return (
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    )


def read(text, state="between"):
    """Return each record's end offset and fields, and whether the text ends inside a quoted field."""
    records, fields = [], [""]
    for offset, char in enumerate(text):
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            state, fields[-1] = "quoted", fields[-1] + char
        elif char in "\r\n":
            records += [] if state == "between" else [(offset, fields)]
            state, fields = "between", [""]
        elif char == ",":
            state, fields = "field", [*fields, ""]
        elif char == '"' and state in ("between", "field"):
            state = "quoted"
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return (
        records + ([] if state == "between" else [(len(text), fields)]),
        state == "quoted",
    )


def test_examine_chunk_matches_reference_parser_for_both_quote_states():
    for text in all_texts('a",\n\r', 7):
        (outside_records, opens_quote), (inside_records, stays_open) = read(text), read(
            text, "quoted"
        )
        assert examine_chunk(text.encode()) == {
            "is_utf8": True,
            "n_if_outside": len(outside_records),
            "leading_bytes": outside_records[0][0] if outside_records else None,
            "opens": opens_quote,
            "n_if_inside": len(inside_records) - 1,
            "continued_bytes": inside_records[0][0],
            "stays_open": stays_open,
        }, text


def test_split_fields_unquotes_all_short_records(spark):
    parsed = {text: read(text) for text in all_texts('\N{ROCKET}",', 8) if text}
    expected = {
        text: records[0][1]
        for text, (records, in_quotes) in parsed.items()
        if not in_quotes
    }
    records = create_local_dataframe(spark, zip(expected), "record string").repartition(
        2
    )
    assert (
        dict(collect_tuples(records.select("record", split_fields(col("record")))))
        == expected
    )
