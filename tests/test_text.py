import json
import random
import re
import struct
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, TimestampNTZType

from answerloom.columns import MissingColumnError
from answerloom.functions.seeding import row_seed
from answerloom.functions.templates import render_template
from answerloom.functions.times import from_epoch_millis, hour_start, to_epoch_millis
from answerloom.functions.tokens import count_words
from answerloom.operators.prompts import build_prompts, render_prompt
from answerloom.session import create_local_dataframe, session_settings
from tests.support import TRICKY_TEXTS, get_executed_plan, collect_tuples

NATIVE_TEMPLATES = [
    "",
    "const",
    "{text}",
    "Say: {text}",
    "{text} / {text}",
    "{{q: {text}}} 100%",
    "{{{{text}}}}",
    "{text!s}",
    "{text:.2}",
    "{text:.0}",
    "{text:*^8}",
    "{text:*^9}",
    "{text:>7}",
    "{text:7}",
    "{text:\N{ROCKET}<7.3s}",
    "{text:<<7}",
]
PYTHON_TEMPLATES = ["{text!r}", "{text!a}", "{text[0]}", "{text!r:>12}", "{text:07}"]


def shown(spark, values, ddl, **options):
    df = create_local_dataframe(spark, [(value,) for value in values], f"value {ddl}")
    return [
        row[0] for row in df.select(render_prompt(df, "value", **options)).collect()
    ]


def test_template_rendering_matches_str_format(spark):
    templates = NATIVE_TEMPLATES + PYTHON_TEMPLATES
    texts_df = create_local_dataframe(
        spark, [(text,) for text in TRICKY_TEXTS], "text string"
    )
    rendered_df = texts_df.select(
        *(render_template(template, col("text")) for template in templates)
    )
    assert collect_tuples(rendered_df) == [
        tuple(template.format(text=text) for template in templates)
        for text in TRICKY_TEXTS
    ]


def test_common_templates_avoid_python_udfs(spark):
    text_col = col("id").cast("string")
    assert "Python" not in get_executed_plan(
        spark.range(3).select(
            *(render_template(template, text_col) for template in NATIVE_TEMPLATES)
        )
    )


@pytest.mark.parametrize(
    ("template", "error"),
    [
        ("{other}", KeyError),
        ("{Text}", KeyError),
        ("{}", IndexError),
        ("{0}", IndexError),
        ("{text", ValueError),
        ("{text} }", ValueError),
        ("{text.upper}", ValueError),
        ("{text!x}", ValueError),
        ("{text:{text}}", ValueError),
        ("{text:d}", ValueError),
    ],
)
def test_rejects_invalid_templates_before_reading_rows(spark, template, error):
    with pytest.raises(error):
        render_template(template, col("text"))


def test_doubles_render_as_shortest_repr(spark):
    rng = random.Random(1)
    numbers = [
        1e7,
        -0.0,
        1e16,
        1.5e-5,
        0.0001,
        2e23,
        5e-324,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    assert shown(spark, [*numbers, None], "double") == [*map(repr, numbers), "None"]


@pytest.mark.parametrize(
    ("ddl", "value", "text"),
    [
        ("boolean", True, "True"),
        ("boolean", False, "False"),
        ("bigint", 2**53 + 1, "9007199254740993"),
        ("float", 0.1, "0.1"),
        ("decimal(5, 2)", Decimal("1.50"), "1.50"),
        ("date", date(2025, 3, 1), "2025-03-01"),
        (
            "timestamp_ntz",
            datetime(2025, 3, 1, 0, 0, 0, 7),
            "2025-03-01 00:00:00.000007",
        ),
    ],
)
def test_scalar_rendering_matches_python_str(spark, ddl, value, text):
    assert shown(spark, [value, None], ddl, null_text="nan") == [text, "nan"]


def test_nested_values_render_as_json(spark):
    values = [{"tags": ["a", None, 'q"'], "votes": None}, {"tags": [], "votes": 3}]
    assert (
        list(
            map(
                json.loads,
                shown(spark, values, "struct<tags: array<string>, votes: bigint>"),
            )
        )
        == values
    )


def test_prompt_column_is_appended_or_overwritten_in_place(spark):
    appended_df = build_prompts(
        create_local_dataframe(spark, [("hello",), ("world",)], "text string"),
        template="Say: {text}",
    )
    assert appended_df.columns == ["text", "generated_response", "prompt"]
    assert [row.prompt for row in appended_df.collect()] == ["Say: hello", "Say: world"]
    overwritten_df = build_prompts(
        create_local_dataframe(spark, [("p", 1)], "prompt string, `a.b` int"),
        "prompt",
        "<{text}>",
    )
    assert overwritten_df.columns == ["prompt", "a.b", "generated_response"]
    assert collect_tuples(overwritten_df) == [("<p>", 1, None)]


def test_missing_text_column_error_lists_available_columns(spark):
    with pytest.raises(
        MissingColumnError, match=r"text_column is 'text'.*\['other', 'Text'\]"
    ):
        build_prompts(create_local_dataframe(spark, [], "other string, Text string"))


def test_word_count_splits_only_on_space_tab_cr_and_lf(spark):
    texts = [*TRICKY_TEXTS, "", " a  b\t\r\nc ", "a\fb\vc"]
    counts_df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select(count_words(col("text")))
    assert [row[0] for row in counts_df.collect()] == [
        len(re.findall("[^ \t\r\n]+", text)) for text in texts
    ]


def test_row_seed_is_derived_from_hash_prefix(spark):
    assert spark.range(7, 8).select(row_seed(42, col("id"))).first()[0] == 4291569154


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1999)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 1)
    times_df = create_local_dataframe(
        spark, [(dst_gap_time,), (pre_epoch_time,), (None,)], "time timestamp_ntz"
    )
    millis = to_epoch_millis(col("time"), TimestampNTZType())
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert collect_tuples(
            times_df.select(
                millis, hour_start(col("time")), from_epoch_millis(millis, DateType())
            )
        ) == [
            (1741487400001, datetime(2025, 3, 9, 2), date(2025, 3, 9)),
            (-1000, datetime(1969, 12, 31, 23), date(1969, 12, 31)),
            (None, None, None),
        ]
