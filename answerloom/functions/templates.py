"""Prompt templates: ``str.format`` strings whose only field is ``text``."""

import re
from string import Formatter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    greatest,
    length,
    lit,
    repeat,
    shiftright,
    substring,
)
from pyspark.sql.types import StringType

_FIELD_NAME_PATTERN = re.compile(r"text(\[[0-9]+\])?")
_FORMAT_SPEC_PATTERN = re.compile(
    r"(?:(?P<fill>.)?(?P<align>[<>^]))?(?P<width>[1-9][0-9]{0,8})?(?:\.(?P<clip>[0-9]{1,9}))?s?",
    re.DOTALL,
)


class TemplateField(NamedTuple):
    """A replacement field: ``{name!conversion:spec}``."""

    name: str
    conversion: str | None
    spec: str

    def __str__(self) -> str:
        return (
            "{"
            + self.name
            + (f"!{self.conversion}" if self.conversion else "")
            + f":{self.spec}"
            + "}"
        )


def split_template(template: str) -> list[str | TemplateField]:
    """Split a template into literal text and replacement fields.

    Raises the same errors as ``str.format``: ``KeyError`` for an unknown name, ``IndexError`` for a positional field
    and ``ValueError`` for malformed syntax. Attribute access and nested fields are also rejected.
    """
    parts: list[str | TemplateField] = []
    for literal, name, spec, conversion in Formatter().parse(template):
        if literal:
            parts.append(literal)
        if name is not None:
            parts.append(_validate_field(TemplateField(name, conversion, spec)))
    return parts


def _validate_field(field: TemplateField) -> TemplateField:
    arg_name = re.split(r"[.\[]", field.name)[0]
    if not arg_name or arg_name.isdigit():
        raise IndexError("a template has no positional fields; write {text}")
    if arg_name != "text":
        raise KeyError(f"a template can only refer to text, not to {arg_name}")
    is_static_spec = not set(field.spec) & set("{}")
    if not (
        _FIELD_NAME_PATTERN.fullmatch(field.name)
        and field.conversion in (None, "r", "s", "a")
        and is_static_spec
    ):
        raise ValueError(f"{field} is not a valid template field")
    return field


def render_template(template: str, text: Column) -> Column:
    """Apply ``template.format(text=text)`` to a non-null string column.

    Substitution, truncation and padding use native Spark expressions. Only quoting and indexing need a Python UDF.
    """
    parts = [
        lit(part) if isinstance(part, str) else _render_field(part, text)
        for part in split_template(template)
    ]
    return concat(*parts) if parts else lit("")


def _render_field(field: TemplateField, text: Column) -> Column:
    # Fail fast, before any rows are read, if the format spec is invalid for strings.
    format("", field.spec)
    spec_match = _FORMAT_SPEC_PATTERN.fullmatch(field.spec)
    if field.name != "text" or field.conversion in ("r", "a") or not spec_match:
        return _format_with_udf(str(field), text)
    if spec_match["clip"]:
        text = substring(text, 1, int(spec_match["clip"]))
    if spec_match["width"]:
        text = _pad(
            text,
            int(spec_match["width"]),
            spec_match["fill"] or " ",
            spec_match["align"] or "<",
        )
    return text


def _pad(text: Column, width: int, fill: str, align: str) -> Column:
    total_padding = greatest(width - length(text), lit(0))
    left_padding = {"<": lit(0), ">": total_padding, "^": shiftright(total_padding, 1)}[
        align
    ]
    return concat(
        repeat(lit(fill), left_padding),
        text,
        repeat(lit(fill), total_padding - left_padding),
    )


def _format_with_udf(format_string: str, text: Column) -> Column:
    def format_field(texts: pa.Array) -> pa.Array:
        return pa.array(
            [format_string.format(text=value) for value in texts.to_pylist()],
            pa.string(),
        )

    return arrow_udf(format_field, StringType())(text)
