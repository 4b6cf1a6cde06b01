"""Detect and read tabular JSON layouts, either in memory or from a stream.

* ``records``: ``[{"text": "a"}]``
* ``lists``: ``{"text": ["a"]}``, where all lists have the same length
* ``indexed``: ``{"text": {"0": "a"}}``, with one record per row number found in any column; ``01`` parses as 1
* ``rows``: ``[["a"]]``, whose columns are named ``0``, ``1`` and so on
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import Any, NamedTuple

from answerloom.functions.json_cursor import JsonCursor
from answerloom.functions.json_values import to_field_entries

NAMED_LAYOUTS = ("records", "lists", "indexed")
ALL_LAYOUTS = (*NAMED_LAYOUTS, "rows")

_LAYOUT_CONTAINER_TYPES = {
    "records": (list, dict),
    "rows": (list, list),
    "lists": (dict, list),
    "indexed": (dict, dict),
}
_CONTAINER_TYPE_BY_BRACKET = {"[": list, "{": dict}
_ROW_NUMBER = re.compile(r"0*([0-9]{1,19})")
_INVALID_ROW_NUMBER = -1


class _ColumnStats(NamedTuple):
    """The type, value count and minimum row number of one member of a top-level JSON object."""

    kind: type | None
    size: int = 0
    first: int | None = None


def read_document(
    parse: Callable[[bytes], Any], content: bytes | None, layouts: Collection[str]
) -> dict:
    """Parse a document in memory and return its ``layout`` and numbered ``records``, or a rejection ``reason``."""
    if not (content or b"").strip(b" \t\r\n"):
        return {"reason": "empty"}
    try:
        document = parse(content)
        if isinstance(document, dict):
            result = _detect_columnar_layout(
                [
                    _compute_column_stats(type(values), _get_row_keys(values))
                    for values in document.values()
                ],
                layouts,
            )
        else:
            result = _detect_layout(
                type(document),
                set(map(type, document)) if isinstance(document, list) else set(),
                layouts,
            )
        if "reason" in result:
            return result
        return result | {
            "records": [
                (record_no, to_field_entries(record))
                for record_no, record in _extract_records(document)
            ]
        }
    except (ValueError, RecursionError):
        return {"reason": "bad_json"}


def stream_document(cursor_factory: Callable[[], JsonCursor]) -> Iterator[dict]:
    """Like :func:`read_document`, but in bounded memory: the first pass validates and the second yields rows.

    An array yields one row per record. A columnar object yields one row per value, with only that value in ``fields``.
    Sorting a record's rows by ``cell`` restores column order and keeps duplicate cells in document order.
    """
    try:
        result, columns = _scan_layout(cursor_factory())
    except (ValueError, RecursionError):
        result, columns = {"reason": "bad_json"}, {}
    if "reason" in result:
        yield result
        return
    cursor = cursor_factory()
    if cursor.peek() == "[":
        for record_no in cursor.items():
            yield result | {
                "record_no": record_no,
                "fields": to_field_entries(_as_record(cursor.value())),
            }
        return
    ordinals = {name: i for i, name in enumerate(columns)}
    first_record_no = min(
        (stats.first for _, stats in columns.values() if stats.size), default=None
    )
    for member_index, name in enumerate(cursor.items()):
        if member_index != columns[name][0]:
            _skip_column(cursor)
            continue
        yield result | {
            "record_no": first_record_no,
            "fields": to_field_entries({name: None}),
            "cell": [ordinals[name], -1],
        }
        for value_index, row_key in enumerate(cursor.items()):
            cell = {
                "record_no": _parse_row_number(row_key),
                "fields": to_field_entries({name: cursor.value()}),
            }
            yield result | cell | {"cell": [ordinals[name], value_index]}


def _scan_layout(
    cursor: JsonCursor,
) -> tuple[dict, dict[str, tuple[int, _ColumnStats]]]:
    """Return the layout or rejection reason, along with each column's member index and statistics.

    For duplicate column names, the last occurrence is used.
    """
    first_char, columns = cursor.peek(), {}
    if not first_char:
        return {"reason": "empty"}, columns
    if first_char == "{":
        columns = {
            name: (member_index, _skip_column(cursor))
            for member_index, name in enumerate(cursor.items())
        }
        result = _detect_columnar_layout(
            [stats for _, stats in columns.values()], ALL_LAYOUTS
        )
    elif first_char == "[":
        result = _detect_layout(
            list,
            {type(_check_nesting_depth(cursor.value())) for _ in cursor.items()},
            ALL_LAYOUTS,
        )
    else:
        result = _detect_layout(type(cursor.value()), set(), ALL_LAYOUTS)
    cursor.require_end()
    return result, columns


def _skip_column(cursor: JsonCursor) -> _ColumnStats:
    def iter_row_keys() -> Iterator[int | str]:
        for row_key in cursor.items():
            _check_nesting_depth(cursor.value())
            yield row_key

    container_type = _CONTAINER_TYPE_BY_BRACKET.get(cursor.peek())
    return (
        _compute_column_stats(container_type, iter_row_keys())
        if container_type
        else _ColumnStats(type(cursor.value()))
    )


def _check_nesting_depth(value: Any) -> Any:
    """Fail fast, before any records are emitted, if a value is nested too deeply to serialize."""
    if isinstance(value, (list, dict)):
        to_field_entries(
            {
                key: item
                for key, item in _as_record(value).items()
                if isinstance(item, (list, dict))
            }
        )
    return value


def _compute_column_stats(
    container_type: type, row_keys: Iterable[int | str]
) -> _ColumnStats:
    size, first_record_no = 0, None
    for size, record_no in enumerate(map(_parse_row_number, row_keys), 1):
        first_record_no = (
            record_no if first_record_no is None else min(first_record_no, record_no)
        )
    return _ColumnStats(container_type, size, first_record_no)


def _detect_layout(
    outer_type: type, inner_types: set[type], layouts: Collection[str]
) -> dict:
    layout = next(
        (
            name
            for name, types in _LAYOUT_CONTAINER_TYPES.items()
            if outer_type is types[0] and inner_types <= {types[1]}
        ),
        None,
    )
    return {"layout": layout} if layout in layouts else {"reason": "unknown_layout"}


def _detect_columnar_layout(
    column_stats: list[_ColumnStats], layouts: Collection[str]
) -> dict:
    result = _detect_layout(dict, {stats.kind for stats in column_stats}, layouts)
    if (
        result.get("layout") == "lists"
        and len({stats.size for stats in column_stats}) > 1
    ):
        return {"reason": "uneven_columns"}
    return (
        {"reason": "unknown_layout"}
        if any(stats.first == _INVALID_ROW_NUMBER for stats in column_stats)
        else result
    )


def _extract_records(document: list | dict) -> list[tuple[int | None, dict]]:
    if isinstance(document, list):
        return list(enumerate(map(_as_record, document)))
    records = defaultdict(dict)
    for name, values in document.items():
        for row_key in _get_row_keys(values):
            records[_parse_row_number(row_key)][name] = values[row_key]
    # Include every column in the first record to preserve column order and retain empty columns.
    first_record_no = min(records, default=None)
    records[first_record_no] = dict.fromkeys(document) | records[first_record_no]
    return list(records.items())


def _as_record(element: list | dict) -> dict:
    return (
        element
        if isinstance(element, dict)
        else {str(i): value for i, value in enumerate(element)}
    )


def _get_row_keys(values: Any) -> Iterable[int | str]:
    return (
        range(len(values))
        if isinstance(values, list)
        else values if isinstance(values, dict) else ()
    )


def _parse_row_number(place: int | str) -> int:
    if isinstance(place, int):
        return place
    match = _ROW_NUMBER.fullmatch(place)
    return int(match[1]) if match and int(match[1]) < 2**63 else _INVALID_ROW_NUMBER
