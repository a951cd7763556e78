"""Parse raw JSON responses from entity models and token taggers."""

from __future__ import annotations

import json
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from inkmask.functions.binding import ColumnLike

# JSON keys for an item's start, end and label, by response shape.
_ITEM_FIELDS = {
    "entity": ("start_char", "end_char", "label"),
    "token": ("start", "end", "entity"),
}
_ITEM_TYPE = pa.struct(
    {
        "item_no": pa.int32(),
        "start_char": pa.int32(),
        "end_char": pa.int32(),
        "label": pa.string(),
    }
)
_RESPONSE_TYPE = pa.struct({"shape": pa.string(), "items": pa.list_(_ITEM_TYPE)})


def parse_response(response: ColumnLike) -> Column:
    """Parse a JSON response into a struct of ``shape`` and ``items`` (item_no, start_char, end_char, label).

    Entity models return an object with the items under "ents"; token taggers return a top-level array.
    Anything else, including truncated JSON, yields a null shape and no items. An item is skipped unless its
    label is a string and its offsets are 32-bit integers; values are never coerced. For duplicate keys, the
    last value is used. This is a UDF because Spark's built-in parsers either coerce values or reject
    duplicate keys.
    """

    @F.arrow_udf(from_arrow_type(_RESPONSE_TYPE))
    def parse_responses(responses: pa.Array) -> pa.Array:
        return pa.array(
            [_parse(text or "") for text in responses.to_pylist()], _RESPONSE_TYPE
        )

    return parse_responses(response)


def _parse(response: str) -> tuple[str | None, list[tuple[int, int, int, bytes]]]:
    try:
        payload = json.loads(response, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None, []
    shape, items = (
        ("entity", payload.get("ents"))
        if isinstance(payload, dict)
        else ("token", payload)
    )
    if not isinstance(items, list):
        return None, []
    rows = (
        (i, *map(item.get, _ITEM_FIELDS[shape]))
        for i, item in enumerate(items)
        if isinstance(item, dict)
    )
    return shape, [
        (item_no, start, end, label.encode(errors="replace"))
        for item_no, start, end, label in rows
        if _is_offset(start) and _is_offset(end) and isinstance(label, str)
    ]


def _is_offset(value: Any) -> bool:
    return type(value) is int and -(1 << 31) <= value < 1 << 31


def _refuse(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON.")
