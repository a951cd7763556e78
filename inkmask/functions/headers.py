"""Parse the header of an email stored as a single string."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmask.functions.binding import ColumnLike

_FIELD_START = r"\A[A-Za-z-]+:"


def extract_header(text: ColumnLike) -> Column:
    """Return the lines before the first empty line, or the whole text if there is none."""
    return F.when(F.startswith(text, F.lit("\n")), "").otherwise(
        F.substring_index(text, "\n\n", 1)
    )


def extract_header_value(text: ColumnLike, name: str) -> Column:
    """Return the value on the first header line starting with ``name`` and a colon, or an empty string if absent."""
    return F.btrim(
        F.regexp_extract(extract_header(text), f"(?md)^{re.escape(name)}:(.*)", 1),
        F.lit(" \t"),
    )


def parse_header_fields(text: ColumnLike) -> Column:
    """Parse the header into (field, value) structs, lowercasing field names and including continuation lines.

    A text whose first line is not a field is treated as having no header.
    """
    entries = F.when(
        F.regexp_like(text, F.lit(_FIELD_START)),
        F.split(extract_header(text), r"\n(?![ \t])"),
    )
    return F.transform(
        F.filter(entries, lambda entry: entry.rlike(_FIELD_START)),
        lambda entry: F.struct(
            F.lower(F.substring_index(entry, ":", 1)).alias("field"),
            F.substr(entry, F.instr(entry, ":") + 1).alias("value"),
        ),
    )
