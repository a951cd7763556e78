"""Built-in regex patterns. Like user-defined patterns, they use the dialect of :mod:`inkmask.functions.dialect`."""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A regex pattern and the label assigned to its matches."""

    label: str
    pattern: str
    rule_id: int | None = None


# Code points of the letters and digits added in Unicode 14 to 15.1. Python supports them, but Java 17 does not.
_NEW_UNICODE_CODE_POINTS = """
    870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7D0-A7D1 A7D3 A7D5-A7D9
    A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC
    10780-10785 10787-107B0 107B2-107BA 10F70-10F81 11071-11072 11075 1123F-11240 11740-11746 11AB0-11ABF 11F02
    11F04-11F10 11F12-11F33 11F50-11F59 12F90-12FF0 1342F 13441-13446 16A70-16ABE 16AC0-16AC9 1AFF0-1AFF3
    1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1D2C0-1D2D3 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD
    1E4D0-1E4EB 1E4F0-1E4F9 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D
    31350-323AF
"""
_NEW_UNICODE_RANGES = "".join(
    re.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _NEW_UNICODE_CODE_POINTS
    ).split()
)
# These ranges are only checked for code points that the JVM treats as unassigned.
_LETTERS_AND_DIGITS = rf"\p{{L}}\p{{N}}[\p{{Cn}}&&[{_NEW_UNICODE_RANGES}]]"

# Character classes for Spark's built-in regex functions.
LETTER_OR_DIGIT = f"[{_LETTERS_AND_DIGITS}]"
NOT_LETTER_OR_DIGIT = f"[^{_LETTERS_AND_DIGITS}]"

# 123-456-7890, (123) 456-7890, 123) 456-7890, 123.456.7890 and 123 456 7890, optionally prefixed by "+1 " or "1-".
PHONE = Rule(
    "PHONE",
    r"(?:\+\d[ -]?|\b\d-)?"
    r"(?:\(\d{3}\) *\d{3}-|\b\d{3}(?:\) *\d{3}-|-\d{3}-|\.\d{3}\.|\s+\d{3}\s+))\d{4}\b",
)

# English month names, their three-letter abbreviations, and "sept".
_MONTH = (
    "(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t(?:ember)?)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)

# 14 May 2001, 05/03/2001, 10/11/01, 12.02.2001, "April 18, 2001", Dec. 15 and Dec/13/2000.
DATE = Rule(
    "DATE",
    r"(?i)\b"
    rf"(?:\d{{1,2}} {_MONTH} \d{{4}}|\d{{2}}/\d{{2}}/(?:\d{{4}}|\d{{2}})|\d{{2}}\.\d{{2}}\.\d{{4}}"
    rf"|{_MONTH}(?:\.? \d{{1,2}}(?:, \d{{4}})?|/\d{{2}}/\d{{4}}))\b",
)

# Weekdays, today, yesterday, tomorrow, phrases such as "next week", and the years 1900 to 2099.
DATE_PHRASE = Rule(
    "DATE",
    r"(?i)\b(?:(?:mon|tues|wednes|thurs|fri|satur|sun|to|yester)day|tomorrow"
    r"|(?:this|next|last) (?:week|month|year)|(?:19|20)[0-9]{2})\b",
)

# A short capitalised phrase: "Ann Lee", "Lee, Ann", "Ann B. Lee", but also false positives such as "Good news".
NAME_CANDIDATE = Rule(
    "NAME", r"\b(?:[A-Z][a-z]+,?\s)?[A-Z][a-z]*\.?(?:\s|\s?[A-Z]-)?[A-Z]?[a-z]*\.?\b"
)

FORMAT_RULES = (PHONE, DATE)
