"""Example-based and property-based tests for column functions. Names and numbers are synthetic."""

import sys
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkmask.functions import masking, matching, overlaps, patterns, reports, spans
from inkmask.labels import labels_for
from tests.support import naive

large_batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)

texts = st.text("ab█ \n😀\ufeff", max_size=24)
offsets = st.none() | st.integers(-3, 30)
ranges = st.lists(st.tuples(offsets, offsets), max_size=6)
RANGES_TYPE = "ARRAY<STRUCT<start_char INT, end_char INT>>"
SPAN_ARRAYS_SCHEMA = f"own {spans.SPANS_SCHEMA}, others {spans.SPANS_SCHEMA}"

FRAGMENTS = [
    *"+-()./, \n_1²é\u0301𐐀ⓐ‿\x0e A",
    "202",
    "555",
    "0101",
    "14",
    "2001",
    "٢٠٢",
    "May",
    "ſept",
    "Ann",
    "today",
]


def batches_of(*columns):
    return st.lists(st.tuples(*columns), min_size=40, max_size=40)


def generate_spans(rng):
    starts = [
        rng.randrange(rng.choice([30, 900])) for _ in range(rng.choice([0, 3, 20, 150]))
    ]
    return [
        (start, start + rng.choice([1, 2, 5, 9, 60]), rng.choice("AB"), "")
        for start in starts
    ]


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_categories_expand_to_labels():
    assert labels_for(names=True, phones=True, extra=["ORG", "PHONE"]) == (
        "PERSON",
        "B-PER",
        "I-PER",
        "PHONE",
        "ORG",
    )
    assert labels_for() == ()


def test_alphanumeric_pattern_matches_python_isalnum(spark):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    assert all(c.isalnum() == (unicodedata.category(c)[0] in "LN") for c in characters)
    alnum_col = F.regexp_replace("text", patterns.NOT_LETTER_OR_DIGIT, "")
    [alnum_chars] = evaluate(spark, "text STRING", [("".join(characters),)], alnum_col)
    assert set(alnum_chars) == set(filter(str.isalnum, characters))


@pytest.mark.parametrize(
    ("rule", "whole_matches", "non_matches"),
    [
        (
            patterns.PHONE,
            [
                "202-555-0101",
                "(202) 555-0102",
                "+1 202-555-0103",
                "1-202-555-0104",
                "202.555.0105",
                "202 555 0106",
            ],
            [
                "555-0109",
                "2025550110",
                "233.254.104.120",
                "1202-555-0101",
                "202-555-01011",
            ],
        ),
        (
            patterns.DATE,
            [
                "5 Dec 2000",
                "45/45/2001",
                "10/11/01",
                "12.02.2001",
                "sept 15, 2021",
                "Dec/13/2000",
                "Dec. 15",
            ],
            ["room 12", "maybe 12", "May 123", "97.51.17.173"],
        ),
        (
            patterns.DATE_PHRASE,
            ["FRIDAY", "Next Week", "tomorrow", "1900", "2099"],
            ["next  week", "2100", "_today"],
        ),
        (
            patterns.NAME_CANDIDATE,
            ["Ann Lee", "Lee, Ann", "Ann B. Lee", "Good news"],
            ["no capital", "éAnn", "Ouré"],
        ),
    ],
    ids=["phones", "dates", "date_phrases", "name_candidates"],
)
def test_formats(spark, rule, whole_matches, non_matches):
    rows = [(text,) for text in whole_matches + non_matches]
    matches = evaluate(spark, "text STRING", rows, matching.find_surfaces("text", rule))
    assert matches == [[text] for text in whole_matches] + [[] for _ in non_matches]


@large_batch_settings
@given(st.randoms(use_true_random=True))
def test_find_spans_matches_naive_scan(spark, rng):
    regexes = {
        patterns.PHONE: naive.PHONE,
        patterns.DATE: naive.DATE,
        patterns.DATE_PHRASE: naive.DATE_PHRASE,
        patterns.NAME_CANDIDATE: naive.CANDIDATE,
    } | {
        patterns.Rule("OWN", p): p
        for p in (r"\w+", r"[^\W\d]\B.", r"\W\b", r"\b", r"(?m).$", r".\Z", r"\\b|\d\s")
    }
    rows = [
        ("".join(rng.choices(FRAGMENTS, k=rng.choice([0, 5, 40, 900]))),)
        for _ in range(80)
    ]
    matches = evaluate(
        spark, "text STRING", rows, matching.find_spans("text", list(regexes))
    )
    assert matches == [
        [
            s
            for rule, p in regexes.items()
            for s in naive.find_regex_spans(p, text, rule.label)
        ]
        for (text,) in rows
    ]


@large_batch_settings
@given(st.randoms(use_true_random=True))
def test_resolve_overlaps_matches_brute_force(spark, rng):
    rows = [(generate_spans(rng), generate_spans(rng)) for _ in range(60)]
    resolved = evaluate(
        spark, SPAN_ARRAYS_SCHEMA, rows, overlaps.resolve_overlaps("own", "others")
    )
    assert resolved == [naive.resolve_overlaps(*row) for row in rows]


@large_batch_settings
@given(st.randoms(use_true_random=True))
def test_with_overlapping_matches_brute_force(spark, rng):
    rows = [(generate_spans(rng), generate_spans(rng)) for _ in range(30)]
    paired = evaluate(
        spark, SPAN_ARRAYS_SCHEMA, rows, overlaps.with_overlapping("own", "others")
    )
    assert paired == [
        [(span, [o for o in others if naive.spans_overlap(span, o)]) for span in own]
        for own, others in rows
    ]


@large_batch_settings
@given(batches_of(st.none() | texts, offsets, offsets))
def test_mask_range(spark, rows):
    masked = evaluate(
        spark,
        "text STRING, low INT, high INT",
        rows,
        masking.mask_range("text", "low", "high"),
    )
    assert masked == [
        naive.mask_by_offset(text, [(start, end)]) for text, start, end in rows
    ]


@large_batch_settings
@given(
    batches_of(
        st.none() | texts | texts.map(lambda text: text * 400), st.none() | ranges
    )
)
def test_mask_spans(spark, rows):
    masked = evaluate(
        spark,
        f"text STRING, ranges {RANGES_TYPE}",
        rows,
        masking.mask_spans("text", "ranges"),
    )
    assert masked == [
        naive.mask_by_offset(text, char_ranges or []) for text, char_ranges in rows
    ]


@pytest.mark.parametrize("longest_first", [False, True])
@large_batch_settings
@given(st.randoms(use_true_random=True))
def test_mask_values(spark, longest_first, rng):
    def random_text(max_length):
        return "".join(rng.choices("ab█\n\n😀", k=rng.randint(0, max_length)))

    rows = [
        (random_text(30), [random_text(3) for _ in range(rng.randint(0, 4))])
        for _ in range(500)
    ] + [(None, ["a"])]
    column = masking.mask_values("text", "strings", longest_first=longest_first)
    assert evaluate(spark, "text STRING, strings ARRAY<STRING>", rows, column) == [
        naive.mask_by_value(
            text, sorted(values, key=len, reverse=True) if longest_first else values
        )
        for text, values in rows
    ]


def test_order_matters_when_masking_by_value(spark):
    rows = [("Ann met Ann Lee in Annex", ["Ann", "Ann Lee"])]
    schema = "text STRING, strings ARRAY<STRING>"
    both_orders = F.array(
        *(
            masking.mask_values("text", "strings", longest_first=flag)
            for flag in (False, True)
        )
    )
    assert evaluate(spark, schema, rows, both_orders) == [
        ["███ met ███ Lee in ███ex", "███ met ███████ in ███ex"]
    ]


def test_output_path(spark):
    cases = {
        ("/in/a.b/x.tar.txt", "/out/"): "/out/x.tar.censored",
        ("a.b/x", "out"): "out/x.censored",
        ("12.", "out"): "out/12..censored",
        ("a/.hidden", ""): ".hidden.censored",
        ("😀.txt", "out"): "out/😀.censored",
    }
    paths = evaluate(
        spark,
        "path STRING, folder STRING",
        list(cases),
        reports.output_path("path", "folder"),
    )
    assert paths == list(cases.values())
