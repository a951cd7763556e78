"""Tests for the redactor and its recognizers on standalone DataFrames. Names and numbers are synthetic."""

import os
import re
from dataclasses import dataclass
from itertools import count, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from inkmask import Lexicon, ModelRecognizer, Redactor, Rule, labels_for
from inkmask.functions.reports import format_statistics_block
from inkmask.operators import detection
from inkmask.operators.inference import parse_model_spans
from inkmask.sources.archive import read_table
from tests.support import naive

LEXICON = [
    ("Ann Lee", "PERSON", 1),
    ("Austin", "GPE", 1),
    ("Lee", "PERSON", 2),
    ("Ann", "PERSON", 3),
]
MAIL = "Date: 14 May 2001\nX-From: Ann Lee\n/Lee_box/Annex\n\ncall 202-555-0101 or meet Ann in Austin today.\ncc: LEE"


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term STRING, label STRING, tier INT")


def documents(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id INT, body STRING")


def test_redaction_passes_are_cumulative(spark, lexicon):
    redacted_df = Redactor.from_lexicon(lexicon).redact(
        documents(spark, MAIL), text="body"
    )
    assert redacted_df.columns == ["id", "body", "entities", "redacted", "tokens"]
    assert redacted_df.select(
        "redacted", format_statistics_block(F.lit("out/1.censored"))
    ).first() == (
        "Date: ███████████\nX-From: ███████\n/███_box/███ex\n\ncall ████████████ or meet ███ in ██████ █████.\ncc: ███",
        "File: out/1.censored\nDATE: 2 occurrences\nPERSON: 1 occurrences\nPHONE: 1 occurrences\n"
        "GPE: 1 occurrences\nB-PER: 2 occurrences\n",
    )


def test_text_is_unchanged_when_no_category_is_selected(spark, lexicon):
    redacted_df = Redactor.from_lexicon(lexicon, labels_for()).redact(
        documents(spark, MAIL), text="body"
    )
    assert redacted_df.first().redacted == MAIL


def test_rule_based_redaction_needs_no_recognizer(spark):
    redactor = Redactor(labels=labels_for(phones=True)).with_rules(
        [Rule("ADDRESS", r"\d+ Elm St")]
    )
    redacted_df = redactor.redact(
        documents(spark, "Ann, 7 Elm St, 202-555-0101, today"), text="body"
    )
    assert redacted_df.first().redacted == "Ann, ████████, ████████████, today"


@pytest.mark.parametrize("category", ["names", "address"])
def test_names_and_addresses_require_recognizer(category):
    with pytest.raises(ValueError, match="needs a lexicon or a model"):
        Redactor.from_lexicon(None, labels_for(**{category: True}))


@pytest.mark.parametrize(
    ("recognizer", "labels"),
    [
        ("name_recognizer", labels_for(address=True)),
        ("name_recognizer", ["B-PER"]),
        ("token_recognizer", ["PERSON"]),
        ("token_recognizer", ["B-PER", "GPE"]),
    ],
)
def test_rejects_category_unsupported_by_enabled_passes(recognizer, labels):
    recognizer_kwargs = {recognizer: ModelRecognizer(lambda: lambda text: [])}
    Redactor(**recognizer_kwargs)
    with pytest.raises(ValueError, match="needs a lexicon or a model"):
        Redactor(**recognizer_kwargs, labels=labels)


def test_warns_when_lexicon_has_no_valid_terms(spark, lexicon, caplog):
    entries_df = spark.createDataFrame(
        [(" Ann", "PERSON", 1), ("Lee", "PERSON", 4)], lexicon.schema
    )
    Redactor.from_lexicon(entries_df).redact(documents(spark, MAIL), text="body")
    assert "no usable term" in caplog.text


def test_rule_with_repeated_group_fully_matches_long_span(spark):
    rules = [
        Rule("CODE", r"(?:[A-Z]|\d)+", 1),
        Rule("WORD", "see", 2),
        Rule("GREEK", r"(?:\p{IsGreek}|-){2,}", 3),
    ]
    docs_df = documents(spark, f"😀 see {'A1' * 40_000} αβ", None)
    spans = (
        detection.detect_rules(docs_df, "id", rules, "body")
        .select("start_char", "end_char", "rule_id")
        .collect()
    )
    assert spans == [(2, 5, 2), (6, 80_006, 1), (80_007, 80_009, 3)]
    redacted_rows = (
        Redactor(labels=()).with_rules(rules).redact(docs_df, text="body").collect()
    )
    assert [row.redacted for row in redacted_rows] == [
        f"😀 ███ {'█' * 80_000} ██",
        None,
    ]


def test_nested_bounded_quantifiers_fully_match_long_span(spark):
    rules = [Rule("BLOB", r"(?:(?:(?:[A-Z]|\d){1,50}){1,50}){1,50}", 1)]
    spans_df = detection.detect_rules(
        documents(spark, "A1" * 40_000), "id", rules, "body"
    )
    assert spans_df.select("start_char", "end_char").collect() == [(0, 80_000)]


def test_unsupported_kind_returns_no_candidates(spark):
    assert detection.name_candidates(
        documents(spark, MAIL), "id", "body", kind="LOCATION"
    ).isEmpty()


def test_lexicon_over_broadcast_limit_is_joined_with_same_result(spark, archive):
    lexicon = Lexicon(read_table(spark, archive.folder, "lexicon"), broadcast_limit=0)
    redacted_df = Redactor.from_lexicon(lexicon).redact(
        read_table(spark, archive.folder, "emails")
    )
    assert lexicon.local_entries is None
    rows = redacted_df.collect()
    assert len(rows) == len(archive.emails)
    for row in rows:
        expected = archive.redaction.run(row.text)
        assert (row.redacted, row.entities, row.tokens) == (
            expected.redacted,
            expected.entities,
            expected.tokens,
        )


def test_long_text_is_fully_redacted(spark, lexicon):
    copies = 3_000
    redacted_df = Redactor.from_lexicon(lexicon).redact(
        documents(spark, f"{MAIL}😀", f"{MAIL}😀" * copies), text="body"
    )
    short, long = redacted_df.collect()
    assert long.redacted == short.redacted * copies
    assert (len(long.entities), len(long.tokens)) == (
        len(short.entities) * copies,
        len(short.tokens) * copies,
    )


@dataclass
class EntityWithTokenOffsets:
    """Stub entity that also has token offsets and a numeric label ID, as in some NLP libraries."""

    start_char: int = 3
    end_char: int = 6
    label_: str = "PERSON"
    start: int = 1
    end: int = 2
    label: int = 380


@pytest.mark.parametrize(
    "answer",
    [
        SimpleNamespace(ents=[EntityWithTokenOffsets()]),
        {
            "ents": [
                {"start_char": 3, "end_char": 6, "label": "PERSON", "text": "ignored"}
            ]
        },
        [
            {"start": 3, "end": 99, "entity": "PERSON"},
            {"start": None, "end": 2, "entity": "PERSON"},
        ],
        [(3, 6, "PERSON"), (5, 4, "PERSON"), (0, 2, None)],
    ],
)
def test_supported_response_formats_parse_to_same_span(answer):
    assert parse_model_spans(answer, "Hi Ann") == [(3, 6, "PERSON", "Ann")]


def test_unknown_response_format_raises():
    with pytest.raises(ValueError, match="without any of the fields"):
        parse_model_spans([{"from": 3, "to": 6}], "Hi Ann")


def test_model_loads_once_per_worker_and_never_receives_null(spark):
    def load_model():
        call_counter = count()
        return lambda text: [(0, len(text), f"{os.getpid()} {next(call_counter)}")]

    docs_df = spark.range(400, numPartitions=40).selectExpr(
        "id", "if(id < 10, NULL, string(id)) AS text"
    )
    labels = [
        row.label
        for row in detection.apply_recognizer(
            docs_df, "id", ModelRecognizer(load_model)
        ).collect()
    ]
    assert len(set(labels)) == len(labels) == 390


def test_sliding_windows_do_not_drop_or_duplicate_tags(spark):
    def tag_after_title(text):
        words = naive.find_regex_spans(r"\S+", text)
        return [
            word._replace(label="B-PER")
            for prev_word, word in pairwise(words)
            if prev_word.surface == "Dr."
        ]

    def load_model():
        def predict_with_word_limit(text):
            words = list(re.finditer(r"\S+", text))
            assert len(words) <= 5
            return [
                (*word.span(), "B-PER")
                for prev_word, word in pairwise(words)
                if prev_word[0] == "Dr."
            ]

        return predict_with_word_limit

    texts = [" \n" * (n % 2) + " Dr.\tDr. 😀"[: n % 11] + " Dr." * n for n in range(40)]
    model = ModelRecognizer(load_model, max_words=5, context_words=1)
    spans = detection.apply_recognizer(
        documents(spark, *texts), "id", model, "body"
    ).collect()
    assert spans == [
        (i, *tag) for i, text in enumerate(texts) for tag in tag_after_title(text)
    ]
