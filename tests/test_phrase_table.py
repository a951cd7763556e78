"""Tests that inference runs once per distinct name candidate. All names are synthetic."""

import json
import os
import re
from collections import Counter

import pytest

from inkmask import ModelRecognizer, PhraseTable, Redactor
from inkmask.operators.detection import confirm_candidates, name_candidates
from inkmask.operators.skew import lookup_join
from tests.support import naive

TEXTS = [
    f"Dear Ann Lee, Thank you. Ask Bo{'b' * (i % 9)} Lee or Lee, Ann. 😀 Leeway"
    for i in range(60)
]
ROWS = [
    (i % 7 or None, text) for i, text in enumerate([*TEXTS, None, "", "no capital"])
]
NAME = r"\b(?:Ann|Lee|Bobb)\b"


@pytest.fixture
def counting_model(tmp_path):
    """Return a model that logs each input to a per-process file, and a function that counts calls per input."""
    (log_dir := tmp_path / "questions").mkdir()
    name_pattern = NAME

    def predict(text):
        with open(log_dir / str(os.getpid()), "a") as log_file:
            log_file.write(f"{json.dumps(text)}\n")
        return [(*match.span(), "PERSON") for match in re.finditer(name_pattern, text)]

    def get_call_counts():
        return Counter(
            json.loads(line)
            for file in log_dir.iterdir()
            for line in file.read_text().splitlines()
        )

    return ModelRecognizer(lambda: predict), get_call_counts


def documents(spark, rows):
    return spark.createDataFrame(rows, "id INT, text STRING")


def find_expected_candidates(rows):
    return [
        (key, candidate)
        for key, text in rows
        for candidate in naive.find_regex_spans(naive.CANDIDATE, text)
    ]


def confirmed(rows):
    return Counter(
        (key, candidate.start, *naive.shifted(name, candidate.start))
        for key, candidate in find_expected_candidates(rows)
        for name in naive.find_regex_spans(NAME, candidate.surface, "PERSON")
    )


def test_inference_runs_once_per_distinct_candidate(spark, counting_model):
    model, get_call_counts = counting_model
    confirmed_df = confirm_candidates(
        name_candidates(documents(spark, ROWS), "id"), "id", model
    )
    assert (
        Counter(confirmed_df.collect())
        == Counter(confirmed_df.collect())
        == confirmed(ROWS)
    )
    assert get_call_counts() == Counter(
        {candidate.surface for _, candidate in find_expected_candidates(ROWS)}
    )


def test_incremental_run_skips_inference_for_cached_candidates(
    spark, counting_model, tmp_path
):
    model, get_call_counts = counting_model
    for rows in (ROWS[:3], ROWS[2:]):
        table = PhraseTable(model, f"{tmp_path}/answers", version="1")
        confirmed_df = confirm_candidates(
            name_candidates(documents(spark, rows), "id"), "id", table
        )
        assert Counter(confirmed_df.collect()) == confirmed(rows)
    assert get_call_counts() == Counter(
        {candidate.surface for _, candidate in find_expected_candidates(ROWS)}
    )


@pytest.mark.parametrize("version", ["", "../1"])
def test_persisting_predictions_requires_valid_version(
    counting_model, tmp_path, version
):
    with pytest.raises(ValueError, match="version"):
        PhraseTable(counting_model[0], f"{tmp_path}/answers", version)


def test_redact_names_with_phrase_table_matches_reference(spark, counting_model):
    model, get_call_counts = counting_model
    redactor = Redactor(name_recognizer=PhraseTable(model), labels=["PERSON"])
    redacted = Counter(redactor.redact_names(documents(spark, ROWS)).collect())
    assert set(get_call_counts().values()) == {1}
    assert redacted == Counter(
        (*row, naive.mask_by_value(row[1], [span[-1] for span in confirmed([row])]))
        for row in ROWS
    )


def test_phrase_table_offsets_match_recognizer_offsets(spark, counting_model):
    rows = [
        (0, ["Ann Lee", "😀", "Lee, Ann", "Ann Lee"]),
        (1, []),
        (2, None),
        (3, ["No one"]),
    ]
    docs_df = spark.createDataFrame(rows, "id INT, phrases ARRAY<STRING>")
    model = counting_model[0]
    expected = sorted(model.annotate_phrases(docs_df, "phrases", "spans").collect())
    assert len(expected[0].spans) == 6
    assert (
        sorted(
            PhraseTable(model).annotate_phrases(docs_df, "phrases", "spans").collect()
        )
        == expected
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS v")
    for max_bytes in (1_000, 10):
        joined_df = lookup_join(
            df.hint("merge"), lookup_df, "key", "id", max_bytes=max_bytes
        )
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == (max_bytes == 1_000)
        assert sorted(joined_df.select("id", "v").collect()) == [
            (i, -(i % 3)) for i in range(100) if i % 3 < 2
        ]
