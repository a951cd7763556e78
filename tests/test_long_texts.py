"""Tests for long texts, using synthetic data.

Maximum mail size grows with the archive, so worker memory must stay within a small multiple of that size.
"""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkmask.functions.value_scan import mask_in_turn
from inkmask.operators import batches
from inkmask.operators.batches import TextBatch
from inkmask.operators.file_jobs import redact_files
from inkmask.operators.incremental import filter_affected_by_terms
from inkmask.operators.lexicon import Lexicon
from inkmask.operators.term_lookup import make_term_finder
from inkmask.plans.audits import uncovered_identifiers
from inkmask.plans.common import build_archive_redactor
from inkmask.plans.evaluation import evaluate_by_category, missed_gold_spans
from inkmask.plans.lexicon_upkeep import unconfirmed_candidates
from inkmask.plans.maintenance import redact_until_stable, rerun_replacing_outputs
from inkmask.plans.redaction import redact, redact_with_stored_models
from tests.support.odd_archive import write_archive

N_LINES = 40
LINE = "Ann Lee met ray and Eve at 42 in Blue Sky; "
TEXT = LINE * N_LINES
REDACTED = "███████ met ███ and ███ at 42 in Blue Sky; " * N_LINES


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def long_mail(spark, tmp_path, monkeypatch):
    """Write an archive with a mail spanning many slices, and reject batches larger than a few slices."""

    def size_limited_batch(texts):
        if sum(len(text or "") for text in texts) > 200:
            raise MemoryError("A long text was laid out whole.")
        return TextBatch(texts)

    monkeypatch.setattr(batches, "_SLICE_CHARACTERS", 64)
    monkeypatch.setattr(batches, "TextBatch", size_limited_batch)
    gold = [
        {"start_char": start, "end_char": end, "label": "PERSON"}
        for start, end in ((0, 7), (33, 41))
    ]
    tables = {
        "emails": [(1, "box", "a/1.txt", None, TEXT)],
        "lexicon": [
            (term, "PERSON", tier, None)
            for tier, term in enumerate(["Ann Lee", "Ray", "Eve"], 1)
        ],
        "gold_labels": [(1, "test", gold)],
        "pattern_rules": [(1, "NUMBER", "[0-9]+")],
    }
    return write_archive(tmp_path, tables)


def test_term_lookup_in_long_text_stays_within_memory_limit(spark):
    find = make_term_finder(spark, [("Ann Lee", "PERSON")], ignore_case=False).func
    find(pa.array([LINE]))
    matches, peak_bytes = measure_peak_memory(find, pa.array([text := LINE * 100_000]))
    assert matches.flatten().field("start_char").to_pylist() == list(
        range(0, len(text), len(LINE))
    )
    assert peak_bytes < 6 * len(text)


@pytest.mark.parametrize("ignore_case", [False, True])
def test_windowed_search_matches_whole_text_search(spark, monkeypatch, ignore_case):
    terms = ["Ann", "Ann Lee", "Lee, Ann", "n", "İ Lee", "ΟΣ"]
    find = make_term_finder(
        spark,
        [(term, label) for term in terms for label in "AB"],
        ignore_case=ignore_case,
    ).func
    rng = random.Random(1)
    fragments = [*terms, "ANN LEE", "ος", "😀", "█", *"   ,x"]
    texts = pa.array(
        [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.choice([1, 40])))
                for _ in range(20)
            ),
        ]
    )
    expected = find(texts)
    assert len(expected.flatten()) > 50
    for slice_size in (1, 9, 13, 50):
        monkeypatch.setattr(batches, "_SLICE_CHARACTERS", slice_size)
        assert find(texts).equals(expected)


def test_long_mail_is_redacted_until_stable(spark, long_mail):
    assert redact_until_stable(spark, long_mail).collect() == [(1, REDACTED, 1, 0)]


def test_masking_many_values_in_long_text_stays_within_memory_limit():
    values = ["Ann Lee", "ray", "█ and Eve", *(f"name{i}" for i in range(100))]
    masked, peak_bytes = measure_peak_memory(
        mask_in_turn, text := LINE * 20_000, values
    )
    assert masked == "███████ met ███████████ at 42 in Blue Sky; " * 20_000
    assert peak_bytes < 6 * len(text)


def test_identifiers_are_counted_in_long_mail(spark, long_mail):
    assert uncovered_identifiers(spark, long_mail).collect() == [
        ("NUMBER", N_LINES, 1, 1, 1)
    ]


def test_long_file_is_redacted(spark, long_mail, tmp_path):
    (tmp_path / "1.txt").write_text(TEXT)
    redactor = build_archive_redactor(spark, long_mail)
    redact_files(
        spark, f"{tmp_path}/1.txt", f"{tmp_path}/out", names=True, redactor=redactor
    )
    assert (tmp_path / "out/1.censored").read_bytes().decode() == REDACTED


def test_new_term_check_in_long_text_stays_within_memory_limit(spark, monkeypatch):
    captured_funcs, arrow_udf = [], F.arrow_udf

    def capture_udf(func):
        captured_funcs.append(func)
        return arrow_udf("boolean")(func)

    monkeypatch.setattr(F, "arrow_udf", lambda _: capture_udf)
    lexicon = Lexicon(
        spark.sql("SELECT 'Strauß' AS term, 'PERSON' AS label, 1 AS tier")
    )
    filter_affected_by_terms(spark.sql("SELECT '' AS text"), lexicon)
    [contains_term] = captured_funcs
    boundary_texts = [
        "x" * (batches._SLICE_CHARACTERS - shift) + "STRAUSS" for shift in range(8)
    ]
    assert (
        contains_term(pa.array([*boundary_texts, "Straus", "", None])).to_pylist()
        == [True] * 8 + [False] * 3
    )
    is_affected, peak_bytes = measure_peak_memory(
        contains_term, pa.array([text := LINE * 100_000 + "strauß"])
    )
    assert is_affected.to_pylist() == [True] and peak_bytes < 6 * len(text)


def test_each_span_in_long_mail_is_counted_once(spark, long_mail):
    assert redact(spark, long_mail).collect() == [(1, REDACTED, N_LINES, N_LINES)]


def test_rerun_overwrites_long_mail_output_and_stats(spark, long_mail):
    assert rerun_replacing_outputs(spark, long_mail).collect() == [
        (1, REDACTED, "out/1.censored", 1, 2 * N_LINES)
    ]


def test_names_missed_by_stored_models_are_confirmed_in_long_mail(spark, long_mail):
    redacted = TEXT.replace("Ann Lee", "███████").replace("Eve", "███")
    assert redact_with_stored_models(spark, long_mail).collect() == [
        (1, redacted, 0, 0)
    ]


def test_categories_are_scored_on_long_mail(spark, long_mail):
    scores = {
        row.category: (row.tp, row.fp, row.fn)
        for row in evaluate_by_category(spark, long_mail).collect()
    }
    assert scores.pop("names") == (6, 12 * N_LINES - 6, 7)
    assert list(scores.values()) == [(0, 0, 0)] * 3


def test_missed_spans_are_listed_for_long_mail(spark, long_mail):
    assert missed_gold_spans(spark, long_mail).collect() == [
        (1, 33, 41, "PERSON", 7, 7, "Blue Sky")
    ]


def test_unconfirmed_candidates_are_counted_in_long_mail(spark, long_mail):
    assert unconfirmed_candidates(spark, long_mail).collect() == [
        ("Blue Sky", N_LINES, 1, 1)
    ]
