"""Beside its batch, a worker must hold little that grows with the longest text. All texts are made up."""

import functools
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkmask.functions import long_text, masking, value_scan
from inkmask.operators import batches
from inkmask.operators.term_lookup import make_term_finder
from inkmask.plans.audits import uncovered_identifiers
from inkmask.plans.evaluation import evaluate_by_category, missed_gold_spans
from inkmask.plans.lexicon_upkeep import unconfirmed_candidates
from inkmask.plans.maintenance import rerun_replacing_outputs
from inkmask.plans.redaction import redact, redact_with_stored_models
from inkmask.sources.files import read_files
from tests.support import naive
from tests.support.odd_archive import write_archive

# One character beyond 16 bits makes a Python string take four bytes for each of its characters.
FILLER = " \U00010000 " + "and so on; " * 100_000
TEXT = FILLER.join(["Ann Lee met ray and Eve at 42 in Blue Sky;"] * 2)
REDACTED = FILLER.join(["███████ met ███ and ███ at 42 in Blue Sky;"] * 2)


def with_memory_limit(function, n_bytes):
    """``function``, failing if it allocates more than ``n_bytes``. What it loads on its first call does not count."""

    @functools.wraps(function)
    def call(*arguments):
        function(*arguments)
        tracemalloc.start()
        try:
            result = function(*arguments)
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        if peak > n_bytes:
            raise MemoryError(f"{function.__name__} took {peak} bytes.")
        return result

    return call


@pytest.fixture
def long_mail(spark, tmp_path, monkeypatch):
    """An archive with a long mail, and workers that fail if a step takes more than its bytes per character."""
    arrow_udf = F.arrow_udf
    shares = {"find_terms": 1, "mask_by_value": 4}
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda to: lambda f: arrow_udf(to)(
            with_memory_limit(f, shares[f.__name__] * len(TEXT))
        ),
    )
    monkeypatch.setattr(batches, "_SLICE_CHARACTERS", 4096)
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


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()], ids=str)
def test_unpacked_texts_are_sliced_like_strings(monkeypatch, text_type):
    monkeypatch.setattr(long_text, "_BYTES_PER_BLOCK", 5)
    texts = [
        "left out",
        "\ufeffaé█😀\x00" * 4,
        None,
        "",
        "é",
        "plain and long",
        "😀😀😀",
        "end",
    ]
    unpacked = long_text.unpack_texts(pa.array(texts, text_type)[1:], long_bytes=3)
    assert unpacked[1:4] == [None, "", "é"] and unpacked[6:] == ["end"]
    for row in (0, 4, 5):
        view, text = unpacked[row], texts[row + 1]
        assert isinstance(view, long_text.LongText) and len(view) == len(text)
        assert all(
            view[start:end] == text[start:end]
            for start in range(30)
            for end in range(30)
        )


def test_terms_are_found_without_decoding_a_long_text_whole(spark, monkeypatch):
    monkeypatch.setattr(batches, "_SLICE_CHARACTERS", 4096)
    find = with_memory_limit(
        make_term_finder(spark, [("Ann Lee", "PERSON")], ignore_case=False).func,
        len(TEXT),
    )
    assert find(pa.array([TEXT])).flatten().field("start_char").to_pylist() == [
        0,
        TEXT.rindex("Ann Lee"),
    ]


def test_large_files_are_read_a_few_at_a_time(spark, tmp_path, monkeypatch):
    sizes = {
        f"{number}.txt": 0 if number % 9 == 0 else 300_000 + number
        for number in range(100)
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    listing = spark.sql("SELECT '' AS path")
    names = [*sizes, "missing.txt"]
    monkeypatch.setattr(
        type(listing), "mapInArrow", lambda rows, function, schema: function
    )
    read = read_files(listing, str(tmp_path))

    def read_sizes():
        rows = (
            row
            for batch in read([pa.record_batch({"path": names})])
            for row in batch.to_pylist()
        )
        return [
            (row["path"], None if row["content"] is None else len(row["content"]))
            for row in rows
        ]

    assert with_memory_limit(read_sizes, sum(sizes.values()) // 4)() == [
        (name, sizes.get(name)) for name in names
    ]


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()], ids=str)
def test_masking_in_parts_equals_one_replacement_after_the_other(
    monkeypatch, text_type
):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)
    monkeypatch.setattr(long_text, "_BYTES_PER_BLOCK", 5)
    monkeypatch.setattr(masking, "_LONG_TEXT", 20)
    monkeypatch.setattr(value_scan, "_CHARACTERS_PER_PART", 3)
    draw = random.Random(4)

    def strings(count, longest):
        return [
            "".join(draw.choices("aabé█😀", k=draw.randint(1, longest)))
            for _ in range(count)
        ]

    texts = [None, "left out", "", None, *strings(1_000, 60), None]
    values = [list(dict.fromkeys(strings(draw.randrange(9), 5))) for _ in texts]
    arrays = pa.array(texts, text_type)[2:], pa.array(values)[2:]
    expected = [naive.mask_by_value(*row) for row in zip(texts, values)][2:]
    assert masking.mask_values(*arrays).equals(pa.array(expected, text_type))
    anchors = [[max(value.split("█"), key=len) for value in row] for row in values]
    occurring = [
        [bool(anchor) and anchor in (text or "") for anchor in row]
        for text, row in zip(texts, anchors)
    ]
    assert masking.values_may_occur(*arrays).to_pylist() == occurring[2:]


def test_a_long_mail_is_redacted_in_parts(spark, long_mail):
    assert redact(spark, long_mail).collect() == [(1, REDACTED, 2, 2)]
    assert uncovered_identifiers(spark, long_mail).collect() == [("NUMBER", 2, 1, 1, 1)]


def test_both_runs_of_a_replacement_mask_in_parts(spark, long_mail):
    assert rerun_replacing_outputs(spark, long_mail).collect() == [
        (1, REDACTED, "out/1.censored", 1, 4)
    ]


def test_names_that_stored_models_miss_are_masked_in_parts(spark, long_mail):
    redacted = TEXT.replace("Ann Lee", "███████").replace("Eve", "███")
    assert redact_with_stored_models(spark, long_mail).collect() == [
        (1, redacted, 0, 0)
    ]


def test_each_category_is_masked_in_parts_for_its_score(spark, long_mail):
    scores = {
        row.category: (row.tp, row.fp, row.fn)
        for row in evaluate_by_category(spark, long_mail).collect()
    }
    assert scores == {
        "names": (6, 18, 7),
        "dates": (0, 0, 0),
        "phones": (0, 0, 0),
        "address": (0, 0, 0),
    }


def test_missed_spans_come_from_a_mail_that_is_masked_in_parts(spark, long_mail):
    assert missed_gold_spans(spark, long_mail).collect() == [
        (1, 33, 41, "PERSON", 7, 7, "Blue Sky")
    ]


def test_unconfirmed_candidates_come_from_a_mail_that_is_masked_in_parts(
    spark, long_mail
):
    assert unconfirmed_candidates(spark, long_mail).collect() == [("Blue Sky", 2, 1, 1)]
