"""Masking all values in a single scan must give the same result as sequential replacement."""

import random
import timeit

from hypothesis import given, settings
from hypothesis import strategies as st

from inkmask.functions.masking import mask_values
from inkmask.functions.value_scan import DIRECT_SCAN_MAX_VALUES, mask_in_turn, may_occur
from tests.support import naive

ALPHABET = "aab█\n😀\x00"


@settings(max_examples=3_000, database=None, derandomize=True, deadline=None)
@given(
    st.text(ALPHABET, max_size=40),
    st.lists(st.text(ALPHABET, min_size=1, max_size=4), max_size=9, unique=True),
)
def test_scan_preserves_replacement_order(text, values):
    expected = naive.mask_by_value(text, values)
    assert mask_in_turn(text, values, few_values=0) == expected
    assert (
        naive.mask_by_value(
            text,
            [
                value
                for value, may_match in zip(values, may_occur(text, values))
                if may_match
            ],
        )
        == expected
    )


def test_value_can_match_mask_characters_from_earlier_replacement():
    assert mask_in_turn("Ann Lee", ["███ Lee", "Ann"], few_values=0) == "███ Lee"
    assert mask_in_turn("Ann Lee", ["Ann", "███ Lee"], few_values=0) == "███████"


def test_mask_values_handles_mixed_value_counts_in_one_column(spark):
    rng = random.Random(3)

    def random_string(length):
        return "".join(rng.choices("abcé😀█ ", k=length))

    counts = [0, 1, DIRECT_SCAN_MAX_VALUES, 2 * DIRECT_SCAN_MAX_VALUES, 3_000]
    rows = [
        (
            random_string(20_000),
            [random_string(rng.randint(3, 7)) for _ in range(count)],
        )
        for count in counts
    ]
    rows += [
        (None, rows[-1][1]),
        ("", rows[-1][1]),
        ("kept", None),
        ("kept", [None, "", "e"]),
    ]
    masked = spark.createDataFrame(rows, "text STRING, strings ARRAY<STRING>").select(
        mask_values("text", "strings")
    )
    assert masked.collect() == [
        (naive.mask_by_value(text, filter(None, values or [])),)
        for text, values in rows
    ]


def test_runtime_scales_additively_with_text_length_and_value_count():
    def measure_runtime(n_values):
        values = [f"name{i * 7919 % n_values:06}x" for i in range(n_values)]
        text = " and then ".join(sorted(values))
        assert "x" not in mask_in_turn(text, values)
        return min(
            timeit.repeat(lambda: mask_in_turn(text, values), number=1, repeat=3)
        )

    # An O(text length * value count) scan would take 1,024 times as long.
    assert measure_runtime(64_000) < 160 * measure_runtime(2_000)
