"""Tests for subword tokenization, using a synthetic vocabulary and synthetic texts."""

from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from inkmask.operators.batches import TextBatch
from inkmask.operators.subwords import SubwordTokenizer

PIECES = [
    "[UNK]",
    "Ann",
    "##ex",
    "a",
    "##a",
    "é",
    "##é",
    ".",
    "—",
    "█",
    "##█",
    "#",
    "[",
    "]",
]
FRAGMENTS = [
    "Ann",
    "ex",
    "a" * 60,
    "[MASK]",
    "##",
    *"aé.—█😀$_ \t\r\n\0\x0b\x1c\x85\xa0\u2028\u0301中",
]


def make_tokenizer(kind="plain"):
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(PIECES)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = (
        pre_tokenizers.Whitespace()
        if kind == "spaces"
        else pre_tokenizers.BertPreTokenizer()
    )
    if kind == "normalized":
        tokenizer.normalizer = normalizers.Replace("a a", "Ann")
    if kind == "added":
        tokenizer.add_special_tokens(["[MASK]"])
    return tokenizer


@pytest.mark.parametrize("kind", ["plain", "spaces", "normalized", "added"])
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
@settings(max_examples=100, deadline=None)
def test_subwords_match_full_text_encoding(kind, texts):
    tokenizer = make_tokenizer(kind)
    batch = TextBatch(texts)
    starts, ends, ids, word_ids = SubwordTokenizer(tokenizer).cut(batch)
    for text, text_start, text_end in zip(
        texts, batch.text_starts, batch.text_starts[1:]
    ):
        in_text = (text_start <= starts) & (starts < text_end)
        expected = tokenizer.encode(text or "")
        assert ids[in_text].tolist() == expected.ids
        assert (
            list(zip(starts[in_text] - text_start, ends[in_text] - text_start))
            == expected.offsets
        )
        assert (
            np.diff(word_ids[in_text]).tolist() == np.diff(expected.word_ids).tolist()
        )


def test_repeated_word_is_tokenized_once():
    tokenizer = Mock(wraps=make_tokenizer())
    assert (
        SubwordTokenizer(tokenizer)
        .cut(TextBatch(["Annex a. " * 100] * 10))
        .ids.tolist()
        == [1, 2, 3, 7] * 1000
    )
    tokenizer_inputs = [
        text for call in tokenizer.encode_batch.call_args_list for text in call.args[0]
    ]
    assert " ".join(tokenizer_inputs).split() == ["Annex", "a", "."]


def test_long_text_is_tokenized_in_chunks():
    tokenizer = Mock(wraps=make_tokenizer())
    text = "".join(f"Annex {number:0120}é, " for number in range(20_000))
    starts, ends, ids, word_ids = SubwordTokenizer(tokenizer).cut(TextBatch([text]))
    assert (
        max(
            len(chunk)
            for call in tokenizer.encode_batch.call_args_list
            for chunk in call.args[0]
        )
        < len(text) / 4
    )
    expected = tokenizer.encode(text)
    assert (ids.tolist(), list(zip(starts, ends))) == (expected.ids, expected.offsets)
    assert np.diff(word_ids).tolist() == np.diff(expected.word_ids).tolist()


def test_words_are_cached_across_batches():
    tokenizer = Mock(wraps=make_tokenizer())
    subword_tokenizer = SubwordTokenizer(tokenizer)
    subword_tokenizer.cut(TextBatch(["Annex a."]))
    starts, ends, ids, _ = subword_tokenizer.cut(TextBatch(["é. Annex"]))
    assert list(zip(starts, ends, ids)) == [(0, 1, 5), (1, 2, 7), (3, 6, 1), (6, 8, 2)]
    assert tokenizer.encode_batch.call_args.args[0] == ["é"]


def test_word_cache_size_is_bounded():
    tokenizer = Mock(wraps=make_tokenizer())
    subword_tokenizer = SubwordTokenizer(tokenizer)
    subword_tokenizer.cut(
        TextBatch([f"Annex {number:0120}" for number in range(4_000)])
    )
    subword_tokenizer.cut(TextBatch([f"{number:0121}" for number in range(4_000)]))
    assert subword_tokenizer.cut(TextBatch(["a Annex"])).ids.tolist() == [3, 1, 2]
    assert tokenizer.encode_batch.call_args.args[0][0].split() == ["a", "Annex"]


def test_added_token_does_not_merge_non_adjacent_words():
    tokenizer = make_tokenizer()
    tokenizer.add_tokens(["Ann a"])
    subword_tokenizer = SubwordTokenizer(tokenizer)
    for text in (". ", "Ann. a", "Ann a"):
        assert (
            subword_tokenizer.cut(TextBatch([text])).ids.tolist()
            == tokenizer.encode(text).ids
        )
