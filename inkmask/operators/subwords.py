"""Tokenize a batch of texts into subword tokens, returned as flat NumPy arrays."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import chain, count, filterfalse
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa

from inkmask.operators.batches import TextBatch

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# A BERT tokenizer places a word boundary before and after each of these characters, regardless of context.
_SEPARATORS = string.punctuation + " \t\r\n"
_SEPARATOR = re.compile(f"[{re.escape(_SEPARATORS)}]")
_IS_SEPARATOR = np.array([chr(byte) in _SEPARATORS for byte in range(256)])
# A tokenizer needs many times its input size in memory, so long texts are split into chunks of about this length.
_CHUNK_CHARACTERS = 1 << 19
# The word cache is cleared once it exceeds this many characters, which takes about 10 MB.
_MAX_CACHED_CHARACTERS = 1 << 19


class Subwords(NamedTuple):
    """The offsets, token id and word id of each token in a batch. Word ids distinguish words within a text."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    words: np.ndarray


class SubwordTokenizer:
    """A caching wrapper that returns the same tokens as tokenizing each whole text, without special tokens.

    Tokenization costs several times as much as running a small model. If the tokenizer splits words independently
    of their context, only uncached words are passed to it, once each.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        config = json.loads(tokenizer.to_str())
        step_types = [
            config[step] and config[step]["type"]
            for step in ("normalizer", "pre_tokenizer", "model")
        ]
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        # Words are joined with spaces for encoding, so an added token containing a space could merge two of them.
        may_merge_words = any(" " in token for token in self._added_tokens)
        self._cuts_words_alone = (
            step_types == [None, "BertPreTokenizer", "WordPiece"]
            and not may_merge_words
        )
        self._forget()

    def cut(self, batch: TextBatch) -> Subwords:
        """Tokenize the batch and return the tokens in text order, with offsets into the joined text."""
        if self._cuts_words_alone and not any(
            token in batch.joined for token in self._added_tokens
        ):
            chunk_tokens = (
                self._cut_by_word(chunk, offset)
                for chunk, offset in _iter_text_chunks(batch.joined)
            )
            starts, ends, ids, is_word_start = map(np.concatenate, zip(*chunk_tokens))
            return Subwords(starts, ends, ids, is_word_start.cumsum())
        return self._encode(
            batch.cut(batch.text_starts[:-1], batch.text_starts[1:] - 1),
            batch.text_starts[:-1],
        )

    def _cut_by_word(self, chunk: str, offset: int) -> tuple[np.ndarray, ...]:
        """Return the token offsets, token ids and word-start flags for a chunk that starts at ``offset``."""
        utf8 = np.frombuffer(chunk.encode(), np.uint8)
        character_starts = np.flatnonzero(utf8 >> 6 != 0b10)
        is_separator = _IS_SEPARATOR.take(utf8.take(character_starts))
        word_starts = np.flatnonzero(is_separator | np.append(True, is_separator[:-1]))
        byte_offsets = np.append(character_starts[word_starts], len(utf8))
        words = pa.LargeStringArray.from_buffers(
            len(word_starts), pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
        )
        encoded = words.dictionary_encode()
        cache_ids = self._remember(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )[encoded.indices.to_numpy()]

        counts = np.diff(self._first_pieces)[cache_ids]
        word_idx = np.arange(len(counts)).repeat(counts)
        token_idx = (
            np.arange(len(word_idx))
            + (self._first_pieces[cache_ids] - (counts.cumsum() - counts))[word_idx]
        )
        (starts, ends, ids, is_word_start), shifts = (
            self._pieces.take(token_idx, axis=0).T,
            offset + word_starts[word_idx],
        )
        return starts + shifts, ends + shifts, ids.copy(), is_word_start != 0

    def _remember(self, words: list[str]) -> np.ndarray:
        """Cache the tokens of the distinct ``words``, with word-relative offsets, and return each word's cache id."""
        if self._n_characters > _MAX_CACHED_CHARACTERS:
            self._forget()
        if uncached := list(filterfalse(self._numbers.__contains__, words)):
            word_offsets = np.cumsum([0, *(len(word) + 1 for word in uncached)])
            starts, ends, ids, word_ids = self._encode(
                [" ".join(uncached)], word_offsets[:1]
            )
            first_tokens = np.searchsorted(starts, word_offsets)
            shifts = word_offsets[:-1].repeat(np.diff(first_tokens))
            tokens = np.column_stack(
                [
                    starts - shifts,
                    ends - shifts,
                    ids,
                    np.diff(word_ids, prepend=-1) != 0,
                ]
            )
            self._first_pieces = np.append(
                self._first_pieces, first_tokens[1:] + len(self._pieces)
            )
            self._pieces = np.concatenate([self._pieces, tokens], dtype=np.int32)
            self._numbers.update(zip(uncached, count(len(self._numbers))))
            self._n_characters += word_offsets[-1]
        return np.fromiter(map(self._numbers.__getitem__, words), int, len(words))

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._first_pieces, self._pieces, self._n_characters = (
            np.zeros(1, int),
            np.empty((0, 4), np.int32),
            0,
        )

    def _encode(self, texts: list[str], text_starts: np.ndarray) -> Subwords:
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), int
        )
        word_ids = np.fromiter(
            chain.from_iterable(encoding.word_ids for encoding in encodings), int
        )
        offsets = np.fromiter(
            chain.from_iterable(chain(*encoding.offsets) for encoding in encodings), int
        )
        starts, ends = offsets.reshape(-1, 2).T + text_starts.repeat(
            [len(encoding) for encoding in encodings]
        )
        return Subwords(starts, ends, ids, word_ids)


def _iter_text_chunks(text: str) -> Iterator[tuple[str, int]]:
    """Split ``text`` at word boundaries and yield (chunk, offset) pairs."""
    start = 0
    while start < len(text):
        separator = _SEPARATOR.search(text, start + _CHUNK_CHARACTERS)
        end = separator.end() if separator else len(text)
        yield text[start:end], start
        start = end
