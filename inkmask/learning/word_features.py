"""Word form and context features for the word tagger, hashed into a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa

from inkmask.operators.batches import TextBatch

# Each template combines (attribute, offset) pairs, with offsets relative to the word being tagged. "gap" is the
# punctuation and whitespace preceding a word.
FEATURE_TEMPLATES = (
    (("word", 0),),
    (("shape", 0),),
    (("word", 0), ("shape", 0)),
    (("ending", 0), ("shape", 0)),
    (("word", -1), ("gap", 0)),
    (("gap", 1), ("word", 1)),
    (("word", -2), ("word", -1), ("shape", 0)),
    (("shape", 0), ("word", 1), ("word", 2)),
    (("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("gap", 1), ("shape", 1)),
    (("word", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("word", 1), ("shape", 1)),
    (("ending", -1), ("shape", -1), ("shape", 0)),
    (("shape", 0), ("ending", 1), ("shape", 1)),
    (("word", -2), ("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("shape", 1), ("word", 2), ("shape", 2)),
    (("shape", -2), ("gap", -1), ("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("gap", 1), ("shape", 1), ("gap", 2), ("shape", 2)),
)

_HASH_BITS = 18
NUM_HASH_BUCKETS = 1 << _HASH_BITS

_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def word_features(batch: TextBatch) -> np.ndarray:
    """Return the hash bucket of each template (rows) for each word (columns). Context never crosses text boundaries."""
    word_indices = np.arange(len(batch.word_starts))
    text_start = batch.first_words[batch.word_texts]
    text_end = batch.first_words[batch.word_texts + 1]
    gaps, words = batch.gaps_and_words()
    word, shape, suffix = _hash_attributes(words, _word_attributes, 3)
    (gap,) = _hash_attributes(gaps, lambda gap: (gap,), 1)
    attributes = {
        "word": word,
        "shape": shape,
        "ending": suffix,
        "gap": np.where(word_indices == text_start, -1, gap),
    }

    @lru_cache
    def shift_attribute(attribute: str, offset: int) -> np.ndarray:
        in_same_text = (text_start <= word_indices + offset) & (
            word_indices + offset < text_end
        )
        return np.where(in_same_text, np.roll(attributes[attribute], -offset), -1)

    features = np.empty((len(FEATURE_TEMPLATES), len(word_indices)), np.int64)
    for i, template in enumerate(FEATURE_TEMPLATES):
        features[i] = i << 32
        for component in template:
            features[i] = (features[i] + shift_attribute(*component)) * _HASH_MULTIPLIER
    return (features >> (64 - _HASH_BITS)) & (NUM_HASH_BUCKETS - 1)


def _hash_attributes(
    strings: pa.Array,
    get_attributes: Callable[[str], tuple[str, ...]],
    n_attributes: int,
) -> np.ndarray:
    """Hash the ``n_attributes`` attributes of each string, computing them once per distinct string."""
    encoded = strings.dictionary_encode()
    hashes = [
        crc32(attribute.encode())
        for string in encoded.dictionary.to_pylist()
        for attribute in get_attributes(string)
    ]
    return (
        np.array(hashes, np.int64)
        .reshape(-1, n_attributes)[encoded.indices.to_numpy()]
        .T
    )


def _word_attributes(word: str) -> tuple[str, str, str]:
    """Return the lowercased word, its shape (e.g. "Aa" or "9999") and its three-character suffix."""
    if word.isdigit():
        shape = "9" * min(len(word), 6)
    elif word.isalpha() and word[1:].islower():
        shape = "Aa" if word[0].isupper() else "a"
    else:
        char_classes = (
            "9" if c.isdigit() else "A" if c.isupper() else "a" for c in word
        )
        shape = "".join(char_class for char_class, _ in groupby(char_classes)) + (
            "." if len(word) == 1 else ""
        )
    lower = word.lower()
    return lower, shape if len(shape) <= 6 else "mixed", lower[-3:]
