"""Feature extraction for the quality classifiers' two views of a document: text and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from inkmask.llm.tokens import (
    Tokens,
    classify_bytes,
    hash_windows,
    split_words,
    utf8_bytes,
)

_CHARACTER_CLASSES = 8
_MAX_WORD_LENGTH = 12
_WORD_BUCKETS = 128
_NGRAM_SIZES = (1, 2, 4)

N_TEXT_FEATURES = (
    _CHARACTER_CLASSES**2 + _MAX_WORD_LENGTH + _WORD_BUCKETS + len(_NGRAM_SIZES) + 3
)
N_METADATA_FEATURES = 128


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``N_TEXT_FEATURES`` values per text, and a mask of the texts with at least one word.

    The features cover character-class bigrams, word lengths, hashed word frequencies, n-gram repetition and text
    length. They are language-agnostic, use the full text and range from 0 to about 1. The last is a bias term of 1.
    """
    words = split_words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    n_words = words.counts()
    length_bins = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    word_counts = [
        _histograms(text_indices, length_bins, len(texts), _MAX_WORD_LENGTH),
        _histograms(
            text_indices,
            hashes.view(np.int64) & (_WORD_BUCKETS - 1),
            len(texts),
            _WORD_BUCKETS,
        ),
        *(
            _count_repeated_ngrams(words, text_indices, hashes, size)
            for size in _NGRAM_SIZES
        ),
    ]
    word_frequencies = np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None]
    frequencies = np.column_stack(
        [_character_bigram_frequencies(texts), word_frequencies, 1 / (1 + n_words)]
    )
    features = np.column_stack(
        [np.sqrt(frequencies), np.log1p(n_words) / 10, np.ones(len(texts))]
    )
    return features.astype(np.float32), n_words > 0


def metadata_feature_indices(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata column to a feature index. Numbers are bucketed by log2, and null is its own category."""
    indices = []
    for name, field in zip(columns, docs.select(*columns).schema):
        value = (
            F.floor(F.log2(name))
            if isinstance(field.dataType, NumericType)
            else F.col(name)
        )
        indices.append(
            F.pmod(
                F.xxhash64(F.lit(name), value.cast("string")),
                F.lit(N_METADATA_FEATURES - 1),
            )
        )
    return F.array(*indices).cast("ARRAY<INT>")


def metadata_features(indices: pa.Array) -> np.ndarray:
    """Multi-hot encode :func:`metadata_feature_indices` as ``N_METADATA_FEATURES`` columns, the last a bias of 1."""
    features = np.zeros((len(indices), N_METADATA_FEATURES))
    features[
        np.arange(len(indices)).repeat(indices.value_lengths()),
        indices.flatten().to_numpy(),
    ] = 1
    features[:, -1] = 1
    return features


def _character_class(character: str) -> int:
    class_matches = (
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        character == "\n",
        character.isspace(),
        character in ".,;:'\"",
        character in "!?",
        True,
    )
    return class_matches.index(True)


def _character_bigram_frequencies(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    classes = classify_bytes(data, _character_class)
    bigrams = classes[:-1] * _CHARACTER_CLASSES + classes[1:]
    counts = [
        np.bincount(
            bigrams[start : max(start, end - 1)], minlength=_CHARACTER_CLASSES**2
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return np.array(counts) / np.maximum(np.diff(offsets) - 1, 1)[:, None]


def _histograms(
    text_indices: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def _count_repeated_ngrams(
    words: Tokens, text_indices: np.ndarray, hashes: np.ndarray, size: int
) -> np.ndarray:
    """Count the n-grams of ``size`` words that duplicate an earlier n-gram in the same text."""
    n_windows = max(len(hashes) - size + 1, 0)
    ngrams = text_indices[:n_windows] << 40 | (
        hash_windows(hashes, range(size), n_windows) >> 24
    ).view(np.int64)
    ngrams = np.sort(ngrams[text_indices[:n_windows] == text_indices[size - 1 :]])
    return np.bincount(
        ngrams[1:][ngrams[1:] == ngrams[:-1]] >> 40, minlength=len(words.bounds) - 1
    )
