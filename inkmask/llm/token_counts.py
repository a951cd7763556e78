"""Token counts under a byte-level BPE tokenizer, without encoding any document.

Such a tokenizer first cuts a text into pre-tokens and then merges bytes within each of them. A document's
count is thus the sum, over its distinct pre-tokens, of their frequency times their number of pieces, and
the costly merging is needed only once per distinct pre-token of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from inkmask.llm.corpus import select_id_and_text
from inkmask.llm.term_sums import MAX_BROADCAST_TERMS, TermSumAggregator, count_terms
from inkmask.llm.tokens import Tokens, classify_bytes, is_char_start, utf8_bytes
from inkmask.sources.scratch import materialize

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# The endings that form a pre-token together with the apostrophe before them.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """One row (``key``, ``n_bytes``, ``n_tokens``, ``n_pre_tokens``) per row of ``docs``.

    ``n_tokens`` is the length of the tokenizer's own encoding of the whole text, however long, with nothing
    added, cut or padded. A special string inside a text is one token. Null and empty texts count 0. Rows with
    null or repeated keys are counted each for itself, other columns are ignored, and no rows give no rows.

    Args:
        tokenizer_file: a JSON file of the ``tokenizers`` library. Only this process reads it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    split = PreTokenizer(definition)
    texts = select_id_and_text(docs, key, text).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    vocabulary = materialize(
        _with_subword_counts(count_terms(texts, split), definition)
    )
    sums = TermSumAggregator(vocabulary, ["n_pieces"], max_broadcast_terms)
    begun = sums.begin(texts, split)
    return begun.join(sums.finish(begun), "row").select(
        F.col("doc_id").alias(key),
        "n_bytes",
        F.col("n_pieces").cast("long").alias("n_tokens"),
        F.col("n_terms").alias("n_pre_tokens"),
    )


def _with_subword_counts(vocabulary: DataFrame, definition: str) -> DataFrame:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = vocabulary.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("BIGINT")
    def count_pieces(terms: pa.Array) -> pa.Array:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encodings = shared.value.encode_batch_fast(
            terms.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int64())

    return vocabulary.withColumn("n_pieces", count_pieces("term"))


class PreTokenizer:
    """Cuts texts where a byte-level tokenizer does, a whole batch at a time.

    A pre-token is a special string, a contraction, a run of letters, numbers or symbols with at most one blank
    before it, or a run of white space. The tokenizer's library is asked for the class of each character, so the
    result does not depend on the Unicode version of Python or Java.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        cutter = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        is_plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
        strips = any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        if (
            not is_plain
            or cutter["add_prefix_space"]
            or settings["normalizer"]
            or strips
        ):
            raise ValueError(
                "Only byte-level tokenizers that leave the text as it is are supported."
            )
        specials = sorted(
            (token["content"].encode() for token in added), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, specials))) if specials else None
        )
        self._classes: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> Tokens:
        data, offsets = utf8_bytes(texts)
        specials = self._special_ranges(data, offsets)
        walls = np.zeros(len(data) + 1, bool)
        walls[offsets] = walls[specials] = True

        classes = classify_bytes(data, self._class_of)
        cuts = walls.copy()
        cuts[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(cuts, walls, data, classes == _SPACE)
        _split_contractions(cuts, walls, data)
        for start, end in specials:
            cuts[start + 1 : end] = False
        return Tokens.from_cuts(data, offsets, cuts)

    def _special_ranges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = pairwise(offsets.tolist()) if self._special else ()
        found = [
            match.span()
            for start, end in texts
            for match in self._special.finditer(data, start, end)
        ]
        return np.array(found, np.int64).reshape(-1, 2)

    def _class_of(self, character: str) -> int:
        if character not in self._classes:
            cut = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
            joined = (
                kind
                for kind, example in examples.items()
                if len(cut(example + character)) == 1
            )
            self._classes[character] = next(joined, _SPACE)
        return self._classes[character]


def _split_trailing_whitespace(
    cuts: np.ndarray, walls: np.ndarray, data: np.ndarray, is_space: np.ndarray
) -> None:
    """The last character of white space leaves its run. If it is a blank, it joins what follows."""
    last = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~walls[1:-1])
    cuts[last + 1] = data[last] != ord(" ")
    while len(inner := np.flatnonzero(~is_char_start(data[last]))):
        last[inner] -= 1
    cuts[last] = True


def _split_contractions(cuts: np.ndarray, walls: np.ndarray, data: np.ndarray) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & cuts[:-1])
    for ending in _CONTRACTIONS:
        found = apostrophes
        for distance, byte in enumerate(ending, 1):
            found = found[~walls[found + distance]]
            found = found[data[found + distance] == byte]
        cuts[found + 1] = False
        cuts[found + 1 + len(ending)] = True
