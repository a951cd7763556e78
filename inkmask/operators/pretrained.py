"""Batch inference with ONNX Runtime for pretrained token classification models, such as BERT taggers.

A model consists of the standard export files: ``model.onnx``, ``tokenizer.json``, and a ``config.json`` with
``id2label``. The ``onnxruntime`` and ``tokenizers`` packages are required only where inference runs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmask.functions.spans import SPAN_FIELDS, SPANS_SCHEMA
from inkmask.labels import PERSON, TAG_PREFIXES, TOKEN_KINDS
from inkmask.operators.batches import TextBatch, map_text_batches
from inkmask.operators.recognizer import BatchRecognizer
from inkmask.operators.subwords import SubwordTokenizer

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
MAX_MODEL_BYTES = 1 << 30
_SUBWORDS_PER_CALL = 4096


class OnnxModel:
    """An ONNX model loaded from a DataFrame of ``path`` and ``content``, and broadcast after a size check.

    Attributes:
        version: a hash of the model files, which changes with the weights, the tokenizer or the labels.
    """

    def __init__(self, files_df: DataFrame):
        file_name = F.substring_index("path", "/", -1)
        model_files_df = files_df.where(file_name.isin(*MODEL_FILES)).select(
            file_name.alias("name"), "content"
        )
        sizes = (
            model_files_df.select("name", F.octet_length("content"))
            .limit(len(MODEL_FILES) + 1)
            .collect()
        )
        if sorted(row.name for row in sizes) != sorted(MODEL_FILES):
            raise ValueError(f"A model needs one each of {', '.join(MODEL_FILES)}.")
        if sum(size for _, size in sizes) > MAX_MODEL_BYTES:
            raise ValueError(f"A model may have at most {MAX_MODEL_BYTES} bytes.")
        contents = dict(model_files_df.collect())
        self.version = sha256(
            b"".join(sha256(contents[name]).digest() for name in MODEL_FILES)
        ).hexdigest()
        # Workers reuse broadcast values across tasks, so the empty list acts as a per-worker cache of the loaded model.
        self._shared = files_df.sparkSession.sparkContext.broadcast((contents, []))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> OnnxModel:
        """Load a model from the files in ``folder``."""
        return cls(spark.read.format("binaryFile").load(folder))

    def token_recognizer(self) -> BatchRecognizer:
        """Return the second-pass recognizer, which emits a span for each tagged subword."""
        return self._recognizer(_OnnxRunner.tags)

    def scored_token_recognizer(self) -> BatchRecognizer:
        """Like :meth:`token_recognizer`, but add the vocabulary token ``piece`` and the tag probability ``score``."""
        return self._recognizer(
            _OnnxRunner.scored_tags,
            f"ARRAY<STRUCT<{SPAN_FIELDS}, piece STRING, score DOUBLE>>",
        )

    def entity_recognizer(self) -> BatchRecognizer:
        """Return the recognizer for the first and third passes, which emits a span for each entity."""
        return self._recognizer(_OnnxRunner.entities)

    def _recognizer(
        self,
        decode: Callable[[_OnnxRunner, TextBatch], pa.Array],
        schema: str = SPANS_SCHEMA,
    ) -> BatchRecognizer:
        model_broadcast = self._shared

        def predict(texts: pa.Array) -> pa.Array:
            files, runner_cache = model_broadcast.value
            if not runner_cache:
                runner_cache.append(_OnnxRunner(files))
            return map_text_batches(texts, lambda batch: decode(runner_cache[0], batch))

        return BatchRecognizer(predict, schema)


class _InferenceWindow(NamedTuple):
    """Subword ranges of a sliding window: ``shown`` is the model input, and predictions are kept for ``judged``."""

    shown: range
    judged: range


class _SubwordPredictions(NamedTuple):
    """The offsets, token ID, word index, predicted tag and score of every subword in a batch."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    words: np.ndarray
    tags: np.ndarray
    scores: np.ndarray


class _OnnxRunner:
    def __init__(self, files: Mapping[str, bytes]):
        import onnxruntime
        from tokenizers import Tokenizer

        # Spark runs one task per core, so limit each task to one thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            bytes(files["model.onnx"]), options
        )

        self._tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        sample_encoding = self._tokenizer.encode("a")
        content_indices = np.flatnonzero(
            np.equal(sample_encoding.special_tokens_mask, 0)
        )
        self._opening, _, self._closing = np.split(
            np.array(sample_encoding.ids), [content_indices[0], content_indices[-1] + 1]
        )
        self._cutter = SubwordTokenizer(self._tokenizer)

        config = json.loads(files["config.json"])
        self._tags = [
            tag
            for _, tag in sorted(
                (int(tag_id), tag) for tag_id, tag in config["id2label"].items()
            )
        ]
        self._is_tagged = np.array([tag.startswith(TAG_PREFIXES) for tag in self._tags])
        self._padding = config.get("pad_token_id") or 0
        max_length = min(config.get("max_position_embeddings", 512), 512)
        self._capacity = max_length - len(self._opening) - len(self._closing)
        self._context = config.get("context_pieces", max_length // 16)

    def tags(self, batch: TextBatch) -> pa.Array:
        subwords, tags = self._tagged_pieces(batch)
        return batch.spans(subwords.starts, subwords.ends, tags)

    def scored_tags(self, batch: TextBatch) -> pa.Array:
        subwords, tags = self._tagged_pieces(batch, scored=True)
        unique_ids, inverse = np.unique(subwords.ids, return_inverse=True)
        tokens = np.array(
            [self._tokenizer.id_to_token(token_id) for token_id in unique_ids.tolist()],
            str,
        )[inverse]
        return batch.spans(
            subwords.starts, subwords.ends, tags, piece=tokens, score=subwords.scores
        )

    def entities(self, batch: TextBatch) -> pa.Array:
        """Decode BIO tags into entity spans.

        Each word takes the tag of its first subword, and I- tags of the same type extend the current entity.
        """
        starts, ends, _, word_ids, tags, _ = self._read(batch)
        text_ids = np.searchsorted(batch.text_starts, starts, "right")
        is_text_start = np.diff(text_ids, prepend=-1) != 0
        is_word_start = is_text_start | (np.diff(word_ids, prepend=-1) != 0)
        starts = starts[is_word_start]
        ends = ends[np.roll(is_word_start, -1)]
        tags = tags[is_word_start]

        type_names = [
            "",
            *(tag[2:] if tag.startswith(TAG_PREFIXES) else "" for tag in self._tags),
        ]
        type_ids = np.array(
            [type_names.index(name) for name in type_names[1:]], np.int32
        )[tags]
        is_inside = np.array([tag.startswith("I-") for tag in self._tags])[tags]
        is_continuation = (
            is_inside
            & (type_ids == np.roll(type_ids, 1))
            & ~is_text_start[is_word_start]
        )
        is_entity_start = (type_ids != 0) & ~is_continuation
        is_entity_end = (type_ids != 0) & ~np.roll(is_continuation, -1)
        labels = pa.array(
            [PERSON if name == TOKEN_KINDS[PERSON] else name for name in type_names]
        ).take(type_ids[is_entity_start])
        return batch.spans(starts[is_entity_start], ends[is_entity_end], labels)

    def _tagged_pieces(
        self, batch: TextBatch, scored: bool = False
    ) -> tuple[_SubwordPredictions, pa.Array]:
        """Return the subwords predicted as B- or I-, along with their tag names."""
        subwords = self._read(batch, scored)
        indices = np.flatnonzero(self._is_tagged[subwords.tags])
        return _SubwordPredictions(*(field[indices] for field in subwords)), pa.array(
            self._tags
        ).take(subwords.tags[indices])

    def _read(self, batch: TextBatch, scored: bool = False) -> _SubwordPredictions:
        """Tokenize the batch and predict a tag for every subword.

        Logits are held for only one model call at a time. Scores are 0 unless ``scored`` is set and the subword has
        a B- or I- tag.
        """
        starts, ends, token_ids, word_ids = self._cutter.cut(batch)
        text_boundaries = np.searchsorted(
            np.searchsorted(batch.text_starts, starts, "right") - 1,
            range(batch.size + 1),
        )

        # Batch windows of similar length together to minimise padding.
        windows = sorted(
            self._windows(text_boundaries), key=lambda window: len(window.shown)
        )
        tags = np.empty(len(token_ids), np.int32)
        scores = np.zeros(len(token_ids))
        while windows:
            window_batch = [
                windows.pop()
                for _ in range(
                    min(_SUBWORDS_PER_CALL // len(windows[-1].shown), len(windows))
                )
            ]
            batch_logits = self._run(
                [token_ids[inputs.start : inputs.stop] for inputs, _ in window_batch]
            )
            bounds = np.array(
                [
                    (inputs.start, targets.start, targets.stop)
                    for inputs, targets in window_batch
                ]
            )
            input_starts, target_starts, target_ends = np.hsplit(bounds, 3)
            positions = input_starts + np.arange(batch_logits.shape[1])
            is_target = (target_starts <= positions) & (positions < target_ends)
            positions = positions[is_target]
            logits = batch_logits[is_target].astype(np.float32, copy=False)
            tags[positions] = logits.argmax(axis=1)
            if scored:
                is_tagged = self._is_tagged[tags[positions]]
                logits = logits[is_tagged].astype(np.float64)
                scores[positions[is_tagged]] = 1 / np.exp(
                    logits - logits.max(axis=1, keepdims=True)
                ).sum(axis=1)
        return _SubwordPredictions(starts, ends, token_ids, word_ids, tags, scores)

    def _windows(self, text_boundaries: np.ndarray) -> Iterator[_InferenceWindow]:
        """Yield inference windows, splitting texts that exceed the model's length limit with context on both sides."""
        for text_start, text_end in pairwise(text_boundaries.tolist()):
            stride = (
                self._capacity
                if text_end - text_start <= self._capacity
                else self._capacity - 2 * self._context
            )
            for start in range(text_start, text_end, stride):
                end = min(start + stride, text_end)
                yield _InferenceWindow(
                    range(
                        max(start - self._context, text_start),
                        min(end + self._context, text_end),
                    ),
                    range(start, end),
                )

    def _run(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Run the model and return the logits at each position. The first sequence must be the longest."""
        lengths = (
            np.array([len(sequence) for sequence in sequences])
            + len(self._opening)
            + len(self._closing)
        )
        attention_mask = np.arange(lengths[0]) < lengths[:, None]
        input_ids = np.full(attention_mask.shape, self._padding, np.int64)
        input_ids[attention_mask] = np.concatenate(
            [
                part
                for sequence in sequences
                for part in (self._opening, sequence, self._closing)
            ]
        )
        features = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            model_input.name: features[model_input.name]
            for model_input in self._session.get_inputs()
        }
        logits = self._session.run(None, inputs)[0]
        return logits[:, len(self._opening) :]
