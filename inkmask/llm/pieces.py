"""SentencePiece vocabulary and the lattice of all possible segmentations of a text."""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from inkmask.llm.tokens import (
    Tokens,
    to_binary_array,
    lengths_to_offsets,
    is_char_start,
    utf8_bytes,
)

_WHITESPACE_MARKER = "▁"
# Chunks up to this length are vectorized, with one NumPy step per byte. The few longer ones are processed sequentially.
SHORT_CHUNK_BYTES = 128


class Vocabulary:
    """The pieces of a SentencePiece model, stored as arrays that can be serialized to tasks.

    The model must use byte fallback and no normalization. ``weights`` holds each piece's log probability. Unigram
    models store these directly. BPE models store only ranks, so the probabilities are derived using Zipf's law.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.unknown = model.unk_id()
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe_text = " \uff21  b\te\u0301 "
        if (
            self.unknown in self.byte_pieces
            or model.decode(model.encode(probe_text)) != probe_text
        ):
            raise ValueError(
                "Only models that fall back to bytes and do not normalise the text are supported."
            )
        self.adds_blank = model.encode("a", out_type=str)[0].startswith(
            _WHITESPACE_MARKER
        )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace(_WHITESPACE_MARKER, " ").encode()
            for piece in normal_ids
        }
        special_surfaces = {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces)
        }
        special_surfaces[self.unknown] = model.decode([self.unknown]).encode()
        self._surfaces = pa.array(
            [surfaces.get(piece) or special_surfaces.get(piece, b"") for piece in ids],
            pa.binary(),
        )

        scores = np.array([model.get_score(piece) for piece in normal_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        self.weights = np.zeros(len(ids))
        self.weights[normal_ids] = (
            scores if np.any(scores % 1) else -np.log(ranks * (1 / ranks).sum())
        )
        self._index(surfaces)

    def chunks(self, texts: pa.Array) -> Tokens:
        """Split texts into independently segmentable chunks, at character boundaries whose byte pair is in no piece."""
        if self.adds_blank:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        return Tokens.from_cuts(data, offsets, is_boundary)

    def extend(
        self, prefixes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance trie nodes (root 0) by one byte. Return the child nodes (0 if none) and piece IDs (-1 if none)."""
        children = self._trie.get_indexer(prefixes << 8 | next_bytes) + 1
        return children, self._piece_of_prefix[children]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes. Control pieces are dropped, and invalid IDs decode as the unknown piece."""
        pieces = ids.flatten().fill_null(self.unknown).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._surfaces)), pieces, self.unknown
        )
        data, offsets = utf8_bytes(self._surfaces.take(pieces))
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        if self.adds_blank:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(ids.is_valid(), texts, None)

    def _index(self, surfaces: dict[int, bytes]) -> None:
        trie: dict[int, int] = {}
        piece_by_prefix, byte_pairs = {}, set()
        for piece, surface in surfaces.items():
            prefix = 0
            for byte in surface:
                prefix = trie.setdefault(prefix << 8 | byte, len(trie) + 1)
            piece_by_prefix[prefix] = piece
            byte_pairs.update(
                first << 8 | second for first, second in pairwise(surface)
            )
        self._trie = pd.Index(list(trie))
        self._piece_of_prefix = np.array(
            [piece_by_prefix.get(prefix, -1) for prefix in range(len(trie) + 1)]
        )
        self._parts = is_char_start(np.arange(1 << 16))
        self._parts[list(byte_pairs)] = False


class Lattice:
    """All segmentations of a batch of chunks, with the probability of each next piece given the remaining suffix.

    Each node is a suffix of a chunk, and node 0 is the empty suffix. Short chunks share nodes, so duplicate words and
    common suffixes are computed only once. Chunks flagged in ``is_long`` have one node per byte, listed in text order
    in ``long_nodes``. The threshold between short and long chunks does not affect any probability.

    Each arc emits one piece. The arcs of node ``n`` range from ``first_arcs[n]`` up to ``first_arcs[n + 1]``,
    longest first. Arc 0 is a sentinel for no arc. A segmentation's probability is proportional to the product of its
    pieces' probabilities, raised to the power ``alpha``.
    """

    def __init__(
        self,
        chunks: Tokens,
        vocabulary: Vocabulary,
        alpha: float,
        short_bytes: int = SHORT_CHUNK_BYTES,
    ):
        self.is_long = chunks.ends - chunks.starts > short_bytes
        distinct, _, codes = chunks.take(np.flatnonzero(~self.is_long)).distinct
        roots, heads, tails, level_bounds = _deduplicate_suffixes(distinct)

        long_bytes, long_bounds = utf8_bytes(
            chunks.take(np.flatnonzero(self.is_long)).strings()
        )
        self.long_nodes = len(heads) + np.arange(len(long_bytes))
        next_nodes = self.long_nodes + 1
        next_nodes[long_bounds[1:] - 1] = 0
        self.roots = np.empty(len(self.is_long), np.int64)
        self.roots[~self.is_long], self.roots[self.is_long] = (
            roots[codes],
            len(heads) + long_bounds[:-1],
        )
        heads = np.append(heads, long_bytes)
        tails = np.append(tails, next_nodes)

        self.origins, self.targets, self.pieces, self.lengths = _build_arcs(
            heads, tails, vocabulary
        )
        self.first_arcs = np.searchsorted(self.origins, np.arange(len(heads) + 1))
        self.log_chances = self._backward(
            alpha * vocabulary.weights[self.pieces], level_bounds
        )
        cumulative_probs = np.exp(self.log_chances).cumsum()
        self.thresholds = (
            cumulative_probs
            - np.append(0, cumulative_probs)[self.first_arcs[self.origins]]
        )
        self.thresholds[self.first_arcs[1:] - 1] = np.inf

    def _backward(self, scores: np.ndarray, level_bounds: list[int]) -> np.ndarray:
        """Convert arc scores to conditional log probabilities in place, using the backward algorithm."""
        log_betas = np.zeros(len(self.first_arcs) - 1)
        for start, end in pairwise(level_bounds):
            arcs = slice(self.first_arcs[start], self.first_arcs[end])
            scores[arcs] += log_betas[self.targets[arcs]]
            log_betas[start:end] = np.logaddexp.reduceat(
                scores[arcs], self.first_arcs[start:end] - arcs.start
            )

        score, log_beta, target, first_arc = map(
            memoryview, (scores, log_betas, self.targets, self.first_arcs)
        )
        for node in reversed(range(level_bounds[-1], len(log_betas))):
            log_sum = -math.inf
            for arc in range(first_arc[node], first_arc[node + 1]):
                score[arc] = path_score = score[arc] + log_beta[target[arc]]
                log_sum = max(log_sum, path_score) + math.log1p(
                    math.exp(-abs(log_sum - path_score))
                )
            log_beta[node] = log_sum
        scores -= log_betas[self.origins]
        scores[0] = 0
        return scores


def _deduplicate_suffixes(
    chunks: Tokens,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return each chunk's root node, each node's first byte and successor, and the node bounds per suffix length."""
    lengths = chunks.ends - chunks.starts
    nodes = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    levels = [np.zeros(1, np.int64)]
    level_bounds = [1]
    while len(active := active[lengths[active] >= len(levels)]):
        codes, level = pd.factorize(
            nodes[active] << 8 | chunks.data[chunks.ends[active] - len(levels)]
        )
        nodes[active] = level_bounds[-1] + codes
        levels.append(level)
        level_bounds.append(level_bounds[-1] + len(level))
    suffixes = np.concatenate(levels)
    return nodes, suffixes & 0xFF, suffixes >> 8, level_bounds


def _build_arcs(
    heads: np.ndarray, tails: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the origin, target, piece and length of every arc. Out-of-vocabulary characters use byte fallback."""
    character_lengths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], heads, "right")
    needs_fallback = np.ones(len(heads), bool)
    origins = targets = np.arange(1, len(heads))
    prefixes = np.zeros_like(origins)
    arcs_by_length = []
    for length in count(1):
        prefixes, pieces = vocabulary.extend(prefixes, heads[targets])
        targets = tails[targets]
        matched = np.flatnonzero(pieces >= 0)
        arcs_by_length.append(
            (
                origins[matched],
                targets[matched],
                pieces[matched],
                np.full(len(matched), length),
            )
        )
        needs_fallback[
            origins[matched][character_lengths[origins[matched]] == length]
        ] = False
        if not len(active := np.flatnonzero((prefixes > 0) & (targets > 0))):
            break
        origins = origins[active]
        targets = targets[active]
        prefixes = prefixes[active]
    origins = np.flatnonzero(needs_fallback)
    fallbacks = (
        origins,
        tails[origins],
        vocabulary.byte_pieces[heads[origins]],
        np.ones_like(origins),
    )
    columns = [
        np.concatenate(parts) for parts in zip(*reversed(arcs_by_length), fallbacks)
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
