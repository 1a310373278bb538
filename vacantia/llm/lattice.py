"""Subword segmentation lattices, and the forward-backward algorithm over them in log space."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from vacantia.llm import arrays
from vacantia.llm.token_counts import SPACE_MARKER
from vacantia.llm.words import text_spans

SLICE_BYTES = 2**18


class LatticeEdges(NamedTuple):
    """One edge per piece occurrence, sorted by start position in its word. `steps` holds each position's offset."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    steps: np.ndarray
    node_offsets: np.ndarray


class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with prior probabilities derived from their scores.

    Unigram scores are log probabilities. BPE scores are ranks, which are converted to probabilities using Zipf's law.
    Every byte is included as a fallback piece with the lowest probability, so every word has a segmentation.
    """

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        normal_pieces = sorted(
            (piece for piece in model.pieces if piece.type == piece.NORMAL),
            key=lambda piece: -piece.score,
        )
        if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
            freqs = np.exp([piece.score for piece in normal_pieces])
        else:
            freqs = 1 / np.arange(1, len(normal_pieces) + 1)
        freq_by_piece = {bytes([byte]): freqs.min() for byte in range(256)}
        freq_by_piece.update(
            zip(
                (
                    piece.piece.replace(SPACE_MARKER, " ").encode()
                    for piece in normal_pieces
                ),
                freqs,
                strict=True,
            )
        )
        self.pieces = list(freq_by_piece)
        self.prior = np.array(list(freq_by_piece.values())) / sum(
            freq_by_piece.values()
        )

    def log_marginals(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over segmentations. `weights` are piece log probabilities."""
        marginals = [
            _forward(edges, weights)[edges.node_offsets[1:] - 1]
            for _, edges in self._lattices(words)
        ]
        return np.concatenate([np.zeros(0), *marginals])

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighting words by `counts`."""
        expected = np.zeros(len(self.pieces))
        for span, edges in self._lattices(words):
            forward = _forward(edges, weights)
            backward = _backward(edges, weights)
            marginals = backward[edges.node_offsets[:-1]][edges.words]
            posteriors = np.exp(
                forward[edges.sources]
                + weights[edges.pieces]
                + backward[edges.targets]
                - marginals
            )
            expected += np.bincount(
                edges.pieces, posteriors * counts[span][edges.words], len(expected)
            )
        return expected

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte transition table (0 if no child) and the id of the piece ending at each node (-1 if none)."""
        prefixes = dict.fromkeys(
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        )
        nodes = {prefix: index for index, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                children[nodes[prefix[:-1]], prefix[-1]] = node
        piece_ids = np.full(len(nodes), -1, np.int32)
        piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(len(self.pieces))
        return children, piece_ids

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, LatticeEdges]]:
        """Build lattices by traversing the trie from all byte positions at once. Each word is prefixed with a space."""
        children, piece_ids = self._trie
        for span in text_spans(words, SLICE_BYTES):
            data, offsets = arrays.to_ragged_bytes(
                pc.binary_replace_slice(words[span], 0, 0, b" ")
            )
            word_ids = arrays.get_segment_ids(offsets)
            matches = []
            starts = np.arange(len(data))
            nodes = np.zeros(len(data), int)
            word_ends = offsets[1:][word_ids]
            length = 0
            while len(starts):
                nodes = children[nodes, data[starts + length]]
                length = length + 1
                matched = np.flatnonzero(piece_ids[nodes] >= 0)
                matches.append(
                    (
                        starts[matched],
                        np.full(len(matched), length),
                        piece_ids[nodes[matched]],
                    )
                )
                active = np.flatnonzero((nodes > 0) & (starts + length < word_ends))
                starts = starts[active]
                nodes = nodes[active]
                word_ends = word_ends[active]
            starts, lengths, pieces = map(np.concatenate, zip(*matches, strict=True))
            positions = starts - offsets[word_ids[starts]]
            order = arrays.argsort_small_ints(positions)
            # A word of n bytes has n + 1 lattice nodes.
            edge_word_ids = word_ids[starts[order]]
            sources = starts[order] + edge_word_ids
            node_offsets = offsets + np.arange(len(offsets))
            steps = arrays.get_run_offsets(positions[order])
            yield span, LatticeEdges(
                sources,
                sources + lengths[order],
                pieces[order],
                edge_word_ids,
                steps,
                node_offsets,
            )


def _forward(edges: LatticeEdges, weights: np.ndarray) -> np.ndarray:
    spans = [slice(*bounds) for bounds in pairwise(edges.steps)]
    return _accumulate_path_weights(
        edges, weights, edges.node_offsets[:-1], edges.sources, edges.targets, spans
    )


def _backward(edges: LatticeEdges, weights: np.ndarray) -> np.ndarray:
    spans = [slice(*bounds) for bounds in pairwise(edges.steps)]
    return _accumulate_path_weights(
        edges,
        weights,
        edges.node_offsets[1:] - 1,
        edges.targets,
        edges.sources,
        reversed(spans),
    )


def _accumulate_path_weights(
    edges: LatticeEdges, weights: np.ndarray, start_nodes, sources, targets, spans
) -> np.ndarray:
    """Return the log-sum-exp of the weights of all paths from `start_nodes` to each node."""
    log_sums = np.full(edges.node_offsets[-1], -np.inf)
    edge_weights = weights[edges.pieces]
    log_sums[start_nodes] = 0
    for span in spans:
        np.logaddexp.at(
            log_sums, targets[span], log_sums[sources[span]] + edge_weights[span]
        )
    return log_sums
