"""Sample text segmentations from a SentencePiece vocabulary lattice (Kudo, 2018).

Uses forward-filtering backward-sampling. The forward pass sums the weights of all paths to each
byte position. The backward pass starts at the end and samples each piece in proportion to its
share of that sum, so each full path is sampled exactly in proportion to its weight.

Texts are split into words wherever no piece can span two adjacent characters (e.g. before a
space), so a text's lattice is a chain of word lattices. These are built once per distinct word and
sampled once per occurrence. Processing is vectorized across words, one byte per step. Rare very
long words, such as gene sequences, would leave those steps nearly empty and are handled separately.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from galeworks.llm.batches import (
    sizes_to_offsets,
    from_bytes,
    offsets_to_segment_ids,
    to_bytes,
)
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = ord(" ")
LONG_WORD = 1 << 10
NO_PATH_SCORE = -1e30
# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX64_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with a byte trie for matching them.

    ``edges[i]`` is the edge into trie node ``i + 1``, encoded as ``256 * parent + byte``.
    ``node_pieces`` holds the id of the piece that ends at each node, or -1. ``joins`` flags the
    byte pairs that can occur inside a piece or a multi-byte character.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    edges: pd.Index
    node_pieces: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_pieces: Sequence[int],
        size: int,
    ) -> "Vocabulary":
        """Build a vocabulary from ``id: (text, log-probability)`` and the 256 byte fallback ids.

        All other ids below ``size`` are control pieces, which decode to an empty string.
        """
        spellings, scores = [b""] * size, np.zeros(size)
        for byte, piece_id in enumerate(byte_pieces):
            spellings[piece_id] = bytes([byte])
        trie = {}
        terminals = {}
        joins = np.tile(np.arange(256) >> 6 == 2, 256)
        for piece_id, (text, score) in pieces.items():
            spellings[piece_id], scores[piece_id], node = text.encode(), score, 0
            for byte in spellings[piece_id]:
                node = trie.setdefault(256 * node + byte, len(trie) + 1)
            terminals[node] = piece_id
            joins[
                [
                    256 * first + second
                    for first, second in pairwise(spellings[piece_id])
                ]
            ] = True
        node_pieces = np.array(
            [terminals.get(node, -1) for node in range(len(trie) + 1)], np.int32
        )
        spelling_array = pa.array(spellings, pa.large_binary())
        edges = pd.Index(list(trie))
        return cls(
            spelling_array, scores, np.array(byte_pieces), edges, node_pieces, joins
        )


def _match_pieces(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-byte positions and ids of matching pieces of length 1, 2, ... bytes."""
    has_next = np.ones(len(data), bool)
    has_next[offsets[1:] - 1] = False
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(positions):
        nodes = vocabulary.edges.get_indexer(256 * nodes + data[positions]) + 1
        piece_ids = vocabulary.node_pieces[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        yield positions[matched], piece_ids[matched]
        active = np.flatnonzero((nodes > 0) & has_next[positions])
        positions = positions[active] + 1
        nodes = nodes[active]


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build the lattice: ``[k, i]`` is the piece of ``k + 1`` bytes ending at byte ``i``, or -1.

    Characters without a piece of their own use byte fallback, so a path always exists.
    """
    matches = list(_match_pieces(vocabulary, data, offsets))
    lattice = np.full((max(4, len(matches)), len(data)), -1, np.int32)
    for row, (positions, piece_ids) in zip(lattice, matches):
        row[positions] = piece_ids
    char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    char_lengths = np.diff(char_offsets)
    is_unknown = np.repeat(
        lattice[char_lengths - 1, char_offsets[1:] - 1] < 0, char_lengths
    )
    lattice[0, is_unknown] = vocabulary.byte_pieces[data[is_unknown]]
    return lattice


def _forward_log_weights(
    lattice: np.ndarray, weights: np.ndarray, before: np.ndarray
) -> list[float]:
    """Return each byte's forward log-weight in a chunk, given those of the bytes ``before`` it."""
    positions, extra_bytes = np.nonzero(lattice.T >= 0)
    arcs = list(
        zip(
            (-1 - extra_bytes).tolist(),
            weights[lattice[extra_bytes, positions]].tolist(),
        )
    )
    forward = before.tolist()
    for start, end in pairwise(
        np.searchsorted(positions, np.arange(lattice.shape[1] + 1)).tolist()
    ):
        scores = [forward[prev] + weight for prev, weight in arcs[start:end]] or [
            NO_PATH_SCORE
        ]
        max_score = max(scores)
        forward.append(
            max_score + math.log(sum([math.exp(score - max_score) for score in scores]))
        )
    return forward[len(before) :]


def _forward_filter(
    lattice: np.ndarray, word_offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the CDF of piece lengths: ``[k, i]`` is the probability that the piece ending at byte
    ``i`` has at most ``k + 1`` bytes, given that a piece ends there."""
    length_order = np.argsort(np.diff(word_offsets))
    starts = word_offsets[:-1][length_order]
    lengths = np.diff(word_offsets)[length_order]
    weights = np.append(weights, NO_PATH_SCORE)
    forward = np.zeros(lattice.shape[1])
    cdf = np.ones(lattice.shape, np.float32)

    def forward_step(positions: np.ndarray, offset: int) -> np.ndarray:
        width = min(offset + 1, len(lattice))
        scores = weights.take(lattice[:width].take(positions, axis=1))
        scores[:offset] += forward.take(
            positions - np.arange(1, min(offset, width) + 1)[:, None]
        )
        max_scores = scores.max(axis=0)
        scores -= max_scores
        cumulative = np.cumsum(
            np.exp(np.maximum(scores, -60), dtype=np.float32) * (scores > -60), axis=0
        )
        cdf[:width, positions] = cumulative / cumulative[-1]
        return max_scores + np.log(cumulative[-1])

    vectorized_limit = max(LONG_WORD, len(lattice))
    for offset in range(min(lengths.max(initial=0), vectorized_limit)):
        positions = starts[np.searchsorted(lengths, offset, "right") :] + offset
        forward[positions] = forward_step(positions, offset)
    for start, length in zip(
        starts[lengths > vectorized_limit], lengths[lengths > vectorized_limit]
    ):
        for offset in range(vectorized_limit, length, LONG_WORD):
            positions = start + np.arange(offset, min(offset + LONG_WORD, length))
            forward[positions] = _forward_log_weights(
                lattice[:, positions],
                weights,
                forward[positions[0] - len(lattice) : positions[0]],
            )
            forward_step(positions, offset)
    return cdf


def _sample_piece_lengths(
    cdf: np.ndarray, positions: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Sample the piece ending at each position and return its length in bytes minus one."""
    extra_bytes = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    for row in cdf:
        pending = pending[row[positions[pending]] <= uniforms[pending]]
        if not len(pending):
            break
        extra_bytes[pending] += 1
    return extra_bytes


def _backtrack(extra_bytes: np.ndarray) -> np.ndarray:
    """Return the positions in a chunk where pieces end, backtracking from its last byte."""
    steps = extra_bytes.tolist()
    position = len(extra_bytes) - 1
    ends = []
    while position >= 0:
        ends.append(position)
        position -= steps[position] + 1
    return np.array(ends)


def _hash_to_uniform(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash each row key and text position to a deterministic uniform value in [0, 1)."""
    increment, multiplier1, multiplier2 = map(np.uint64, SPLITMIX64_CONSTANTS)
    mixed = keys + places.astype(np.uint64) * increment
    mixed = (mixed ^ mixed >> 30) * multiplier1
    mixed = (mixed ^ mixed >> 27) * multiplier2
    return (mixed >> 40).astype(np.float32) / (1 << 24)


def sample(
    vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, alpha: float
) -> pa.Array:
    """Sample a segmentation of each text with probability proportional to ``P ** alpha``.

    As in SentencePiece, non-empty texts are prefixed with a space. Null texts return null.
    """
    data, text_offsets = to_bytes(texts)
    non_empty = np.diff(text_offsets) > 0
    data, text_offsets = np.insert(
        data, text_offsets[:-1][non_empty], SPACE
    ), text_offsets + sizes_to_offsets(non_empty)
    is_word_start = ~vocabulary.joins.take(
        np.roll(data, 1).astype(np.uint16) << 8 | data
    )
    is_word_start[text_offsets[:-1][non_empty]] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
    words = from_bytes(data, word_offsets).dictionary_encode()

    lexicon_bytes, lexicon_offsets = to_bytes(words.dictionary)
    lattice = _build_lattice(vocabulary, lexicon_bytes, lexicon_offsets)
    cdf = _forward_filter(
        lattice, lexicon_offsets, alpha * vocabulary.log_probabilities
    )

    row_ids = offsets_to_segment_ids(np.searchsorted(word_offsets, text_offsets))
    lattice_starts = lexicon_offsets[words.indices.to_numpy()]
    sampled_ids = np.full(len(data), -1, np.int32)

    def sample_lengths(word: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        uniforms = _hash_to_uniform(
            keys[row_ids[word]],
            word_offsets[word] + positions - text_offsets[row_ids[word]],
        )
        return _sample_piece_lengths(cdf, lattice_starts[word] + positions, uniforms)

    def emit_pieces(
        word: np.ndarray | int, positions: np.ndarray, extra_bytes: np.ndarray
    ) -> np.ndarray:
        sampled_ids[word_offsets[word] + positions] = lattice[
            extra_bytes, lattice_starts[word] + positions
        ]
        return positions - extra_bytes

    remaining = np.diff(word_offsets)
    for word in np.flatnonzero(remaining > LONG_WORD):
        while remaining[word] > LONG_WORD:
            positions = np.arange(remaining[word] - LONG_WORD, remaining[word])
            extra_bytes = sample_lengths(word, positions)
            path = _backtrack(extra_bytes)
            remaining[word] = emit_pieces(word, positions[path], extra_bytes[path])[-1]
    active = np.flatnonzero(remaining)
    remaining = remaining[remaining > 0]
    while len(active):
        remaining = emit_pieces(
            active, remaining - 1, sample_lengths(active, remaining - 1)
        )
        active = active[remaining > 0]
        remaining = remaining[remaining > 0]

    piece_ends = np.flatnonzero(sampled_ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_ends, text_offsets),
        sampled_ids[piece_ends],
        mask=texts.is_null(),
    )


def decode_pieces(vocabulary: Vocabulary, piece_ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes, removing the space prefix added during encoding."""
    data, piece_offsets = to_bytes(vocabulary.spellings.take(piece_ids.flatten()))
    text_offsets = piece_offsets[
        sizes_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
    ]
    has_prefix = (np.diff(text_offsets) > 0) & (
        np.append(data, np.uint8(0))[text_offsets[:-1]] == SPACE
    )
    decoded = from_bytes(
        np.delete(data, text_offsets[:-1][has_prefix]),
        text_offsets - sizes_to_offsets(has_prefix),
    )
    return pc.if_else(piece_ids.is_null(), None, decoded)
