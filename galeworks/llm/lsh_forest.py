"""A MinHash LSH forest (Bawa et al., 2005) over the word shingles of a bounded set of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from galeworks.llm.batches import Words, offsets_to_segment_ids, factorize_rows
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Fibonacci hashing: an odd multiplier near 2^64 divided by the golden ratio mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CELLS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LSHForest:
    """Similarity threshold and index parameters for an LSH forest.

    Each of the ``trees`` assigns a text a signature of ``depth`` MinHash values. Two texts with
    similarity ``s`` share a prefix of length ``k`` in a given tree with probability ``s ** k``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    seed: int = 1

    def miss_chance(
        self, similarity: np.ndarray | float, prefix: int
    ) -> np.ndarray | float:
        """Return the probability that two texts share no prefix of this length in any tree."""
        return (1 - similarity**prefix) ** self.trees

    def safe_prefix(self) -> int:
        """Return the longest prefix length that achieves ``recall`` for pairs at the threshold."""
        for prefix in range(self.depth, 0, -1):
            if self.miss_chance(self.threshold, prefix) <= 1 - self.recall:
                return prefix
        raise ValueError(f"{self.trees} trees cannot reach a recall of {self.recall}.")


class Shingles:
    """Word shingles for a batch of texts: n-grams of lowercase, whitespace-delimited words."""

    def __init__(self, texts: pa.Array, forest: LSHForest) -> None:
        self.forest = forest
        self.words = Words.split(pc.utf8_lower(texts))
        self.windows, self.bounds = self.words.windows(forest.shingle_words)
        vocabulary = [*self.words.lexicon.to_numpy(zero_copy_only=False), b""]
        self.word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )

    def wordings(self) -> list[bytes]:
        """Return a 128-bit digest of each text's word sequence."""
        hashes_by_text = np.split(
            self.word_hashes[self.words.codes], self.words.bounds[1:-1]
        )
        return [xxhash.xxh3_128_digest(hashes) for hashes in hashes_by_text]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (shingle ID, text index) pairs as two arrays; IDs are collision-free."""
        n_texts = len(self.bounds) - 1
        pair_keys = np.sort(
            factorize_rows(self.windows) * np.int64(n_texts)
            + offsets_to_segment_ids(self.bounds)
        )
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts)

    def labels(self, n_hashes: int) -> np.ndarray:
        """Return the first ``n_hashes`` 16-bit values of each text's MinHash signature per tree."""
        forest = self.forest
        combined_hashes = np.zeros(len(self.windows), np.uint64)
        for column in self.windows.T:
            combined_hashes = (
                combined_hashes + self.word_hashes[column]
            ) * HASH_MULTIPLIER
        shingle_hashes = (combined_hashes >> 32).astype(np.uint32)
        coefficients = np.random.default_rng(forest.seed).integers(
            1 << 32, size=(forest.trees, forest.depth), dtype=np.uint32
        )
        multipliers = coefficients[:, :n_hashes].reshape(-1, 1) | 1
        has_shingles = np.diff(self.bounds) > 0
        starts = self.bounds[:-1][has_shingles]
        min_hashes = np.zeros((len(multipliers), len(has_shingles)), np.uint64)
        batch_size = max(1, CELLS_PER_BATCH // max(1, len(shingle_hashes)))
        for batch_start in range(0, len(multipliers), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            min_hashes[batch, has_shingles] = np.minimum.reduceat(
                multipliers[batch] * shingle_hashes, starts, axis=1
            )
        signatures = ((min_hashes.T * HASH_MULTIPLIER) >> 48).astype(
            np.uint16, order="C"
        )
        return signatures.reshape(len(has_shingles), forest.trees, n_hashes)


class Tries:
    """One trie per tree, stored as the signature sort order and adjacent common prefix lengths."""

    def __init__(self, signatures: np.ndarray) -> None:
        sort_keys = signatures.astype(">u2").view(f"S{2 * signatures.shape[2]}")[
            :, :, 0
        ]
        self.order = np.argsort(sort_keys, axis=0)
        sorted_signatures = np.take_along_axis(
            signatures, self.order[:, :, None], axis=0
        )
        self.shared = np.zeros(self.order.shape, np.int32)
        self.shared[1:] = np.logical_and.accumulate(
            sorted_signatures[1:] == sorted_signatures[:-1], axis=2
        ).sum(axis=2)

    def under_one_node(
        self, left: np.ndarray, right: np.ndarray, prefix: int
    ) -> np.ndarray:
        """Return a mask of the (left, right) pairs sharing a prefix of this length in any tree."""
        node_ids = np.empty_like(self.shared)
        np.put_along_axis(
            node_ids, self.order, np.cumsum(self.shared < prefix, axis=0), axis=0
        )
        by_tree = node_ids.T
        return (
            by_tree.take(left, 1)[:, :, None] == by_tree.take(right, 1)[:, None, :]
        ).any(axis=0)


class ShingleSets:
    """Exact shingle sets, compared by their words rather than by hashes.

    Each row of ``bits`` is a text's bitset over the shingles that occur in at least two texts.
    """

    def __init__(self, shingles: Shingles) -> None:
        n_texts = len(shingles.bounds) - 1
        shingle_ids, text_ids = shingles.distinct()
        self.sizes = np.bincount(text_ids, minlength=n_texts)
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        block_index, bit_index = np.divmod(
            (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], 64
        )
        self.bits = np.zeros((n_texts, is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits,
            (text_ids[shared_mask], block_index),
            1 << bit_index.astype(np.uint64),
        )

    def jaccard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair of texts."""
        intersection = np.empty(len(first), np.int64)
        batch_size = max(1, CELLS_PER_BATCH // self.bits.shape[1])
        for start in range(0, len(first), batch_size):
            batch = slice(start, start + batch_size)
            intersection[batch] = np.bitwise_count(
                self.bits[first[batch]] & self.bits[second[batch]]
            ).sum(1)
        return intersection / (self.sizes[first] + self.sizes[second] - intersection)


def similarity_clique_mask(
    texts: pa.Array, is_reference: np.ndarray, forest: LSHForest
) -> np.ndarray:
    """Flag texts close enough to a centroid that any two are guaranteed to meet the threshold.

    The centroid is the set of ``c`` shingles found in a majority of the reference texts. If two
    texts are missing ``m`` of them and have ``e`` extra shingles in total, their similarity is at
    least ``(c - m) / (c + e)``. Each text may use half of the slack in this bound, so the guarantee
    also holds for texts evaluated in separate calls with the same reference texts.
    """
    shingle_ids, text_ids = Shingles(texts, forest).distinct()
    centroid = 2 * np.bincount(shingle_ids, is_reference[text_ids]) > is_reference.sum()
    n_missing = centroid.sum() - np.bincount(
        text_ids, centroid[shingle_ids], len(texts)
    )
    n_extra = np.bincount(text_ids, ~centroid[shingle_ids], len(texts))
    return (
        2 * (n_missing + forest.threshold * n_extra)
        < (1 - forest.threshold) * centroid.sum()
    )


def search(
    texts: pa.Array, is_left: np.ndarray, forest: LSHForest
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find similar pairs between left and right texts, or self-join if all texts are on the left.

    The search starts at the leaves, shortens the prefix one hash at a time and verifies each new
    candidate pair. Unless it runs out of pairs, it continues at least to the safe prefix length,
    and then until the expected number of missed pairs is at most ``1 - recall``. That estimate
    sums each match's odds of being missed, so many borderline pairs trigger a longer search than
    a single clear match.

    Returns the indices of both texts in each pair, and their Jaccard similarity.
    """
    shingles = Shingles(texts, forest)
    tries = Tries(shingles.labels(forest.depth))
    shingle_sets = ShingleSets(shingles)
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    unchecked = (
        left[:, None] < right
        if is_left.all()
        else np.ones((len(left), len(right)), bool)
    )
    matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for prefix in range(forest.depth, 0, -1):
        rows, columns = np.nonzero(
            unchecked & tries.under_one_node(left, right, prefix)
        )
        unchecked[rows, columns] = False
        candidates = (
            left[rows],
            right[columns],
            shingle_sets.jaccard(left[rows], right[columns]),
        )
        is_match = candidates[2] >= forest.threshold
        matches = tuple(
            np.append(old, new[is_match])
            for old, new in zip(matches, candidates, strict=True)
        )
        miss_probs = forest.miss_chance(matches[2], prefix)
        meets_recall = np.sum(miss_probs / (1 - miss_probs)) <= 1 - forest.recall
        if not unchecked.any() or (meets_recall and prefix <= forest.safe_prefix()):
            break
    return matches
