"""Working on many texts at once inside a task, on Arrow buffers and in bounded memory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20

# Which of the 256 byte values belong to a word, for the two ways of splitting a text.
NON_WHITESPACE_MASK = np.array([not bytes([value]).isspace() for value in range(256)])
NON_PUNCTUATION_MASK = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut an array into slices of about ``chunk_bytes``. No text is ever cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(texts)]))


def map_texts(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, Any]],
    columns: str,
    carry: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to the rows of ``frame``, a bounded amount of ``text`` at a time.

    ``compute`` returns the values of ``columns`` by name. If it returns one value per row, the
    input columns named in ``carry`` can be put in front.
    """
    declared = StructType(
        [*(frame.schema[name] for name in carry), *StructType.fromDDL(columns)]
    )
    schema = to_arrow_schema(declared)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_chunk_slices(batch["text"], chunk_bytes):
                rows = batch[part]
                values = {name: rows[name] for name in carry} | dict(compute(rows))
                yield pa.RecordBatch.from_pydict(values, schema)

    return frame.mapInArrow(apply, declared)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of the part that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All the integer ranges of these starts and sizes, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part in 64 bits; zero for an empty part."""
    wide = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), wide)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=wide)
    return sums


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text. Null counts as empty."""
    whole = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(whole) + 1, 8 * whole.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`to_bytes`, as a binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the rows of a matrix from 0 so that exactly the equal rows share a number."""
    row = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(row, len(matrix), [None, pa.py_buffer(matrix.ravel())])
    return rows.dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """The words of several texts, as ``codes`` into a ``lexicon``, with each text's ``bounds``."""

    codes: np.ndarray
    lexicon: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE_MASK
    ) -> "Words":
        """Take the longest runs of ``word_bytes`` as words."""
        data, bounds = to_bytes(texts)
        inside = word_bytes.take(data)
        continues = np.concatenate([[False], inside])
        continues[bounds] = False
        starts = inside & ~continues[:-1]
        letters = data[inside]
        words = from_bytes(
            letters, np.append(np.flatnonzero(starts[inside]), len(letters))
        )
        coded = words.dictionary_encode()
        word_bounds = np.searchsorted(np.flatnonzero(starts), bounds)
        return cls(coded.indices.to_numpy(), coded.dictionary, word_bounds)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of every ``width`` consecutive words as a row, and each text's bounds.

        A text of fewer words, but not none, has one window, filled up with -1.
        """
        counts = np.maximum(self.sizes - width + 1, np.minimum(self.sizes, 1))
        first_words = self.bounds[:-1] + width * np.arange(len(counts))
        padded = np.full(len(self.codes) + width * (len(counts) + 1), -1, np.int32)
        padded[concat_ranges(first_words, self.sizes)] = self.codes
        every = np.lib.stride_tricks.sliding_window_view(padded, width)
        return every[concat_ranges(first_words, counts)], sizes_to_offsets(counts)
