"""Vectorized tokenization and shingling of text batches, using 64-bit hashes in flat NumPy arrays."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# Texts are processed in slices of about this size to bound the memory used by a task's temporary arrays.
SLICE_BYTES = 2 << 20

# Words up to this many bytes use vectorized hashing, eight bytes per pass. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array with one row per text: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at `indices`, in the given order."""
        positions = expand_ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        return Ragged(self.values[positions.values], positions.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        totals = np.zeros(
            (len(self.offsets) - 1, *self.values.shape[1:]), self.values.dtype
        )
        non_empty = np.flatnonzero(self.sizes())
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[non_empty])
        return totals


class WordPositions(NamedTuple):
    """Word spans in a batch's normalized `data`. Text `i` has words `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return the indices `start, ..., start + size - 1` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices. Each slice's total size, excluding its last row, is below `target_size`."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def chunk_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into contiguous slices of about `target_bytes` each."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's `text` column holds about `target_bytes`."""
    return (
        batch[span]
        for batch in batches
        for span in chunk_texts(batch["text"], target_bytes)
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever `key_col` changes, yielding `(key, batch)` pairs."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            yield int(keys[start]), batch[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_words(texts: pa.Array, separators: bytes) -> WordPositions:
    """Lowercase ASCII letters and return each text's word spans in order. Null texts have no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    joined = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(
        translation_table
    )
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    )
    return WordPositions(joined, starts, lengths, offsets)


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Ragged:
    """Tokenize texts with `find_words` and hash each word."""
    return find_words(texts, separators).hashes()


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of `data`, which must have at least seven bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (lengths.view(np.uint64) * _GOLDEN_RATIO)
        ^ (blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = mix64(
            hashes[active]
            ^ (blocks[starts[active] + offset] & _BYTE_MASKS[np.minimum(remaining, 8)])
        )
        active = active[remaining > 8]
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash each n-gram of `width` words, in order. Texts with fewer than `width` words produce no n-grams."""
    count = max(len(words.values) - width + 1, 0)
    hashes = words.values[:count].copy()
    for shift in range(1, width):
        hashes *= _GOLDEN_RATIO
        hashes += words.values[shift : shift + count]
    valid_starts = expand_ranges(
        words.offsets[:-1], np.maximum(words.sizes() - width + 1, 0)
    )
    return Ragged(mix64(hashes[valid_starts.values]), valid_starts.offsets)


def build_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. Texts under `width` words yield one, or none if empty."""
    sizes = words.sizes()
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingles = hash_ngrams(Ragged(padded, sizes_to_offsets(sizes + padding)), width)
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
