"""Compute parity sketches for batches of shingle sets.

Every shingle is XORed into one cell of a sketch. Shared shingles cancel out when two sketches are compared, so the
number of differing cells is a lower bound on the size of the sets' symmetric difference. Two cell widths are used:
64-bit blocks, which are selective enough to serve as join keys, and single bits, which are fast to compare.
"""

import numpy as np

from martwright.llm.words import (
    Ragged,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    find_run_starts,
)

# Band b compares pairs whose larger set has at most 2**b shingles. A signature's low bits encode its band.
FIRST_BAND = 8
BAND_MASK = 63

_BITS_PER_SHINGLE = 4


def max_symmetric_difference(
    size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the largest symmetric difference at which sets of these sizes meet the Jaccard similarity threshold."""
    return (100 - threshold_pct) * (size + other_size) // (100 + threshold_pct)


def get_size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(np.maximum(sizes - 1, 0))[1], FIRST_BAND).astype(
        np.int64
    )


def compute_block_signatures(
    shingle_sets: Ragged, threshold_pct: int
) -> tuple[Ragged, Ragged]:
    """Return each set's non-empty block signatures and, per band, the minimum number a match must share.

    A set is assigned to its own size band and to those of the larger sets it could match. Two sets cannot differ in
    more blocks than shingles, so by the pigeonhole principle the remaining blocks are equal. A set with too few
    non-empty blocks to guarantee an overlap also gets the band number as a fallback signature, shared by all such sets.
    """
    sizes = shingle_sets.sizes()
    max_match_sizes = sizes * 100 // threshold_pct
    band_entries = expand_ranges(
        get_size_bands(sizes),
        np.where(
            sizes > 0, get_size_bands(max_match_sizes) - get_size_bands(sizes) + 1, 0
        ),
    )
    set_ids = band_entries.owners()
    bands = band_entries.values
    num_blocks = (
        max_symmetric_difference(1 << bands, 1 << bands, threshold_pct) * 8 // 5 + 1
    ).view(np.uint64)

    positions = expand_ranges(shingle_sets.offsets[set_ids], sizes[set_ids])
    shingles = shingle_sets.values[positions.values]
    entry_ids = positions.owners()
    cells = (entry_ids.view(np.uint64) << 32) | (
        (shingles >> 32) * num_blocks[entry_ids] >> 32
    )
    starts = find_run_starts(cells)
    parities = np.bitwise_xor.reduceat(shingles, starts)
    signatures = (mix64(parities) & ~np.uint64(BAND_MASK)) | bands.view(np.uint64)[
        entry_ids[starts]
    ]

    num_nonempty = np.bincount(entry_ids[starts], minlength=len(bands))
    min_overlap = num_nonempty - max_symmetric_difference(
        sizes[set_ids], np.minimum(max_match_sizes[set_ids], 1 << bands), threshold_pct
    )
    is_sparse = min_overlap < 1
    signatures = np.insert(
        signatures,
        sizes_to_offsets(num_nonempty)[:-1][is_sparse],
        bands.view(np.uint64)[is_sparse],
    )
    signatures_by_set = Ragged(
        signatures, sizes_to_offsets(num_nonempty + is_sparse)[band_entries.offsets]
    )
    return signatures_by_set, Ragged(np.maximum(min_overlap, 1), band_entries.offsets)


def compute_bit_sketches(shingle_sets: Ragged) -> np.ndarray:
    """Return one bit sketch per set as a row of 64-bit words. Each shingle toggles one bit."""
    width = int(shingle_sets.sizes().max()) * _BITS_PER_SHINGLE // 64 + 1
    bit_positions = (shingle_sets.values >> 32) * np.uint64(64 * width) >> 32
    word_indices = shingle_sets.owners() * width + (bit_positions >> 6).view(np.int64)
    starts = find_run_starts(word_indices)
    sketches = np.zeros((len(shingle_sets.offsets) - 1, width), np.uint64)
    sketches.flat[word_indices[starts]] = np.bitwise_xor.reduceat(
        np.uint64(1) << (bit_positions & 63), starts
    )
    return sketches


def hamming_distances(sketches: np.ndarray, query_sketch: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ query_sketch).sum(axis=1, dtype=np.int64)
