"""Store one shard of n-grams as an Elias-Fano trie in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets", 2017. Each level
has two monotone sequences: pointers from every parent to its first child, and the children's word ids, offset by a
prefix sum over the preceding sibling ranges. Looking up a word in a context therefore takes one successor search.

An n-gram is packed into one integer with `ID_BITS` bits per word: the context in reverse order, then the target word.
"""

import numpy as np
import pyarrow as pa

from martwright.llm import elias_fano, shared_files
from martwright.llm.elias_fano import EliasFano
from martwright.llm.words import Ragged, sizes_to_offsets, find_run_starts

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1

# Maps 8-bit codes to probabilities from 1 down to 1e-16. Relative precision is highest for large probabilities.
CODEBOOK = 10 ** (-16 * (np.arange(256) / 255) ** 2)


def write_counts(
    output_dir: str, order: int, ngrams: np.ndarray, counts: np.ndarray
) -> str:
    """Write sorted, distinct n-grams with their counts and return the file URI."""
    sequences = {"counts": sizes_to_offsets(counts)}
    parents = np.zeros(1, np.int64)
    for level in range(order):
        prefixes = ngrams >> ID_BITS * (order - 1 - level)
        nodes = find_run_starts(prefixes)
        ids = prefixes[nodes] & ID_MASK
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        id_offsets = sizes_to_offsets(ids[pointers[1:] - 1] + 1)[:-1]
        sequences[f"pointers{level}"] = pointers
        sequences[f"ids{level}"] = np.append(
            0, ids + 1 + np.repeat(id_offsets, np.diff(pointers))
        )
        parents = nodes
    return _write_arrays(
        output_dir,
        {name: elias_fano.encode(values) for name, values in sequences.items()},
    )


def write_probabilities(output_dir: str, trie: "Trie", discounts: np.ndarray) -> str:
    """Write each n-gram's discounted probability and each context's backoff weight, quantised to one byte.

    `discounts` holds the discounts for counts of one, two, and three or more. Returns the file URI.
    """
    counts = Ragged(trie.counts(), trie.pointers[-1].decode())
    ngram_discounts = Ragged(
        discounts[np.minimum(counts.values, 3) - 1], counts.offsets
    )
    totals = counts.sums()
    probs = (counts.values - ngram_discounts.values) / np.repeat(totals, counts.sizes())
    return _write_arrays(
        output_dir,
        {
            "kept": _quantise(probs),
            "passed_on": _quantise(ngram_discounts.sums() / totals),
        },
    )


class Trie:
    """Read-only n-gram trie backed by a file from `write_counts`."""

    def __init__(self, uri: str):
        sequences = {
            name: EliasFano(encoded) for name, encoded in _mmap_arrays(uri).items()
        }
        self._totals = sequences.pop("counts")
        self.pointers = [
            sequences[f"pointers{level}"] for level in range(len(sequences) // 2)
        ]
        self.ids = [sequences[f"ids{level}"] for level in range(len(sequences) // 2)]

    def counts(self) -> np.ndarray:
        return np.diff(self._totals.decode())

    def ngrams(self) -> np.ndarray:
        ngrams = np.zeros(1, np.int64)
        for pointers, ids in zip(self.pointers, self.ids):
            starts = pointers.decode()
            offset_ids = ids.decode()
            ngrams = offset_ids[1:] + np.repeat(
                (ngrams << ID_BITS) - offset_ids[starts[:-1]] - 1, np.diff(starts)
            )
        return ngrams

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context node and leaf node of each n-gram, or -1 where missing.

        `ngrams` must be sorted. Shared prefixes are looked up once.
        """
        nodes = np.zeros(1, np.int64)
        starts = np.zeros(1, np.int64)
        for level, (pointers, ids) in enumerate(zip(self.pointers, self.ids)):
            parents, parent_starts = nodes, starts
            prefixes = ngrams >> ID_BITS * (len(self.ids) - 1 - level)
            starts = find_run_starts(prefixes)
            child_counts = np.diff(
                np.searchsorted(starts, parent_starts), append=len(starts)
            )
            first = pointers[np.maximum(parents, 0)]
            end = pointers[parents + 1]
            positions, is_equal = ids.successor(
                np.repeat(ids[first] + 1, child_counts) + (prefixes[starts] & ID_MASK)
            )
            nodes = np.where(
                is_equal & (positions <= np.repeat(end, child_counts)),
                positions - 1,
                -1,
            )
        contexts = np.repeat(parents, np.diff(parent_starts, append=len(ngrams)))
        return contexts, np.repeat(nodes, np.diff(starts, append=len(ngrams)))


class SmoothedTrie:
    """An n-gram trie with the smoothed probabilities from `write_probabilities`."""

    def __init__(self, trie: str, probabilities_uri: str):
        self._trie = Trie(trie)
        self._codes = _mmap_arrays(probabilities_uri)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context) for each n-gram, interpolated with its probability at the next lower order."""
        sort_indices = np.argsort(ngrams)
        contexts, leaves = self._trie.find(ngrams[sort_indices])
        discounted_probs = np.where(
            leaves >= 0, CODEBOOK[self._codes["kept"][leaves]], 0
        )
        backoff_weights = np.where(
            contexts >= 0, CODEBOOK[self._codes["passed_on"][contexts]], 1
        )
        probabilities = np.empty(len(ngrams))
        probabilities[sort_indices] = (
            discounted_probs + backoff_weights * lower_order_probs[sort_indices]
        )
        return probabilities


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(255 * np.sqrt(np.clip(np.log10(probabilities) / -16, 0, 1))).astype(
        np.uint8
    )


def _write_arrays(output_dir: str, arrays: dict[str, np.ndarray]) -> str:
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    uri, stream = shared_files.create(output_dir, ".arrow")
    with stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return uri


def _mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_file(shared_files.open_random_access(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
