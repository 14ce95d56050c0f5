"""Test the array helpers used inside Spark tasks against pure Python reference results."""

import bisect

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import elias_fano, parcels, parity_sketch, words
from martwright.llm.cuckoo import BUCKET_BYTES, CuckooFilter, FilterFullError
from martwright.llm.steps import most_frequent
from tests.llm.corpus import tokenize
from tests.support import to_multiset

PHRASES = st.lists(
    st.sampled_from(["a", "A", "é", "É", " ", "\n", "\x0b", "\x00", " ", "long" * 5]),
    max_size=40,
)
TEXTS = st.lists(st.none() | PHRASES.map("".join), min_size=1, max_size=8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_map_one_to_one_to_words_and_shingles(texts):
    hashes = words.hash_words(pa.array(texts, pa.string()))
    tokenized = [tokenize(text) for text in texts]
    assert hashes.sizes().tolist() == list(map(len, tokenized))
    pairs = set(
        zip(hashes.values.tolist(), (word for tokens in tokenized for word in tokens))
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})
    expected = [
        {tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens}
        for tokens in tokenized
    ]
    shingle_sets = words.build_shingle_sets(hashes, 3)
    assert shingle_sets.sizes().tolist() == list(map(len, expected))
    assert len(set(shingle_sets.values.tolist())) == len(set().union(*expected))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**45), min_size=1),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_round_trips_and_finds_successors(numbers, extra_probes):
    numbers, probes = sorted(numbers), [*numbers, *extra_probes, *range(60)]
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(numbers)))
    assert (
        sequence.decode().tolist()
        == sequence[np.arange(len(numbers))].tolist()
        == numbers
    )
    positions, is_equal = sequence.successor(np.array(probes))
    assert positions.tolist() == [
        bisect.bisect_left(numbers, value) for value in probes
    ]
    assert is_equal.tolist() == [value in numbers for value in probes]


def test_elias_fano_overhead_is_two_bits_per_value():
    assert 8 * len(elias_fano.encode(np.arange(100_000) * 256 + 256)) / 100_000 < 10.1


@HYPOTHESIS_SETTINGS
@given(
    st.integers(1, 1500),
    st.integers(0, 300),
    st.integers(0, 300),
    st.sampled_from([60, 80, 95, 100]),
)
def test_sketches_have_no_false_negatives(
    num_common, num_left_only, num_right_only, percent
):
    hashes = words.mix64(
        np.arange(num_left_only + num_common + num_right_only, dtype=np.uint64)
        + np.uint64(num_common << 20)
    )
    pair = [
        np.sort(hashes[: num_left_only + num_common]),
        np.sort(hashes[num_left_only:]),
    ]
    sets = words.Ragged(
        np.concatenate(pair), words.sizes_to_offsets(list(map(len, pair)))
    )
    sketches = parity_sketch.compute_bit_sketches(sets)
    assert (
        parity_sketch.hamming_distances(sketches[:1], sketches[1])[0]
        <= num_left_only + num_right_only
    )
    if 100 * num_common >= percent * len(hashes):
        signatures, min_overlap = parity_sketch.compute_block_signatures(sets, percent)
        bands = parity_sketch.get_size_bands(sets.sizes())
        shared_bands = (
            np.intersect1d(signatures.row(0), signatures.row(1))
            & parity_sketch.BAND_MASK
        )
        assert all(
            (shared_bands == bands.max()).sum()
            >= min_overlap.row(side)[bands.max() - bands[side]]
            for side in (0, 1)
        )


def test_sets_skewed_into_one_block_still_share_a_signature():
    sets = words.Ragged(
        np.array([*range(1, 10), *range(2, 11)], np.uint64), np.array([0, 9, 18])
    )
    signatures, min_overlap = parity_sketch.compute_block_signatures(sets, 80)
    assert (
        len(np.intersect1d(signatures.row(0), signatures.row(1)))
        == 1
        == min_overlap.values.max()
    )


def test_cuckoo_filter_insert_delete_and_overflow():
    retained_keys, deleted_keys, absent_keys = np.split(
        np.random.default_rng(1).integers(-(2**63), 2**63, 53_600), [1800, 3600]
    )
    cuckoo = CuckooFilter(bytes(1024 * BUCKET_BYTES))
    cuckoo.insert(np.concatenate([retained_keys, deleted_keys]))
    assert (
        cuckoo.contains(deleted_keys).all() and cuckoo.contains(absent_keys).sum() < 25
    )
    cuckoo.delete(deleted_keys)
    assert (
        CuckooFilter(cuckoo.to_bytes()).contains(retained_keys).all()
        and cuckoo.contains(deleted_keys).sum() < 3
    )
    with pytest.raises(FilterFullError):
        cuckoo.insert(absent_keys)


def test_multi_stage_shuffle_routes_blocks_to_their_shards(spark):
    codec = parcels.ShuffleBlockCodec(("<i8",), shards=50, fan_out=4)

    def pack_batches(batches):
        for batch in batches:
            packed = codec.pack(batch["id"].to_numpy() % 50, -batch["id"].to_numpy())
            yield packed if len(packed) <= 4 else packed[:0]

    def unpack_batches(batches):
        for shard_id, rows in words.split_batches_by_key(batches, "address"):
            (values,) = codec.unpack_all([rows])
            yield pa.record_batch(
                {"address": np.full(len(values), shard_id), "value": values}
            )

    shuffled_df = codec.deliver(
        spark.range(1000, numPartitions=3).mapInArrow(pack_batches, parcels.SCHEMA)
    )
    assert to_multiset(
        shuffled_df.mapInArrow(unpack_batches, "address long, value long")
    ) == to_multiset((n % 50, -n) for n in range(1000))


def test_most_frequent_never_exceeds_row_limit(spark):
    counts_df = spark.range(1, 101).toDF("count")
    assert [
        most_frequent(counts_df, limit).count() for limit in (0, 36, 37, 70, 100)
    ] == [0, 0, 37, 69, 100]
