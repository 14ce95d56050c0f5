"""Shuffle small per-word numeric records as compressed blocks to avoid Spark's per-row overhead."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from martwright.llm.words import find_run_starts

SCHEMA = "address long, parcel binary"

# Approximate number of records per unpacked batch.
BATCH_RECORDS = 1 << 19

Columns = list[np.ndarray]


@dataclass(frozen=True)
class ShuffleBlockCodec:
    """Packs records with the given NumPy `types` into compressed blocks and routes them to `shards` shards.

    A batch is split into at most `fan_out` blocks, so blocks stay large regardless of the shard count. If there are
    more shards than that, each block targets a range of shards and is split again after another shuffle.
    """

    types: tuple[str, ...]
    shards: int
    fan_out: int = 4096

    def pack(self, shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into compressed blocks, one per `SCHEMA` row."""
        return self._pack(self._spans()[0], [shard_ids, *columns])

    def pack_delivered(self, shard_id: int, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records that are already in their target shard into a single block."""
        return self._pack(1, [np.full(len(columns[0]), shard_id), *columns])

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle and split blocks until each block's `address` is its target shard id."""
        for shards_per_address in self._spans()[1:]:
            blocks_df = rebalance_by_address(blocks_df).mapInArrow(
                partial(self._forward, shards_per_address), SCHEMA
            )
        return blocks_df

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Decompress blocks and yield the record columns in batches of bounded size."""
        return (columns[1:] for columns in self._unpack(batches))

    def unpack_all(self, batches: Iterable[pa.RecordBatch]) -> Columns:
        return [np.concatenate(chunks) for chunks in zip(*self.unpack(batches))]

    def _spans(self) -> list[int]:
        """Return the number of shards per address at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _layout(self) -> list[np.dtype]:
        return [np.dtype(name) for name in ("<u4", *self.types)]

    def _forward(
        self, shards_per_address: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._pack(shards_per_address, columns) for columns in self._unpack(batches)
        )

    def _pack(self, shards_per_address: int, columns: Columns) -> pa.RecordBatch:
        """Build one block per address, splitting values into byte planes so that they compress well."""
        addresses = (columns[0] // shards_per_address).astype(
            np.min_scalar_type(self.shards // shards_per_address)
        )
        order = np.argsort(addresses, kind="stable")
        planes = np.empty(
            (sum(dtype.itemsize for dtype in self._layout()), len(order)), np.uint8
        )
        plane_iter = iter(planes)
        for column, dtype in zip(columns, self._layout(), strict=True):
            for plane in (
                column.astype(dtype, copy=False)[order]
                .view(np.uint8)
                .reshape(-1, dtype.itemsize)
                .T
            ):
                next(plane_iter)[:] = plane
        starts = find_run_starts(addresses[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(planes[:, start:end].tobytes())
            for start, end in pairwise([*starts, len(order)])
        ]
        block_addresses = addresses[order[starts]].astype(np.int64)
        return pa.record_batch(
            [block_addresses, pa.array(blocks, pa.binary())], ["address", "parcel"]
        )

    def _unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        width = sum(dtype.itemsize for dtype in self._layout())
        decompress = zstandard.ZstdDecompressor().decompress
        buffered_blocks, num_records = [], 0
        for batch in batches:
            for block in batch["parcel"]:
                buffered_blocks.append(
                    np.frombuffer(decompress(block.as_py()), np.uint8).reshape(
                        width, -1
                    )
                )
                num_records += buffered_blocks[-1].shape[1]
                if num_records >= BATCH_RECORDS:
                    yield self._columns(np.hstack(buffered_blocks))
                    buffered_blocks, num_records = [], 0
        if buffered_blocks:
            yield self._columns(np.hstack(buffered_blocks))

    def _columns(self, planes: np.ndarray) -> Columns:
        plane_iter = iter(planes)
        return [
            np.stack([next(plane_iter) for _ in range(dt.itemsize)], 1).view(dt).ravel()
            for dt in self._layout()
        ]


def rebalance_by_address(blocks_df: DataFrame) -> DataFrame:
    """Rebalance by `address` and sort within partitions. Spark splits a skewed address across several tasks."""
    return blocks_df.hint("rebalance", "address").sortWithinPartitions("address")
