"""Line-level deduplication across documents, backed by an index that supports incremental inserts and deletes.

A line's key is the 128-bit hash of the line after trimming whitespace and lowercasing A-Z. The index has three
tables:

- `references`: one row per document and key it contains;
- `counts`: each key's exact document count, and the largest `doc_id` containing it, which retains the line;
- `filters`: a sharded cuckoo filter of the keys that are common enough to be removed.

The filters are much smaller than the counts table and let nearly all other lines skip the join against it. The counts
determine when a key is inserted into or deleted from its filter, and eliminate the filters' rare false positives.
Texts are never modified in place, so deleting documents from the index restores exactly the lines that were dropped
because of them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import cuckoo, words
from martwright.llm.cuckoo import CuckooFilter, FilterFullError
from martwright.llm.steps import store_compacted, use_small_batches
from martwright.operators.skew import skew_join
from martwright.session import create_literal_df, materialize, get_shuffle_partitions

# Broadcast the filters up to this total size. Above it, shuffle the lines to their filter shard instead.
MAX_BROADCAST_BYTES = 64 << 20

_KEY_COLUMNS = ["key_high", "key_low"]
_TABLES = ("references", "counts", "filters")
_SETTINGS = ("min_chars", "min_docs", "shard_buckets", "shards")


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of normalized lines with at least `min_chars` code points.

    `insert` and `delete` return a new index, which stores only the changes until it is saved. A line is common if it
    appears in at least `min_docs` documents. Each `doc_id` counts once, even if it repeats the line or has multiple
    rows. Rows with a null `doc_id` are not indexed.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    shard_buckets: int
    shards: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = 40,
        min_docs: int = 5,
        shard_buckets: int = 1 << 15,
    ) -> Self:
        """Index `docs`, which may be empty. `shard_buckets` is the filter shard size and must be a power of two."""
        if shard_buckets.bit_count() != 1:
            raise ValueError("shard_buckets must be a power of two.")
        references = _build_references(docs, min_chars)
        counts = materialize(_count(references))
        filters, num_shards = _build_filters(
            counts.where(F.col("n_docs") >= min_docs), shard_buckets
        )
        return cls(
            references, counts, filters, min_chars, min_docs, shard_buckets, num_shards
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = spark.read.parquet(f"{folder}/settings").first().asDict()
        return cls(
            **{name: spark.read.parquet(f"{folder}/{name}") for name in _TABLES},
            **settings,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = {name: getattr(self, name) for name in _SETTINGS}
        schema = ", ".join(f"{name} int" for name in _SETTINGS)
        create_literal_df(self.counts.sparkSession, [settings], schema).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> Self:
        """Upsert documents, replacing any that are already indexed under the same `doc_id`."""
        return self._exchange(docs, _build_references(docs, self.min_chars))

    def delete(self, docs: DataFrame) -> Self:
        """Delete documents by `doc_id`. Unknown ids are ignored."""
        return self._exchange(docs, self.references.limit(0))

    def dedup(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

        A null or empty text counts as one line and is unchanged. Rows with a null `doc_id` keep all their lines.
        All rows and other columns are preserved; existing `n_lines` or `n_dropped` columns are overwritten.
        """
        candidates = store_compacted(self._admitted_lines(docs, max_broadcast_bytes))
        common_lines = skew_join(
            candidates, self._common(self.counts), _KEY_COLUMNS, "inner"
        )
        lines_to_drop = (
            common_lines.where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id", "version")
            .agg(
                F.array_distinct(F.flatten(F.collect_set("line_numbers"))).alias(
                    "dropped"
                )
            )
        )
        rows = docs.select("doc_id", _text_version(), F.struct("*").alias("row"))
        joined = rows.join(materialize(lines_to_drop), ["doc_id", "version"], "left")
        with_lines = joined.withColumn(
            "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        deduplicated_text = F.array_join(
            F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
        )
        updated_row = (
            F.col("row")
            .withField("text", F.coalesce(deduplicated_text, "row.text"))
            .withField("n_lines", F.size("lines").cast("long"))
            .withField("n_dropped", F.zeroifnull(F.array_size("dropped")).cast("long"))
        )
        return with_lines.select(updated_row.alias("row")).select("row.*")

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_docs") >= self.min_docs)

    def _exchange(self, docs: DataFrame, new_refs: DataFrame) -> Self:
        """Replace the references of `docs` with `new_refs`, recomputing counts only for the affected keys."""
        ids = materialize(docs.select("doc_id").distinct())
        affected_keys = materialize(
            self.references.join(ids, "doc_id", "semi")
            .unionByName(new_refs)
            .select(_KEY_COLUMNS)
            .distinct()
        )
        references = self.references.join(ids, "doc_id", "anti").unionByName(new_refs)
        new_counts = materialize(
            _count(references).join(affected_keys, _KEY_COLUMNS, "semi")
        )
        counts = self.counts.join(affected_keys, _KEY_COLUMNS, "anti").unionByName(
            new_counts
        )

        before = self._common(self.counts).join(affected_keys, _KEY_COLUMNS, "semi")
        after = self._common(new_counts)
        inserts = after.join(before, _KEY_COLUMNS, "anti").withColumn(
            "enters", F.lit(True)
        )
        changes = inserts.unionByName(
            before.join(after, _KEY_COLUMNS, "anti").withColumn("enters", F.lit(False))
        )
        filters = _update_filters(
            self.filters, changes, self.shards, self.shard_buckets
        )
        num_shards = self.shards
        if filters is None:
            filters, num_shards = _build_filters(
                self._common(counts), self.shard_buckets, 2 * self.shards
            )
        return replace(
            self,
            references=references,
            counts=counts,
            filters=filters,
            shards=num_shards,
        )

    def _admitted_lines(self, docs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return the line keys of `docs` that match their filter shard, which may include false positives."""
        num_shards = self.shards
        if num_shards * self.shard_buckets * cuckoo.BUCKET_BYTES > max_broadcast_bytes:
            lines = _extract_line_keys(docs, self.min_chars).withColumn(
                "shard", _shard_id(num_shards)
            )
            return _probe_by_shard(lines, self.filters).drop("shard")
        filters_bc = docs.sparkSession.sparkContext.broadcast(
            dict(self.filters.select("shard", "table").collect())
        )

        def probe_filters(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            by_shard = lines.append_column(
                "shard", pa.array(lines["key_high"].to_numpy() % num_shards)
            ).sort_by("shard")
            for shard, rows in words.split_batches_by_key([by_shard], "shard"):
                if shard in filters_bc.value:
                    is_candidate = CuckooFilter(filters_bc.value[shard]).contains(
                        rows["key_low"].to_numpy()
                    )
                    yield rows.filter(is_candidate).drop_columns("shard")

        return _extract_line_keys(docs, self.min_chars, probe_filters)


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Index `docs` and keep each common line only in the largest `doc_id` containing it; see `LineIndex.dedup`."""
    return LineIndex.build(docs, min_chars, min_docs).dedup(docs)


def _text_version() -> Column:
    """Hash the text to distinguish different texts with the same `doc_id`."""
    return F.xxhash64("text").alias("version")


def _shard_id(num_shards: int) -> Column:
    return F.pmod("key_high", F.lit(num_shards))


def _extract_line_keys(
    docs: DataFrame, min_chars: int, batch_filter: Callable = lambda lines: [lines]
) -> DataFrame:
    """Return one row per document and key with its line numbers, skipping trimmed lines shorter than `min_chars`.

    `batch_filter` optionally filters each output batch.
    """
    use_small_batches(docs.sparkSession)

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches):
            key_maps = [
                _line_numbers_by_key(text or b"", min_chars)
                for text in batch["text"].to_pylist()
            ]
            keys = np.frombuffer(
                b"".join(key for key_map in key_maps for key in key_map), "<i8"
            )
            line_numbers = pa.array(
                [nums for key_map in key_maps for nums in key_map.values()],
                pa.list_(pa.int32()),
            )
            doc_rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(key_maps)), list(map(len, key_maps)))
            )
            yield from batch_filter(
                pa.record_batch(
                    [*doc_rows.columns, keys[::2], keys[1::2], line_numbers], columns
                )
            )

    columns = ["doc_id", "version", *_KEY_COLUMNS, "line_numbers"]
    texts = docs.select(
        F.col("doc_id").cast("long"), _text_version(), F.col("text").cast("binary")
    ).dropna(subset="doc_id")
    schema = "doc_id long, version long, key_high long, key_low long, line_numbers array<int>"
    return texts.mapInArrow(extract_keys, schema)


def _line_numbers_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    line_numbers = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        normalized = line.strip()
        if (
            len(normalized) >= 4 * min_chars
            or len(normalized.decode(errors="replace")) >= min_chars
        ):
            line_numbers.setdefault(xxhash.xxh3_128_digest(normalized), []).append(
                line_number
            )
    return line_numbers


def _build_references(docs: DataFrame, min_chars: int) -> DataFrame:
    return materialize(
        _extract_line_keys(docs, min_chars).select("doc_id", *_KEY_COLUMNS).distinct()
    )


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(_KEY_COLUMNS).agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _build_filters(
    keys: DataFrame, shard_buckets: int, min_shards: int = 1
) -> tuple[DataFrame, int]:
    """Build filters for `keys` with a load factor of at most about 50%, and return them with the shard count."""
    num_shards = max(
        min_shards,
        math.ceil(2 * keys.count() / (shard_buckets * cuckoo.SLOTS_PER_BUCKET)),
    )
    empty_df = create_literal_df(keys.sparkSession, [], "shard long, table binary")
    while (
        filters := _update_filters(
            empty_df, keys.withColumn("enters", F.lit(True)), num_shards, shard_buckets
        )
    ) is None:
        num_shards *= 2
    return filters, num_shards


def _update_filters(
    filters: DataFrame, changes: DataFrame, num_shards: int, shard_buckets: int
) -> DataFrame | None:
    """Apply the inserts and deletes in `changes` and return the updated filters, or None if a shard overflows."""

    def update_shard(
        group_key: tuple, existing: pa.Table, shard_changes: pa.Table
    ) -> pa.Table:
        shard_filter = CuckooFilter(
            existing["table"][0].as_py()
            if len(existing)
            else bytes(shard_buckets * cuckoo.BUCKET_BYTES)
        )
        hashes = shard_changes["key_low"].to_numpy()
        is_insert = shard_changes["enters"].to_numpy()
        try:
            shard_filter.delete(hashes[~is_insert])
            shard_filter.insert(np.sort(hashes[is_insert]))
            filter_bytes = shard_filter.to_bytes()
        except FilterFullError:
            filter_bytes = None
        return pa.table(
            {
                "shard": [group_key[0].as_py()],
                "table": pa.array([filter_bytes], pa.binary()),
            }
        )

    by_shard = changes.select(
        _shard_id(num_shards).alias("shard"), "key_low", "enters"
    ).groupBy("shard")
    updated = materialize(
        filters.groupBy("shard")
        .cogroup(by_shard)
        .applyInArrow(update_shard, "shard long, table binary")
    )
    return updated if updated.where(F.isnull("table")).isEmpty() else None


def _probe_by_shard(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Probe the filters in one streaming pass, sorting each filter before its lines. Skewed shards are salted."""
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    lines = materialize(lines)
    rows_per_partition = lines.count() // num_partitions + 1
    salt_counts = lines.groupBy("shard").agg(
        F.ceil(F.count("*") / rows_per_partition).alias("salts")
    )
    # Fewer than `num_partitions` shards can exceed `rows_per_partition`, which bounds the broadcast size.
    skewed = F.broadcast(materialize(salt_counts.where(F.col("salts") > 1)))
    num_salts = F.coalesce("salts", F.lit(1))
    salted_lines = lines.join(skewed, "shard", "left").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), num_salts)
    )
    salted_filters = filters.join(skewed, "shard", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    combined = salted_lines.unionByName(
        salted_filters, allowMissingColumns=True
    ).repartition("shard", "salt")
    columns = lines.columns

    def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_cache = {}
        for shard, rows in words.split_batches_by_key(batches, "shard"):
            if rows["table"][0].is_valid:
                filter_cache = {shard: CuckooFilter(rows["table"][0].as_py())}
            if shard in filter_cache:
                shard_lines = rows.select(columns).drop_null()
                yield shard_lines.filter(
                    filter_cache[shard].contains(shard_lines["key_low"].to_numpy())
                )

    return combined.sortWithinPartitions("shard", F.isnull("table")).mapInArrow(
        probe_filters, lines.schema
    )
