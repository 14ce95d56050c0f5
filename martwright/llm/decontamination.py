"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

A document matches an item if it contains at least `percent` of the item's distinct shingles. Jaccard similarity is a
poor measure here because it tends to zero as the document grows. Instead, only the item is reduced to a fixed-size
bottom-k sketch of its shingle hashes, and the fraction of those found in a document estimates the containment.

Items are partitioned by size. A partition's k exceeds the number of missing shingles allowed for its largest item, so
there are no false negatives. Document hashes above the partition's largest sketch hash are discarded, and documents
too small to match are skipped. Every candidate is then verified against all of the item's shingles.

Matching ignores ASCII case and punctuation. An item shorter than a shingle is searched for as a single phrase. Null
and empty items match nothing, and null and empty documents are clean.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import words
from martwright.llm.words import Ragged
from martwright.operators.relations import union_all
from martwright.operators.skew import skew_join
from martwright.session import materialize

# Approximate text size of each indexed and broadcast benchmark block. All documents are scanned once per block.
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)


class SizePartition(NamedTuple):
    """Items of similar size. `holders` is an inverted index from the sorted sketch hashes (`minima`) to items."""

    width: int
    item_ids: list[int | None]
    shingles: Ragged
    needed_shingles: np.ndarray
    needed_minima: np.ndarray
    minima: pd.Index
    holders: Ragged


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the highest matched `containment`, and `item_ids` for each row of `docs`.

    A clean document has containment 0 and no ids. Duplicate documents each get a row, duplicate items are listed once,
    an empty benchmark flags nothing, and other columns are ignored.
    """
    return _with_matches(
        docs.select("doc_id", "text"), items, width, percent, block_bytes
    ).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.sort_array(F.array_distinct("matches.item_id")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the `docs` that match no item, with all columns. They are not shuffled if the items fit in one block."""
    return (
        _with_matches(docs, items, width, percent, BLOCK_BYTES)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, items: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return each `row` of `docs` with its `matches`: the `item_id` and exact `containment` of every matching item.

    Only one block of items is in memory at a time. Matches for all blocks but the last are materialized and joined back.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100.")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 1)
        / block_bytes
    )

    def match_block(block: int) -> Column:
        block_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        return _match_item_block(F.col("row.text"), block_df, width, percent)

    keyed_df = docs.select(
        F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")
    )
    match_dfs = [
        materialize(
            keyed_df.select("digest", F.explode(match_block(block)).alias("hit"))
        )
        for block in range(1, num_blocks)
    ]
    if not match_dfs:
        return keyed_df.select("row", match_block(0).alias("matches"))
    prior_matches_df = (
        union_all(match_dfs)
        .groupBy("digest")
        .agg(F.collect_set("hit").alias("earlier"))
    )
    all_matches = F.concat(match_block(0), F.coalesce("earlier", F.array()))
    return skew_join(keyed_df, prior_matches_df, ["digest"]).select(
        "row", all_matches.alias("matches")
    )


def partition_items(items: pa.Table, width: int, percent: int) -> list[SizePartition]:
    """Partition items by shingle width and power-of-two size class, and build each partition's sketches."""
    item_words = words.hash_words(
        items["text"].combine_chunks(), words.SPACE_AND_PUNCTUATION
    )
    sizes = words.build_shingle_sets(item_words, width).sizes()
    partition_keys = pd.DataFrame(
        {"width": np.minimum(item_words.sizes(), width), "power": np.frexp(sizes)[1]}
    )
    partitions = []
    for (shingle_width, _), indices in partition_keys.groupby(
        ["width", "power"]
    ).indices.items():
        if shingle_width:
            shingles = words.build_shingle_sets(
                item_words.take(indices), int(shingle_width)
            )
            partitions.append(
                _build_partition_sketch(
                    int(shingle_width),
                    items["item_id"].take(indices).to_pylist(),
                    shingles,
                    percent,
                )
            )
    return partitions


def _build_partition_sketch(
    width: int, item_ids: list[int | None], shingles: Ragged, percent: int
) -> SizePartition:
    """Build bottom-k sketches. k is about 1.5x the allowed misses, to avoid false candidates from common phrases."""
    sizes = shingles.sizes()
    max_missing = sizes * (100 - percent) // 100
    sketch_sizes = np.minimum(sizes, max_missing.max() * 3 // 2 + 1)
    sketch_positions = words.expand_ranges(shingles.offsets[:-1], sketch_sizes)
    hashes = shingles.values[sketch_positions.values]
    minima, counts = np.unique(hashes, return_counts=True)
    postings = Ragged(
        sketch_positions.owners()[np.argsort(hashes)], words.sizes_to_offsets(counts)
    )
    return SizePartition(
        width,
        item_ids,
        shingles,
        sizes - max_missing,
        sketch_sizes - max_missing,
        pd.Index(minima),
        postings,
    )


def _match_item_block(
    text: Column, items: DataFrame, width: int, percent: int
) -> Column:
    partitions = partition_items(items.toArrow(), width, percent)

    @F.arrow_udf(_MATCHES_TYPE)
    def match_items(texts: pa.Array) -> pa.Array:
        matches = [
            row
            for span in words.chunk_texts(texts)
            for row in _find_matches(texts[span], partitions)
        ]
        return pa.array(matches, _ARROW_MATCHES_TYPE)

    return match_items(text)


def _find_matches(
    texts: pa.Array, partitions: list[SizePartition]
) -> list[list[tuple[int | None, float]]]:
    doc_words = words.hash_words(texts, words.SPACE_AND_PUNCTUATION)
    by_width = {
        width: words.hash_ngrams(doc_words, width)
        for width in {partition.width for partition in partitions}
    }
    matches = [[] for _ in range(len(texts))]
    for partition in partitions:
        shingles = by_width[partition.width]
        for doc, item in _find_candidate_pairs(shingles, partition):
            is_in_doc = np.isin(partition.shingles.row(item), shingles.row(doc))
            if is_in_doc.sum() >= partition.needed_shingles[item]:
                matches[doc].append((partition.item_ids[item], is_in_doc.mean()))
    return matches


def _find_candidate_pairs(
    shingles: Ragged, partition: SizePartition
) -> Iterator[tuple[int, int]]:
    """Return the (document, item) index pairs whose sketches share enough hashes to be a possible match."""
    sketches = shingles.where(shingles.values <= partition.minima[-1])
    slots = partition.minima.get_indexer(sketches.values)
    docs = sketches.owners()
    is_hit = (slots >= 0) & (shingles.sizes() >= partition.needed_shingles.min())[docs]
    docs, slots = np.divmod(
        np.unique(docs[is_hit] * len(partition.minima) + slots[is_hit]),
        len(partition.minima),
    )

    postings = partition.holders.take(slots)
    pairs = docs[postings.owners()] * len(partition.item_ids) + postings.values
    pairs, overlap_counts = np.unique(pairs, return_counts=True)
    docs, items = np.divmod(pairs, len(partition.item_ids))
    is_candidate = overlap_counts >= partition.needed_minima[items]
    return zip(docs[is_candidate], items[is_candidate])
