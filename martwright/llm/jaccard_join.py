"""Exact Jaccard similarity self-join of documents on their word shingles, using parity sketches.

1. Compute block signatures per size band for each shingle set (`parity_sketch`). Deduplicate identical sets to one
   representative.
2. Apply a count filter: similar sets must share a known minimum number of blocks. Most sets share fewer than that
   with the entire corpus and are pruned.
3. Apply a prefix filter: join the remaining sets on just enough of their rarest blocks to guarantee no false
   negatives, which keeps widely quoted passages out of the join. Each bucket's most typical member is its pivot.
4. Verify each set against its best pivot. This resolves a near-duplicate cluster with one comparison per member.
5. Compare sets that share a pivot but are not yet connected in tiles of bounded size: first by the Hamming distance
   of their bit sketches, then by exact Jaccard similarity.

Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter than
the shingle width yields one shingle. Null and blank texts have no shingles and match nothing. Rows with a null
`doc_id` are excluded, a single text is chosen for rows that share an id, and other columns are ignored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm import parcels, parity_sketch, words
from martwright.llm.parcels import ShuffleBlockCodec
from martwright.llm.steps import store, store_compacted, use_small_batches
from martwright.llm.words import Ragged
from martwright.operators.linking import find_connected_components
from martwright.operators.skew import prefilter_with_bitmap, skew_join
from martwright.session import get_shuffle_partitions

# Per-task memory budgets: the number of signatures in a shard, and of shingles on each of a tile's two sides.
SHARD_SIGNATURES = 1 << 20
TILE_SHINGLES = 1 << 19

# Added to each set's size when sizing tiles, so the number of pairs stays bounded even for very small sets.
_MEMBER_WEIGHT = 128


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80, tile: int = TILE_SHINGLES
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest id in the connected component) and `n_rows` per `doc_id`.

    Two documents are connected if their Jaccard similarity is at least `threshold_pct` percent. Pairs already known
    to be connected are skipped, so the cost is linear rather than quadratic in the size of a near-duplicate cluster.
    """
    members, candidates, shingle_sets = _generate_candidates(docs, width, threshold_pct)
    pivot_edges = store(_link_to_best_pivots(shingle_sets, threshold_pct))
    tile_edges = _find_links_in_tiles(
        _label_by_pivot(candidates, pivot_edges),
        shingle_sets,
        threshold_pct,
        tile,
        False,
    )

    edges = pivot_edges.unionByName(tile_edges.select("doc_id", "other_id"))
    endpoints = edges.select(
        F.explode(F.array("doc_id", "other_id")).alias("representative"), "other_id"
    )
    components = store(
        find_connected_components(endpoints, "representative", "other_id").select(
            "representative", "group_id"
        )
    )
    component_id = F.coalesce("group_id", "representative").alias("component_id")
    return skew_join(members, components, ["representative"]).select(
        "doc_id", "n_shingles", component_id, "n_rows"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80, tile: int = TILE_SHINGLES
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its `representative`.

    Each pair has a `doc_id`, a larger `other_id` and their exact `similarity`. A document's representative is the
    smallest id with the same shingle set.
    """
    members, candidates, shingle_sets = _generate_candidates(docs, width, threshold_pct)
    edges = _find_links_in_tiles(
        candidates.withColumn("label", F.col("doc_id")),
        shingle_sets,
        threshold_pct,
        tile,
        True,
    )
    ordered_ids = F.least("doc_id", "other_id").alias("doc_id"), F.greatest(
        "doc_id", "other_id"
    ).alias("other_id")
    return edges.select(*ordered_ids, "similarity").distinct(), members.select(
        "doc_id", "representative"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each cluster. Rows with a null id are always kept."""
    clusters = cluster_near_duplicates(docs, width, threshold_pct)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_ids = store(
        clusters.where(~is_canonical | (F.col("n_rows") > 1)).select(
            "doc_id", "component_id"
        )
    )
    rows = docs.select("doc_id", _text_version(), F.struct("*").alias("row"))
    repeated_id_rows = rows.join(duplicate_ids.where(is_canonical), "doc_id", "semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("version"))
    )
    deduplicated = repeated_id_rows.withColumn("place", row_number).where(
        F.col("place") == 1
    )
    return (
        rows.join(duplicate_ids, "doc_id", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _text_version() -> Column:
    """Hash the text as a tie-breaker for rows that share a `doc_id`; the text with the largest hash is used."""
    return F.xxhash64("text").alias("version")


def _generate_candidates(
    docs: DataFrame, width: int, threshold_pct: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their representatives, the candidate-pivot pairs, and the candidates' shingle sets."""
    if not 50 < threshold_pct <= 100:
        raise ValueError(
            "Blocks tell sets apart only above a similarity of 50 percent."
        )
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), _text_version(), "text").dropna(
        subset="doc_id"
    )
    sketches = store(_compute_sketches(texts, width, threshold_pct))
    members = store(_assign_representatives(sketches))
    representatives = members.where(F.col("doc_id") == F.col("representative"))
    prefixes = store(
        _select_prefix_blocks(_find_shared_blocks(sketches), representatives)
    )
    candidates = store(
        _assign_pivots(prefixes).join(
            members.select("doc_id", "version", "n_shingles"), "doc_id"
        )
    )
    best_pivot = F.max(F.struct("merit", "pivot"))["pivot"].alias("best_pivot")
    best_pivots = store(candidates.groupBy("doc_id", "version").agg(best_pivot))
    filtered_texts = prefilter_with_bitmap(
        texts, best_pivots.drop("best_pivot")
    ).dropDuplicates(["doc_id", "version"])
    shingle_sets = _compute_shingle_sets(
        filtered_texts.join(best_pivots, ["doc_id", "version"]), width
    )
    return members, candidates, store_compacted(shingle_sets)


def _compute_sketches(texts: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Compute each shingle set's block signatures and a fingerprint made of two independent sums of its hashes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches):
            shingle_sets = words.build_shingle_sets(
                words.hash_words(batch["text"]), width
            )
            signatures, min_overlap = parity_sketch.compute_block_signatures(
                shingle_sets, threshold_pct
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": shingle_sets.sizes(),
                    "set_high": shingle_sets.sums().view(np.int64),
                    "set_low": Ragged(
                        words.mix64(shingle_sets.values), shingle_sets.offsets
                    )
                    .sums()
                    .view(np.int64),
                    "first_band": parity_sketch.get_size_bands(shingle_sets.sizes()),
                    "must_share": min_overlap.to_arrow(),
                    "signatures": signatures.to_arrow(),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, version long, n_shingles long, set_high long, set_low long, first_band long, "
        "must_share array<long>, signatures array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches):
            shingle_sets = words.build_shingle_sets(
                words.hash_words(batch["text"]), width
            )
            yield batch.select(["doc_id", "best_pivot"]).append_column(
                "shingles", shingle_sets.to_arrow()
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, best_pivot long, shingles array<long>"
    )


def _assign_representatives(sketches: DataFrame) -> DataFrame:
    set_key = ["set_high", "set_low"]
    profile = F.struct("version", "n_shingles", *set_key, "first_band", "must_share")
    by_id = sketches.groupBy("doc_id").agg(
        F.max(profile).alias("profile"), F.count("*").alias("n_rows")
    )
    profiles = store(by_id.select("doc_id", "n_rows", "profile.*"))
    by_set = profiles.where(F.col("n_shingles") > 0).groupBy(set_key)
    duplicates = by_set.agg(
        F.min("doc_id").alias("least"), F.count("*").alias("copies")
    ).where(F.col("copies") > 1)
    members = skew_join(profiles, store(duplicates), set_key)
    return members.withColumn("representative", F.coalesce("least", "doc_id")).drop(
        *set_key, "least", "copies"
    )


def _find_shared_blocks(sketches: DataFrame) -> DataFrame:
    """Return the `doc_id` and `signature` of every block that occurs more than once in the corpus.

    Only the first occurrence in each batch is partitioned by signature. Later occurrences are already known to be
    shared and are salted by document id, so a block that appears in most documents does not skew any shard.
    """
    total_shingles = sketches.agg(F.sum("n_shingles")).first()[0] or 0
    num_shards = max(
        math.ceil(total_shingles / SHARD_SIGNATURES),
        get_shuffle_partitions(sketches.sparkSession),
    )
    codec = ShuffleBlockCodec(("<u8", "<i8", "?"), num_shards)

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunk_by_size(
                batch["signatures"].value_lengths().to_numpy(), parcels.BATCH_RECORDS
            ):
                blocks = Ragged.from_arrow(batch["signatures"][chunk])
                signatures = blocks.values.view(np.uint64)
                ids = batch["doc_id"][chunk].to_numpy()[blocks.owners()]
                codes = pd.factorize(signatures)[0]
                is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
                shard_key = np.where(
                    is_first, signatures, words.mix64(signatures ^ ids.view(np.uint64))
                )
                yield codec.pack(
                    (shard_key >> 32) * np.uint64(codec.shards) >> 32,
                    signatures,
                    ids,
                    _is_repeated(codes),
                )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, ids, is_batch_duplicate = codec.unpack_all(batches)
        is_shared = is_batch_duplicate | _is_repeated(pd.factorize(signatures)[0])
        yield pa.record_batch(
            {
                "doc_id": ids[is_shared],
                "signature": signatures[is_shared].view(np.int64),
            }
        )

    shuffle_blocks = codec.deliver(
        sketches.select("doc_id", "signatures").mapInArrow(
            partition_signatures, parcels.SCHEMA
        )
    )
    return shuffle_blocks.groupBy("address").applyInArrow(
        filter_shared, "doc_id long, signature long"
    )


def _is_repeated(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes] > 1


def _select_prefix_blocks(
    shared_blocks: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each set's `typicality` and its shared blocks, excluding the `must_share - 1` most frequent.

    The rarest block that two similar sets have in common is guaranteed to be in both prefixes.
    """
    band = F.col("signature").bitwiseAND(parity_sketch.BAND_MASK).alias("band")
    by_band = (
        shared_blocks.repartition("doc_id")
        .groupBy("doc_id", band)
        .agg(F.collect_set("signature").alias("signatures"))
    )
    min_overlap = F.get(
        "must_share", (F.col("band") - F.col("first_band")).cast("int")
    ).cast("int")
    candidates = by_band.join(representatives, "doc_id").where(
        F.size("signatures") >= min_overlap
    )
    group_cols = ["doc_id", "band", "n_shingles"]
    blocks = store(
        candidates.select(
            *group_cols,
            min_overlap.alias("needed"),
            F.explode("signatures").alias("signature")
        )
    )

    doc_frequencies = (
        blocks.groupBy("signature")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    with_frequency = skew_join(
        blocks, doc_frequencies, ["signature"], "inner"
    ).repartition("doc_id")
    ranked = with_frequency.groupBy(*group_cols, "needed").agg(
        F.sort_array(F.collect_list(F.struct("holders", "signature")))[
            "signature"
        ].alias("signatures"),
        (F.sum("holders") / F.col("n_shingles")).cast("float").alias("typicality"),
    )
    prefix = F.slice(
        "signatures",
        1,
        F.greatest(F.size("signatures") - F.col("needed") + 1, F.lit(0)),
    )
    return ranked.select("doc_id", "typicality", F.explode(prefix).alias("signature"))


def _assign_pivots(prefixes: DataFrame) -> DataFrame:
    """Pair each set with the `pivot` of each of its buckets. Any two similar sets share at least one pivot."""
    most_typical = F.max(F.struct("typicality", "doc_id"))
    buckets = prefixes.groupBy("signature").agg(
        most_typical.alias("best"), F.count("*").alias("size")
    )
    joined = skew_join(
        prefixes.drop("typicality"),
        buckets.where(F.col("size") > 1),
        ["signature"],
        "inner",
    )
    return joined.groupBy("doc_id", F.col("best.doc_id").alias("pivot")).agg(
        F.max("best.typicality").alias("merit")
    )


def _link_to_best_pivots(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    candidates = shingle_sets.where(
        F.col("doc_id") != F.col("best_pivot")
    ).withColumnRenamed("best_pivot", "other_id")
    pivots = prefilter_with_bitmap(
        shingle_sets.drop("best_pivot").toDF("other_id", "others"),
        candidates.select("other_id"),
    )
    pairs = skew_join(candidates, pivots, ["other_id"], "inner")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("others")
    return pairs.where(
        (100 + threshold_pct) * overlap >= threshold_pct * total_size
    ).select("doc_id", "other_id")


def _label_by_pivot(candidates: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Label each set with the pivot it matched, and merge the candidates of pivots that have the same label.

    A near-duplicate cluster has many pivots. Without merging, each set would be replicated to dozens of pivots' tiles.
    """
    remapped = skew_join(candidates, pivot_edges.toDF("pivot", "pool"), ["pivot"])
    deduplicated = remapped.select(
        "doc_id", F.coalesce("pool", "pivot").alias("pivot"), "n_shingles"
    ).distinct()
    return deduplicated.join(pivot_edges, "doc_id", "left").withColumn(
        "label", F.coalesce("other_id", "doc_id")
    )


def _find_links_in_tiles(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    tile: int,
    all_pairs: bool,
) -> DataFrame:
    """Find edges between similar sets that share a pivot but have different labels.

    Each pivot's comparison matrix is split into tiles. Its rows are the sets outside the pivot's largest `label` by
    weight, and its columns are all of the pivot's sets.
    """
    candidates = store(candidates.select("doc_id", "pivot", "label", "n_shingles"))
    weights = candidates.groupBy("pivot", "label").agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    )
    grids = weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main_label"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile).alias("rows"),
        F.ceil(F.sum("weight") / tile).alias("columns"),
    )
    grid_members = store(
        skew_join(candidates, store(grids.where(F.col("rows") > 0)), ["pivot"], "inner")
    )

    is_minority = F.col("label") != F.col("main_label")
    tile_row = F.pmod(F.xxhash64("doc_id"), F.col("rows"))
    tile_column = F.pmod(F.xxhash64("doc_id"), F.col("columns"))
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda row: F.array(row, tile_column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1),
        lambda column: F.array(tile_row, column),
    )
    assigned_tiles = F.when(
        is_minority, F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    filtered_sets = prefilter_with_bitmap(shingle_sets, grid_members.select("doc_id"))
    tiles = grid_members.join(filtered_sets, "doc_id").withColumn(
        "tile", F.explode(assigned_tiles)
    )
    flag_cols = {
        "is_stray": is_minority,
        "is_row": is_minority & (F.col("tile")[0] == tile_row),
        "is_column": F.col("tile")[1] == tile_column,
    }

    def compare(members: pa.Table) -> pa.Table:
        return _compare_tile(members, threshold_pct, all_pairs)

    members = tiles.withColumns(flag_cols).select(
        "pivot", "tile", "doc_id", "label", "shingles", *flag_cols
    )
    return members.groupBy("pivot", "tile").applyInArrow(
        compare, "doc_id long, other_id long, similarity double"
    )


def _compare_tile(members: pa.Table, threshold_pct: int, all_pairs: bool) -> pa.Table:
    """Find edges between similar sets in one tile.

    Unless `all_pairs` is set, each edge merges two labels, so the tile returns fewer edges than it has sets.
    """
    signed_sets = Ragged.from_arrow(members["shingles"].combine_chunks())
    shingle_sets = Ragged(signed_sets.values.view(np.uint64), signed_sets.offsets)
    sizes = shingle_sets.sizes()
    sketches = parity_sketch.compute_bit_sketches(shingle_sets)
    ids, is_minority, is_column = (
        members[name].to_numpy() for name in ("doc_id", "is_stray", "is_column")
    )
    labels = members["label"].to_numpy().copy()
    edges = []
    for i in np.flatnonzero(members["is_row"].to_numpy()):
        candidates = np.flatnonzero(
            is_column & (labels != labels[i]) & (~is_minority | (ids > ids[i]))
        )
        distances = parity_sketch.hamming_distances(sketches[candidates], sketches[i])
        candidates = candidates[
            distances
            <= parity_sketch.max_symmetric_difference(
                sizes[i], sizes[candidates], threshold_pct
            )
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = len(
                np.intersect1d(
                    shingle_sets.row(i), shingle_sets.row(j), assume_unique=True
                )
            )
            union_size = sizes[i] + sizes[j] - overlap
            if 100 * overlap >= threshold_pct * union_size:
                edges.append((ids[i], ids[j], overlap / union_size))
                if not all_pairs:
                    labels[labels == labels[i]] = labels[j]
                    candidates = candidates[labels[candidates] != labels[i]]
    records = np.array(
        edges, [("doc_id", "i8"), ("other_id", "i8"), ("similarity", "f8")]
    )
    return pa.table({name: records[name].copy() for name in records.dtype.names})
