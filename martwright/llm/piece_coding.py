"""Encode documents as SentencePiece token ids using a join-based lattice, and decode them back to text.

Each distinct word in the corpus is segmented once (`piece_lattice`). The ids of a bounded number of frequent words
are broadcast, which covers the hot keys, and all other words are looked up with a join. For that join, each document
is shuffled as the compressed ranks of its frequent words, which are much smaller than its text.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import piece_lattice, words
from martwright.llm.piece_model import PieceModel
from martwright.llm.steps import (
    most_frequent,
    store,
    store_compacted,
    use_small_batches,
)
from martwright.llm.words import Ragged
from martwright.operators.skew import skew_join
from martwright.session import get_shuffle_partitions

BROADCAST_WORDS = 1 << 20

# Words with fewer occurrences than this are cheaper to join than to broadcast.
_MIN_BROADCAST_COUNT = 8

# Approximate total bytes of words per lattice-building task.
_LATTICE_TASK_BYTES = 300_000

_SLICE_BYTES = 2 * words.SLICE_BYTES
_SLICE_IDS = 1 << 19
_RARE_WORD_MARKER = 0


def encode(
    docs: DataFrame, model: PieceModel, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Replace the `text` column with the token `ids` of the full text, matching SentencePiece's output.

    Null or empty text produces no ids. All rows and other columns are preserved, including duplicate rows and those
    with a null `doc_id`; an existing `ids` column is overwritten. `broadcast_words` does not affect the result.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    counts = store(_count_words(docs, model))
    word_bytes = counts.agg(F.zeroifnull(F.sum(F.octet_length("word")))).first()[0]
    num_partitions = max(
        math.ceil(word_bytes / _LATTICE_TASK_BYTES), get_shuffle_partitions(spark)
    )
    segmented = store(piece_lattice.segment(counts, model, num_partitions))

    short_words = counts.where(
        F.octet_length("word") <= piece_lattice.SHORT_WORD_BYTES
    ).withColumnRenamed("word", "key")
    frequent = most_frequent(
        short_words.where(F.col("count") >= _MIN_BROADCAST_COUNT), broadcast_words
    )
    frequent = (
        store(frequent.join(segmented, "key"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    index_bc = spark.sparkContext.broadcast(
        pd.Index(_hash_words(frequent["key"].combine_chunks().cast(pa.large_string())))
    )
    ids_bc = spark.sparkContext.broadcast(
        tuple(Ragged.from_arrow(frequent["ids"].combine_chunks()))
    )

    def split_and_rank(texts: pa.Array) -> Iterator[tuple[pa.Array, Ragged]]:
        for span in words.chunk_texts(texts, words.SLICE_BYTES // 2):
            word_array, offsets = model.split(texts[span])
            yield word_array, Ragged(
                index_bc.value.get_indexer(_hash_words(word_array)).astype("<i4") + 1,
                offsets,
            )

    @F.arrow_udf("array<string>")
    def extract_rare_words(texts: pa.Array) -> pa.Array:
        chunks = []
        for word_array, ranks in split_and_rank(texts):
            is_rare = ranks.values == _RARE_WORD_MARKER
            offsets = pa.array(ranks.where(is_rare).offsets, pa.int32())
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, word_array.filter(is_rare).cast(pa.string())
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.string())).combine_chunks()

    @F.arrow_udf("binary")
    def pack_ranks(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = (
            row
            for _, ranks in split_and_rank(texts)
            for row in np.split(ranks.values, ranks.offsets[1:-1])
        )
        return pa.array(
            [compress(row.view(np.uint8).reshape(-1, 4).T.tobytes()) for row in rows],
            pa.binary(),
        )

    @F.arrow_udf("array<int>")
    def assemble_ids(packed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        spans = words.chunk_texts(packed_ranks, _SLICE_IDS // 2)
        chunks = [
            model.spell_unknowns(
                _assemble_token_ids(
                    packed_ranks[span], rare_ids[span], Ragged(*ids_bc.value)
                )
            )
            for span in spans
        ]
        return pa.chunked_array(
            [ids.to_arrow() for ids in chunks], pa.list_(pa.int32())
        ).combine_chunks()

    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")
    rare_words = docs.select(
        doc_key,
        F.posexplode(extract_rare_words.asNondeterministic()("text")).alias(
            "place", "word"
        ),
    )
    keyed = store_compacted(
        rare_words.withColumn("key", piece_lattice.word_key(F.col("word"))).drop(
            "word"
        ),
        "document",
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
    joined = skew_join(keyed, segmented, ["key"], "inner")
    rare_ids_by_doc = store(
        joined.groupBy("document").agg(ordered_ids.alias("rare_ids"))
    )

    # Use small batches because packed ranks expand to several times their compressed size.
    use_small_batches(spark, 1)
    passthrough_cols = F.struct("*").withField("ids", F.lit(0)).dropFields("text")
    packed_docs = docs.select(
        doc_key, passthrough_cols.alias("row"), pack_ranks("text").alias("ranks")
    )
    encoded_row = F.col("row").withField("ids", assemble_ids("ranks", "rare_ids"))
    return (
        packed_docs.join(rare_ids_by_doc, "document", "left")
        .select(encoded_row.alias("row"))
        .select("row.*")
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. The round trip is lossless apart from the model's normalisation.

    As in SentencePiece, the space marker decodes to a space. Control ids and null ids are skipped, a null array
    decodes to an empty string, invalid UTF-8 becomes U+FFFD, and an id outside the vocabulary raises an error.
    """
    surfaces = model.surfaces
    prefix = " " if model.adds_space else ""

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = []
        for span in words.chunk_by_size(sizes, _SLICE_IDS):
            pieces = surfaces.take(id_lists[span].flatten()).fill_null(b"")
            offsets = np.frombuffer(pieces.buffers()[1], np.int64)[
                words.sizes_to_offsets(sizes[span])
            ].tolist()
            data = pieces.buffers()[2].to_pybytes()
            texts = [
                data[start:end].decode(errors="replace").removeprefix(prefix)
                for start, end in pairwise(offsets)
            ]
            decoded.append(pa.array(texts, pa.string()))
        return pa.chunked_array(decoded, pa.string()).combine_chunks()

    return decode_batch(ids)


def _count_words(docs: DataFrame, model: PieceModel) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches, _SLICE_BYTES):
            distinct_words, counts = pc.value_counts(
                model.split(batch["text"])[0]
            ).flatten()
            yield pa.record_batch(
                {"word": distinct_words.cast(pa.string()), "count": counts}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _hash_words(word_array: pa.LargeStringArray) -> np.ndarray:
    if not len(word_array):
        return np.empty(0, np.uint64)
    offsets = np.frombuffer(
        word_array.buffers()[1], np.int64, len(word_array) + 1, 8 * word_array.offset
    )
    return words.hash_spans(
        word_array.buffers()[2].to_pybytes() + bytes(8), offsets[:-1], np.diff(offsets)
    )


def _assemble_token_ids(
    packed_ranks: pa.Array, rare_ids: pa.Array, frequent_ids: Ragged
) -> Ragged:
    """Build each document's token ids by looking up frequent words by rank and interleaving the rare words' ids."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
        for blob in packed_ranks.to_pylist()
    ]
    ranks = np.stack(list(np.hstack(planes)), 1).view("<i4").ravel()
    rare_word_ids = Ragged.from_arrow(rare_ids.flatten())
    is_rare = ranks == _RARE_WORD_MARKER
    sizes = frequent_ids.offsets[ranks] - frequent_ids.offsets[ranks - 1]
    sizes[is_rare] = rare_word_ids.sizes()
    ids = np.empty(sizes.sum(), np.int32)
    rare_mask = np.repeat(is_rare, sizes)
    ids[rare_mask] = rare_word_ids.values
    ids[~rare_mask] = frequent_ids.values[
        words.expand_ranges(
            frequent_ids.offsets[ranks[~is_rare] - 1], sizes[~is_rare]
        ).values
    ]
    return Ragged(
        ids,
        words.sizes_to_offsets(sizes)[
            words.sizes_to_offsets([doc_planes.shape[1] for doc_planes in planes])
        ],
    )
