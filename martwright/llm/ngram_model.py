"""Training and scoring for a trigram language model stored in sharded Elias-Fano tries.

Each text is tokenized into words, with A-Z lowercased, followed by one EOS token. The lowest order is an exact unigram
model with add-one smoothing. Bigrams and trigrams are interpolated with modified Kneser-Ney discounts, without
pruning. They are counted over 2**21 hashed word ids, and colliding words split an id's probability by unigram weight.
This bounds the number of successors per context, and therefore the shard size, regardless of vocabulary size.

The model is never broadcast. N-grams are sharded by the last word of their context, and a word too frequent for one
shard is further partitioned by the preceding word. For scoring, n-grams are shuffled to their shard, which returns
partial sums per document.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import ngram_trie, parcels, words
from martwright.llm.ngram_trie import ID_BITS, ID_MASK, SmoothedTrie, Trie
from martwright.llm.parcels import ShuffleBlockCodec
from martwright.llm.steps import (
    most_frequent,
    store,
    store_compacted,
    use_small_batches,
)
from martwright.llm.words import Ragged
from martwright.operators.skew import skew_join
from martwright.session import create_literal_df, get_shuffle_partitions
from martwright.sources import files

SHARD_TOKENS = 1 << 20

# Approximate limit on the partial counts that one task merges, as a multiple of the shard size.
MERGED_SHARDS = 32

# Maximum number of frequent words whose counts are broadcast. The remaining words are looked up with a join.
BROADCAST_WORDS = 1 << 20

_EOS_TOKEN = 0
_PACKED_NGRAM_BYTES = 4
_LOG_UNIT = 2**-16
_SLICE_BYTES = 2 * words.SLICE_BYTES


class Layout(NamedTuple):
    """Fixed-size lookup arrays that map word hashes to ids and shards.

    Ids are assigned in descending order of `weights`, so frequent words get small ids that compress well.
    """

    ids: np.ndarray
    weights: np.ndarray
    first_shards: np.ndarray
    shard_tokens: int

    @classmethod
    def of(cls, hash_weights: np.ndarray, shard_tokens: int) -> "Layout":
        """Build a layout. Hashes unseen in training map to the last id, the unknown word, which has weight 1."""
        ranked = np.argsort(-hash_weights, kind="stable")[
            : np.count_nonzero(hash_weights)
        ]
        ids = np.full(len(hash_weights), len(ranked), np.int32)
        ids[ranked] = np.arange(len(ranked))
        weights = np.append(hash_weights[ranked], 1)
        return cls(
            ids,
            weights,
            (words.sizes_to_offsets(weights)[:-1] // shard_tokens).astype(np.int32),
            shard_tokens,
        )

    def shards(self) -> int:
        return int(self.first_shards[-1]) + 1

    def trigrams(self, tokens: Ragged) -> list[np.ndarray]:
        """Return the word ids at positions i-1, i-2 and i for each token i. Texts are left-padded with EOS tokens."""
        word = self.ids[tokens.values >> (64 - ID_BITS)]
        prev1, prev2 = np.roll(word, 1), np.roll(word, 2)
        prev2[tokens.offsets[:-1]] = self.ids[_EOS_TOKEN]
        return [prev1, prev2, word]

    def shard_of(self, prev1: np.ndarray, prev2: np.ndarray) -> np.ndarray:
        prev2_hash = (words.mix64(prev2.astype(np.uint64)) >> 32).view(np.int64)
        return self.first_shards[prev1] + (prev2_hash * self.parts(prev1) >> 32)

    def parts(self, prev1: np.ndarray) -> np.ndarray:
        """Return the number of shards that each context word's trigrams span.

        A word that spans multiple shards has exclusive use of them, and has a single bigram trie.
        """
        return np.maximum(self.weights[prev1] // self.shard_tokens, 1)


class NgramModel(NamedTuple):
    """A trained model. `vocabulary` holds word hashes and counts; `shards` holds paths to each shard's two tries."""

    vocabulary: DataFrame
    shards: DataFrame
    layout: Broadcast


def train(docs: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS) -> NgramModel:
    """Train on the `text` column of `docs` and save the model to a new folder accessible to all executors.

    Null texts are treated as empty, and duplicate rows are counted each time. A model trained on no rows assigns
    probability 1 to every text. `shard_tokens` sets the shard size and does not affect scores.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select("text")
    tries_path = files.qualify_path(spark, f"{folder}/tries")
    vocabulary = store(_count_words(texts), f"{folder}/vocabulary")
    layout_bc = _layout(vocabulary, shard_tokens)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[parcels.Columns]:
        layout = Layout(*layout_bc.value)
        for batch in words.split_batches_by_text_size(batches, _SLICE_BYTES):
            ngrams, counts = np.unique(
                _pack_ngrams(layout.trigrams(_tokenize(batch["text"]))),
                return_counts=True,
            )
            prev1, prev2, word = _unpack_ngrams(ngrams, 3)
            yield [layout.shard_of(prev1, prev2), prev1, prev2, word, counts]

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[parcels.Columns]:
        for uri in (uri for batch in batches for uri in batch["trie"].to_pylist()):
            prev1, _, word = _unpack_ngrams(Trie(uri).ngrams(), 3)
            ngrams, counts = np.unique(_pack_ngrams([prev1, word]), return_counts=True)
            prev1, word = _unpack_ngrams(ngrams, 2)
            yield [Layout(*layout_bc.value).first_shards[prev1], prev1, word, counts]

    trigrams = _build_tries_for_order(texts, count_trigrams, 3, layout_bc, tries_path)
    bigrams = _build_tries_for_order(
        _repartition_shards(trigrams.select("address", "files.trie")),
        count_continuations,
        2,
        layout_bc,
        tries_path,
    )
    shard_ids = F.explode(F.sequence("address", F.col("address") + F.col("parts") - 1))
    bigram_files = bigrams.select(
        shard_ids.alias("address"), F.col("files").alias("bigrams")
    )
    shard_files = bigram_files.join(
        trigrams.select("address", F.col("files").alias("trigrams")), "address", "left"
    )
    shards = store(shard_files, f"{folder}/shards")
    create_literal_df(
        spark, [{"shard_tokens": shard_tokens}], "shard_tokens long"
    ).write.parquet(f"{folder}/settings")
    return NgramModel(vocabulary, shards, layout_bc)


def load(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that `train` saved to `folder`."""
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    settings = spark.read.parquet(f"{folder}/settings").first()
    return NgramModel(
        vocabulary,
        spark.read.parquet(f"{folder}/shards"),
        _layout(vocabulary, settings.shard_tokens),
    )


def score(
    docs: DataFrame, model: NgramModel, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return `n_tokens`, `n_known`, the model's `train_tokens` and the text's log10 probabilities per `doc_id`.

    `base_score` uses only unigrams, and `score` uses the full model. A null or empty text is a single EOS token.
    Rows that share an id are summed as parts of one document, rows with a null id are excluded, and other columns
    are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    train_tokens, vocab_size = model.vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    unigrams = store(_compute_unigram_sums(texts, model.vocabulary, broadcast_words))
    lifts = store(_compute_context_lifts(texts, model))
    base_score = F.col("log_weight") - F.col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return unigrams.join(lifts, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.zeroifnull("lift")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    hashes = words.hash_words(texts)
    return Ragged(
        np.insert(hashes.values, hashes.offsets[1:], _EOS_TOKEN),
        hashes.offsets + np.arange(len(hashes.offsets)),
    )


def _pack_ngrams(ids: list[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, word: acc << ID_BITS | word, ids[1:], ids[0].astype(np.int64)
    )


def _unpack_ngrams(ngrams: np.ndarray, order: int) -> list[np.ndarray]:
    return [
        (ngrams >> ID_BITS * position & ID_MASK).astype(np.int32)
        for position in reversed(range(order))
    ]


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum `values` by key, and return the sorted distinct keys with their sums."""
    sort_order = np.argsort(keys)
    run_starts = words.find_run_starts(keys[sort_order])
    return keys[sort_order[run_starts]], np.add.reduceat(
        values[sort_order], run_starts, dtype=np.int64
    )


def _repartition_shards(shards: DataFrame) -> DataFrame:
    """Repartition explicitly to prevent coalescing: there are few rows, but each represents a whole shard's work."""
    return shards.repartition(get_shuffle_partitions(shards.sparkSession), "address")


def _count_words(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches, _SLICE_BYTES):
            hashes, counts = np.unique(
                _tokenize(batch["text"]).values, return_counts=True
            )
            yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})

    return (
        texts.mapInArrow(count_tokens, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _layout(vocabulary: DataFrame, shard_tokens: int) -> Broadcast:
    """Build a `Layout` and broadcast its fields, which take at most 32 MB."""
    hash_weights = vocabulary.groupBy(
        F.shiftrightunsigned("word", 64 - ID_BITS).cast("int")
    ).agg(F.sum(F.col("count") + 1))
    hashes, totals = (column.to_numpy() for column in hash_weights.toArrow().columns)
    weights = np.zeros(1 << ID_BITS, np.int64)
    weights[hashes] = totals
    return vocabulary.sparkSession.sparkContext.broadcast(
        tuple(Layout.of(weights, shard_tokens))
    )


def _build_tries_for_order(
    rows: DataFrame,
    count_ngrams: Callable,
    order: int,
    layout_bc: Broadcast,
    folder: str,
) -> DataFrame:
    """Count the n-grams in `rows` with `count_ngrams`, merge them into one trie per shard, and smooth each trie."""
    layout = Layout(*layout_bc.value)
    codec = ShuffleBlockCodec(("<i4",) * order + ("<i8",), layout.shards())

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (codec.pack(*columns) for columns in count_ngrams(batches))

    def combine(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _merge_counts(codec.unpack(batches))
        yield codec.pack_delivered(
            key[0].as_py(), *_unpack_ngrams(ngrams, order), counts
        )

    def build_trie(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _merge_counts(codec.unpack(batches))
        shard_metadata = {
            "address": key[0].as_py(),
            "parts": int(
                Layout(*layout_bc.value).parts(ngrams[0] >> ID_BITS * (order - 1))
            ),
            "trie": ngram_trie.write_counts(folder, order, ngrams, counts),
            "rare": np.bincount(counts[counts <= 4], minlength=5)[1:],
        }
        yield pa.RecordBatch.from_pylist([shard_metadata])

    blocks = codec.deliver(rows.mapInArrow(emit_partial_counts, parcels.SCHEMA))
    if layout.weights[0] > MERGED_SHARDS * layout.shard_tokens:
        blocks = _reduce_skewed_contexts(
            blocks, combine, MERGED_SHARDS * layout.shard_tokens * _PACKED_NGRAM_BYTES
        )
    by_shard = blocks.groupBy("address")
    tries = store_compacted(
        by_shard.applyInArrow(
            build_trie, "address long, parts long, trie string, rare array<long>"
        )
    )
    discounts = estimate_discounts(
        tries.agg(*[F.zeroifnull(F.sum(F.col("rare")[i])) for i in range(4)]).first()
    )

    @F.arrow_udf("string")
    def smooth(uris: pa.Array) -> pa.Array:
        output_uris = [
            ngram_trie.write_probabilities(folder, Trie(uri), discounts)
            for uri in uris.to_pylist()
        ]
        return pa.array(output_uris, pa.string())

    trie_files = F.struct(
        "trie", smooth.asNondeterministic()("trie").alias("probabilities")
    )
    return store_compacted(
        _repartition_shards(tries).select("address", "parts", trie_files.alias("files"))
    )


def _merge_counts(
    partial_counts: Iterator[parcels.Columns],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct n-grams and their total counts, holding only running totals and one batch in memory."""
    ngrams = counts = np.empty(0, np.int64)
    for *ids, batch_counts in partial_counts:
        ngrams, counts = _totals(
            np.append(ngrams, _pack_ngrams(ids)), np.append(counts, batch_counts)
        )
    return ngrams, counts


def _reduce_skewed_contexts(
    blocks: DataFrame, combine: Callable, max_bytes: int
) -> DataFrame:
    """Tree-reduce the partial counts of skewed shards until each fits in one task.

    The skew arises because every batch emits n-grams for very frequent contexts.
    """
    num_salts = F.least(
        F.ceil(F.sum(F.length("parcel")) / max_bytes), F.floor(F.count("*") / 2)
    ).alias("salts")
    blocks = store(blocks)
    skewed = store(blocks.groupBy("address").agg(num_salts).where(F.col("salts") > 1))
    if skewed.isEmpty():
        return blocks
    salted = skew_join(blocks, skewed, ["address"], "inner").groupBy(
        "address", F.pmod(F.xxhash64("parcel"), "salts")
    )
    merged = _reduce_skewed_contexts(
        salted.applyInArrow(combine, parcels.SCHEMA), combine, max_bytes
    )
    return skew_join(blocks, skewed, ["address"], "anti").unionByName(merged)


def estimate_discounts(rare: Sequence[int]) -> np.ndarray:
    """Estimate modified Kneser-Ney discounts (Chen and Goodman), clipped to stay positive and below each count.

    `rare` holds the number of n-grams seen exactly one, two, three and four times.
    """
    counts_of_counts = np.add(rare, 1)
    counts = np.arange(1, 4)
    discounts = (
        counts
        - (counts + 1)
        * counts_of_counts[0]
        / (counts_of_counts[0] + 2 * counts_of_counts[1])
        * counts_of_counts[1:]
        / counts_of_counts[:-1]
    )
    return np.clip(discounts, 0.1, 0.99 * counts)


def _compute_unigram_sums(
    texts: DataFrame, vocabulary: DataFrame, broadcast_words: int
) -> DataFrame:
    """Compute `n_tokens`, `n_known` and `log_weight` (the sum of log10(count + 1) over tokens) per document."""
    top_words = most_frequent(vocabulary, broadcast_words).toArrow()
    word_index = pd.Index(top_words["word"].to_numpy().view(np.uint64))
    lookup_bc = texts.sparkSession.sparkContext.broadcast(
        (word_index, np.log10(np.append(top_words["count"], 0) + 1))
    )

    def look_up_top_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, log_weights = lookup_bc.value
        for batch in words.split_batches_by_text_size(batches):
            tokens = _tokenize(batch["text"])
            positions = index.get_indexer(tokens.values)
            misses = tokens.where(positions < 0)
            sums = [
                tokens.sizes(),
                tokens.sizes() - misses.sizes(),
                Ragged(log_weights[positions], tokens.offsets).sums(),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *sums, misses.to_arrow()],
                ["doc_id", *metric_cols, "others"],
            )

    metric_cols = ["n_tokens", "n_known", "log_weight"]
    schema = "doc_id long, n_tokens long, n_known long, log_weight double, others array<long>"
    partial_sums = store_compacted(texts.mapInArrow(look_up_top_words, schema))
    remaining_words = partial_sums.select("doc_id", F.explode("others").alias("word"))
    matched = skew_join(remaining_words, vocabulary, ["word"], "inner")
    terms = partial_sums.drop("others").union(
        matched.select("doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") + 1))
    )
    return terms.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def _compute_context_lifts(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Compute each document's `lift`: its log10 probability gain over the unigram model, summed in fixed point."""
    layout_bc = model.layout
    query_codec = ShuffleBlockCodec(
        ("<i4", "<i4", "<i4", "<i8"), Layout(*layout_bc.value).shards()
    )
    lift_codec = ShuffleBlockCodec(
        ("<i8", "<i8"), get_shuffle_partitions(texts.sparkSession)
    )

    def emit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Layout(*layout_bc.value)
        for batch in words.split_batches_by_text_size(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            ids = layout.trigrams(tokens)
            yield query_codec.pack(
                layout.shard_of(*ids[:2]),
                *ids,
                batch["doc_id"].to_numpy()[tokens.owners()],
            )

    def score_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Layout(*layout_bc.value).weights
        total_weight = weights.sum()
        for _, group in groupby(
            words.split_batches_by_key(batches, "address"), itemgetter(0)
        ):
            shard_batches = map(itemgetter(1), group)
            first_batch = next(shard_batches)
            trie_files = [
                first_batch[name][0].as_py() for name in ("bigrams", "trigrams")
            ]
            bigrams, trigrams = (
                SmoothedTrie(**uris) if uris else None for uris in trie_files
            )
            for prev1, prev2, word, doc_ids in query_codec.unpack(
                chain([first_batch], shard_batches)
            ):
                unigram_probs = weights[word] / total_weight
                probs = bigrams.interpolate(_pack_ngrams([prev1, word]), unigram_probs)
                if trigrams:
                    probs = trigrams.interpolate(
                        _pack_ngrams([prev1, prev2, word]), probs
                    )
                doc_ids, lifts = _totals(
                    doc_ids,
                    np.rint(np.log10(probs / unigram_probs) / _LOG_UNIT).astype(
                        np.int64
                    ),
                )
                yield lift_codec.pack(
                    words.mix64(doc_ids.view(np.uint64)) % np.uint64(lift_codec.shards),
                    doc_ids,
                    lifts,
                )

    def sum_lifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in lift_codec.unpack(batches):
            yield pa.record_batch(list(_totals(*columns)), ["doc_id", "lift"])

    queries = query_codec.deliver(texts.mapInArrow(emit_queries, parcels.SCHEMA))
    # The sort-merge join keeps each shard's queries contiguous and lets Spark split skewed shards.
    scored = queries.join(model.shards.hint("merge"), "address").mapInArrow(
        score_queries, parcels.SCHEMA
    )
    partial_sums = parcels.rebalance_by_address(lift_codec.deliver(scored)).mapInArrow(
        sum_lifts, "doc_id long, lift long"
    )
    return partial_sums.groupBy("doc_id").agg((F.sum("lift") * _LOG_UNIT).alias("lift"))
