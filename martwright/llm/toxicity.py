"""A toxicity classifier: a factorization machine over hashed terms, trained and applied in Spark.

A linear model scores each term independently. A factorization machine also models pairwise interactions, so it can
learn that an insult is toxic when it co-occurs with a group mention or another insult, but harmless on its own.

A text's terms are its words and their prefixes of three to eight bytes, so inflected and compound forms share
features regardless of stem length. ASCII case and punctuation are ignored. Only terms that are significantly more
frequent in toxic examples become features, since noise from the thousands of other words in a long document would
outweigh the few informative ones.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from martwright.llm import words
from martwright.llm.factorization_machine import Examples, FactorizationMachine
from martwright.llm.steps import store, use_small_batches
from martwright.llm.words import Ragged
from martwright.session import cached

MAX_EXAMPLES = 500_000
MAX_TERMS = 4096
THRESHOLD = 0.5

_TERM_BITS = 40
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_COPY_SHINGLE_WORDS = 5
_PART_EXAMPLES = 20_000
_LEARNING_RATES = (0.1, 0.05, 0.02)

# G-test critical value at a significance level of 0.0001.
_G_TEST_CRITICAL_VALUE = 15.1


class ToxicityModel(NamedTuple):
    """A factorization machine and its vocabulary. `terms` holds the term hash of each feature."""

    terms: np.ndarray
    machine: FactorizationMachine


def train(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 4,
    penalty: float = 0.2,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on the documents in `docs` that have a row in `labels` (`doc_id`, and `toxic` as 0 or 1).

    At most `max_examples` labelled ids are sampled by hash, which bounds the broadcast size. The model has at most
    `max_terms` features with `rank` factors each. Training runs three rounds of iterative parameter mixing: each
    task trains on its own partition of the examples, and the resulting parameters are averaged.

    Null labels and ids are ignored, ids with conflicting labels count as toxic, and texts are deduplicated. If the
    training set is empty or has only one class, every text is scored with the smoothed fraction of toxic examples.
    For an empty training set, that score is below the threshold.
    """
    use_small_batches(docs.sparkSession)
    examples = _select_deduplicated_examples(docs, labels, max_examples)
    total, toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    terms = (
        _select_significant_terms(examples, total, toxic, max_terms)
        if 0 < toxic < total
        else np.empty(0, np.int64)
    )
    machine = FactorizationMachine.untrained(
        len(terms), rank, (toxic + 0.1) / (total + 1)
    )
    if len(terms):
        num_partitions = math.ceil(total / _PART_EXAMPLES)
        features = _build_feature_rows(examples, terms).withColumn(
            "part", F.pmod(F.hash("doc_id"), F.lit(num_partitions))
        )
        with cached(features.repartitionById(num_partitions, "part")) as partitioned:
            # Materialize the cache so Spark knows its partitioning and avoids a shuffle in every round.
            partitioned.count()
            for rate in _LEARNING_RATES:
                machine = _mixing_step(
                    partitioned.groupBy("part"), machine, penalty / total, rate
                )
    return ToxicityModel(terms, machine)


def score(text: Column, model: ToxicityModel) -> Column:
    """Return the toxicity probability of the full `text`. Null or empty text scores like text with no known terms."""
    term_index = pd.Index(model.terms)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            model.machine.probabilities(_extract_features(texts[span], term_index))
            for span in words.chunk_texts(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return toxicity(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows scoring below `threshold`, preserving all columns. Requires no shuffle."""
    return docs.where(score(F.col("text"), model) < threshold)


def save(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model as a single-row Parquet table."""
    row = {
        "terms": [model.terms],
        "rank": [model.machine.factors.shape[1]],
        "parameters": [model.machine.to_vector()],
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load(spark: SparkSession, path: str) -> ToxicityModel:
    terms, rank, parameters = spark.read.parquet(path).first()
    untrained = FactorizationMachine.untrained(len(terms), rank, THRESHOLD)
    return ToxicityModel(
        np.array(terms, np.int64), untrained.with_vector(np.array(parameters))
    )


def _build_vocabulary(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the term hashes of each distinct word (prefixes, then the full word)."""
    positions = words.find_words(texts, words.SPACE_AND_PUNCTUATION)
    word_ids, vocab = pd.factorize(positions.hashes().values)
    occurrences = np.empty(len(vocab), np.int64)
    occurrences[word_ids] = np.arange(len(word_ids))
    starts = positions.starts[occurrences]
    lengths = positions.lengths[occurrences]

    prefix_counts = np.clip(lengths, _SHORTEST_STEM, _LONGEST_STEM + 1) - _SHORTEST_STEM
    term_lengths = words.expand_ranges(
        np.full(len(vocab), _SHORTEST_STEM), prefix_counts + 1
    )
    term_lengths.values[term_lengths.offsets[1:] - 1] = lengths
    terms = words.hash_spans(
        positions.data, starts[term_lengths.owners()], term_lengths.values
    ) >> (64 - _TERM_BITS)
    return Ragged(word_ids, positions.offsets), Ragged(
        terms.view(np.int64), term_lengths.offsets
    )


def _extract_features(texts: pa.Array, term_index: pd.Index) -> Examples:
    """Return each text's in-vocabulary terms, weighted by sublinear term frequency: 1 + log(count)."""
    word_ids, terms = _build_vocabulary(texts)
    feature_ids = term_index.get_indexer(terms.values)
    in_vocab = (
        Ragged(feature_ids, terms.offsets).where(feature_ids >= 0).take(word_ids.values)
    )
    keys, counts = np.unique(
        word_ids.owners()[in_vocab.owners()] << _TERM_BITS | in_vocab.values,
        return_counts=True,
    )
    row_ids, feature_ids = np.divmod(keys, 1 << _TERM_BITS)
    return Examples(
        Ragged(feature_ids, np.searchsorted(row_ids, np.arange(len(texts) + 1))),
        1 + np.log(counts),
    )


def _select_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Select training examples in one scan, keeping one per label and MinHash (which near-duplicates usually share)."""
    grouped = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sampled = (
        grouped.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        minhashes = []
        for span in words.chunk_texts(texts):
            shingles = words.build_shingle_sets(
                words.hash_words(texts[span]), _COPY_SHINGLE_WORDS
            )
            minhashes.extend(
                np.append(shingles.values.view(np.int64), 0)[shingles.offsets[:-1]]
                * (shingles.sizes() > 0)
            )
        return pa.array(minhashes, pa.int64())

    labelled = docs.select("doc_id", "text").join(F.broadcast(store(sampled)), "doc_id")
    duplicate_groups = labelled.withColumn("least", compute_minhash("text")).groupBy(
        "least", "toxic"
    )
    first_doc = F.min(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ).alias("first")
    return store(duplicate_groups.agg(first_doc).select("first.*", "toxic"))


def _select_significant_terms(
    examples: DataFrame, total: int, toxic: int, max_terms: int
) -> np.ndarray:
    """Return up to `max_terms` terms significantly associated with the toxic label, ranked by G-test statistic."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches, 2 * words.SLICE_BYTES):
            encoded, terms = _build_vocabulary(batch["text"])
            row_ids, word_ids = np.divmod(
                pd.unique(encoded.owners() << _TERM_BITS | encoded.values),
                1 << _TERM_BITS,
            )
            word_terms = terms.take(word_ids)
            pairs = np.sort(
                word_terms.values * len(batch) + row_ids[word_terms.owners()]
            )
            terms, row_ids = np.divmod(pairs[words.find_run_starts(pairs)], len(batch))
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            term_labels = Ragged(
                is_toxic[row_ids], np.append(words.find_run_starts(terms), len(terms))
            )
            yield pa.record_batch(
                [
                    terms[term_labels.offsets[:-1]],
                    term_labels.sizes(),
                    term_labels.sums(),
                ],
                columns,
            )

    columns = ["term", "docs", "toxic"]
    grouped = examples.mapInArrow(
        count_terms, "term long, docs long, toxic long"
    ).groupBy("term")
    counts = store(
        grouped.agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where(
            "toxic > 0"
        )
    )

    def deviance(doc_freq: Column, toxic_freq: Column) -> Column:
        cells = (
            (toxic_freq, toxic / total),
            (doc_freq - toxic_freq, 1 - toxic / total),
        )
        return sum(
            F.when(obs > 0, 2 * obs * F.ln(obs / (doc_freq * prior))).otherwise(0.0)
            for obs, prior in cells
        )

    doc_freq = F.col("docs")
    toxic_freq = F.col("toxic")
    scored = counts.withColumn(
        "g",
        deviance(doc_freq, toxic_freq) + deviance(total - doc_freq, toxic - toxic_freq),
    )
    significant = scored.where(
        (toxic_freq * total > doc_freq * toxic) & (F.col("g") > _G_TEST_CRITICAL_VALUE)
    )
    return (
        significant.orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _build_feature_rows(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_index = pd.Index(terms)
        for batch in words.split_batches_by_text_size(batches):
            (feature_ids, offsets), values = _extract_features(
                batch["text"], term_index
            )
            downcast = {
                "features": feature_ids.astype(np.int32),
                "values": values.astype(np.float32),
            }
            list_cols = {
                name: Ragged(flat, offsets).to_arrow()
                for name, flat in downcast.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **list_cols}
            )

    return examples.mapInArrow(
        featurize,
        "doc_id long, toxic boolean, features array<int>, values array<float>",
    )


def _mixing_step(
    parts: GroupedData, machine: FactorizationMachine, penalty: float, rate: float
) -> FactorizationMachine:
    """Train the model on each partition and average the parameters, weighted by partition size."""

    def train_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        features, values = (
            Ragged.from_arrow(rows[name].combine_chunks())
            for name in ("features", "values")
        )
        updated = machine.improved(
            Examples(features, values.values), rows["toxic"].to_numpy(), penalty, rate
        )
        return pa.table(
            {
                "first_id": rows["doc_id"][:1],
                "size": [len(rows)],
                "parameters": [updated.to_vector()],
            }
        )

    results = parts.applyInArrow(
        train_partition, "first_id long, size long, parameters array<double>"
    ).toArrow()
    results = results.sort_by("first_id")
    vectors = np.stack(results["parameters"].to_numpy())
    return machine.with_vector(
        np.average(vectors, axis=0, weights=results["size"].to_numpy())
    )
