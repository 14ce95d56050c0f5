import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import ngram_model, ngram_trie, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, tokenize
from tests.support import frame

END_TOKEN = b" "


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *tokenize(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def fit_reference_model(train_texts):
    """Fit a dict-based interpolated Kneser-Ney model over add-one unigrams, quantizing each factor to the codebook."""
    trigrams = Counter(
        ngram for text in train_texts for ngram in extract_trigrams(text)
    )
    unigrams = Counter(ngram[2] for ngram in trigrams.elements())
    orders = []
    for counts in (Counter(ngram[1:] for ngram in trigrams), trigrams):
        successors, counts_of_counts = defaultdict(dict), Counter(counts.values())
        for ngram, count in counts.items():
            successors[ngram[:-1]][ngram[-1]] = count
        orders.append(
            (
                successors,
                ngram_model.estimate_discounts(
                    [counts_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            )
        )

    def quantize(probability):
        return ngram_trie.CODEBOOK[
            round(255 * math.sqrt(-math.log10(probability) / 16))
        ]

    def compute_log_probabilities(ngram):
        unigram_probability = probability = (unigrams[ngram[2]] + 1) / (
            unigrams.total() + len(unigrams) + 1
        )
        for (successors, discounts), context in zip(orders, (ngram[1:2], ngram[:2])):
            if word_counts := successors.get(context):
                total = sum(word_counts.values())
                word_discounts = {
                    word: discounts[min(n, 3) - 1] for word, n in word_counts.items()
                }
                discounted_probability = (
                    quantize((word_counts[ngram[2]] - word_discounts[ngram[2]]) / total)
                    if ngram[2] in word_counts
                    else 0
                )
                probability = (
                    discounted_probability
                    + quantize(sum(word_discounts.values()) / total) * probability
                )
        return np.log10([unigram_probability, probability])

    return lambda text: sum(
        n * compute_log_probabilities(ngram)
        for ngram, n in Counter(extract_trigrams(text)).items()
    )


def generate_skewed_text(seed, length):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", "of the", f"w{rng.randrange(60)}"]) for _ in range(length)
    )


@pytest.mark.parametrize(
    ("shard_tokens", "broadcast_words"), [(1 << 20, 1000), (150, 3)]
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, monkeypatch, shard_tokens, broadcast_words
):
    monkeypatch.setattr(ngram_model, "MERGED_SHARDS", 1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_skewed_text(seed % 35, 80) for seed in range(40)),
    ]
    texts = [
        *train_texts,
        *(generate_skewed_text(seed, 50) for seed in range(50, 60)),
        generate_text(1, 30),
        generate_skewed_text(99, 100_000),
    ]
    ngram_model.train(
        make_documents_df(spark, train_texts), str(tmp_path / "model"), shard_tokens
    )
    model = ngram_model.load(spark, str(tmp_path / "model"))
    reference_scorer = fit_reference_model(train_texts)
    assert (model.shards.count() > 20) == (shard_tokens == 150)
    rows = ngram_model.score(
        make_documents_df(spark, texts), model, broadcast_words
    ).collect()
    assert len(rows) == len(texts)
    vocabulary = {word for text in train_texts for word in tokenize(text)}
    for row in rows:
        tokens = tokenize(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens) + 1,
            sum(word in vocabulary for word in tokens) + 1,
        )
        assert [row.base_score, row.score] == pytest.approx(
            reference_scorer(texts[row.doc_id]), abs=1e-5 * row.n_tokens
        )


def test_trie_round_trips_ngrams_and_probabilities_sum_to_one_per_context(tmp_path):
    rng = np.random.default_rng(1)
    bits = ngram_trie.ID_BITS
    ngrams, counts = np.unique(
        rng.integers(1, 30, 3000) << bits | rng.zipf(1.5, 3000) % 500,
        return_counts=True,
    )
    uri = ngram_trie.write_counts(str(tmp_path), 2, ngrams, counts)
    trie = ngram_trie.Trie(uri)
    assert (trie.ngrams() == ngrams).all() and (trie.counts() == counts).all()
    discounts = np.array([0.7, 1, 1.4])
    smoothed_trie = ngram_trie.SmoothedTrie(
        uri, ngram_trie.write_probabilities(str(tmp_path), trie, discounts)
    )
    for context in (0, 1, 29, 30, ngram_trie.ID_MASK):
        probabilities = smoothed_trie.interpolate(
            context << bits | np.arange(500), np.full(500, 1 / 500)
        )
        assert probabilities.sum() == pytest.approx(1, abs=0.04)


def test_handles_empty_model_duplicate_rows_and_null_ids(spark, tmp_path):
    model = ngram_model.train(make_documents_df(spark, []), str(tmp_path / "model"))
    docs_df = frame(
        spark,
        "doc_id bigint, text string",
        [(1, "a b"), (1, "a b"), (None, "c"), (2, None)],
    )
    scores_df = ngram_model.score(docs_df.withColumn("word", F.lit(1)), model)
    assert sorted(scores_df.collect()) == [(1, 6, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_folder):
    held_out_df = queries.language_model_scores(spark, sample_folder).where("held_out")
    assert (
        held_out_df.agg(
            F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.2
    )
