from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martwright.llm import jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    tokenize,
)
from tests.support import to_multiset, frame


def brute_force_jaccard_join(texts, width, percent):
    tokenized = [tokenize(text) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    edges = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    }
    components = list(range(len(shingle_sets)))
    for a, b in edges:
        low, high = sorted([components[a], components[b]])
        components = [
            low if component == high else component for component in components
        ]
    return shingle_sets, edges, components


def make_adversarial_corpus():
    """Build texts with near-threshold duplicates, sizes across bands, a long similarity chain and a dominant shared passage."""
    base_text = generate_text(1, 120)
    long_text_words = generate_text(2, 1400).split()
    passage = generate_text(3, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text.upper(),
        base_text.replace(" ", "\n "),
    ]
    texts += [apply_random_edits(base_text, seed, seed % 6) for seed in range(70)]
    texts += [apply_random_edits(generate_text(4, 60), seed, 1) for seed in range(25)]
    texts += [
        " ".join(long_text_words[:size])
        for size in (8, 9, 10, 209, 210, 260, 261, 324, 325, 516, 644, 645, 1030, 1280)
    ]
    texts += [
        " ".join(generate_text(5, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    return texts + [
        f"{passage} {generate_text(seed, 5 + seed % 12)}" for seed in range(10, 60)
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_clusters_match_brute_force_with_salting_and_many_tiles(spark):
    texts = make_adversarial_corpus()
    shingle_sets, _, components = brute_force_jaccard_join(texts, 5, 80)
    clusters_df = jaccard_join.cluster_near_duplicates(
        make_documents_df(spark, texts), tile=2000
    )
    assert to_multiset(clusters_df) == to_multiset(
        (n, len(shingle_sets[n]), components[n], 1) for n in range(len(texts))
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 60)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, width, percent):
    texts = make_adversarial_corpus()
    shingle_sets, edges, _ = brute_force_jaccard_join(texts, width, percent)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        make_documents_df(spark, texts), width, percent, tile=5000
    )
    assert to_multiset(members_df) == to_multiset(enumerate(canonical_ids))
    assert to_multiset(pairs_df) == to_multiset(
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = generate_text(1, 14).split()
    threshold_pair = [" ".join(words[:12]), " ".join(words)]
    other_text = generate_text(2, 30)
    rows = [
        (1, threshold_pair[0]),
        (2, threshold_pair[1]),
        (3, other_text),
        (3, other_text),
        (4, None),
        (5, None),
        (None, other_text),
        (None, other_text),
    ]
    docs_df = frame(spark, "doc_id bigint, text string", rows).withColumns(
        {"row": F.lit(7), "version": F.lit(8)}
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        (*rows[n], 7, 8) for n in (0, 2, 4, 5, 6, 7)
    )
