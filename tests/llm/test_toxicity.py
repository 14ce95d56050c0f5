import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import queries, toxicity
from martwright.llm.factorization_machine import Examples, FactorizationMachine
from martwright.llm.words import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, frame, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_documents(docs_df, model):
    return np.array(
        docs_df.orderBy("doc_id").select(toxicity.score(F.col("text"), model)).collect()
    ).ravel()


def test_learns_feature_interactions_that_linear_model_cannot(spark, tmp_path):
    # The insults and groups are synthetic. Each insult is toxic for only one of the groups.
    rng = random.Random(1)
    pairs = [
        (rng.choice(["grub", "murk", "", ""]), rng.choice(["elfs", "orcs", "", ""]))
        for _ in range(3000)
    ]
    is_toxic = np.array(
        [pair in [("grub", "elfs"), ("murk", "orcs")] for pair in pairs]
    )
    docs_df = make_documents_df(
        spark,
        [
            f"{insult} {generate_text(n, 30)} {group}!"
            for n, (insult, group) in enumerate(pairs)
        ],
    )
    labels_df = frame(spark, LABELS_SCHEMA, enumerate(is_toxic[:2400]))
    model = toxicity.train(docs_df.union(docs_df), labels_df.union(labels_df))
    linear_model = toxicity.train(docs_df, labels_df, rank=0)
    assert ((score_documents(docs_df, model) >= 0.5) == is_toxic)[2400:].all()
    assert ((score_documents(docs_df, linear_model) >= 0.5) == is_toxic)[
        2400:
    ].mean() < 0.96

    toxicity.save(spark, model, str(tmp_path / "model"))
    edge_case_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, f"GRUB {generate_text(1, 200_000)} elfs"]
    ).withColumn("score", F.lit("clash"))
    filtered_df = toxicity.drop_toxic(
        edge_case_df.union(edge_case_df), toxicity.load(spark, str(tmp_path / "model"))
    )
    assert to_multiset(filtered_df) == to_multiset(
        [(n, text, "clash") for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    )


def test_distinguishes_unseen_insult_variants_from_words_with_shared_prefix(spark):
    # The words are synthetic. Variants of "grubble" are insults, variants of "grubs" are not, and each is unique.
    is_toxic = np.arange(600) % 3 == 0
    texts = [
        f"{generate_text(n, 30)} {'grubble' if toxic else 'grubs'}{n}"
        for n, toxic in enumerate(is_toxic)
    ]
    docs_df = make_documents_df(spark, texts)
    model = toxicity.train(
        docs_df, frame(spark, LABELS_SCHEMA, enumerate(is_toxic[:450]))
    )
    assert ((score_documents(docs_df, model) >= 0.5) == is_toxic)[450:].all()


def test_trains_each_partition_in_separate_task_without_extra_shuffle(
    spark, monkeypatch, nothing_is_small
):
    original_mixing_step = toxicity._mixing_step
    partition_layouts = []

    def spy_mixing_step(partitions, *args):
        tasks_df = partitions.applyInArrow(
            lambda table: table.select(["part"])[:1], "part int"
        )
        plan_above_cache = get_physical_plan(tasks_df).partition("InMemoryRelation")[0]
        partition_layouts.append(
            (
                "Exchange" in plan_above_cache,
                to_multiset(tasks_df.select("part", F.spark_partition_id())),
            )
        )
        return original_mixing_step(partitions, *args)

    monkeypatch.setattr(toxicity, "_PART_EXAMPLES", 100)
    monkeypatch.setattr(toxicity, "_mixing_step", spy_mixing_step)
    # "grub" is a synthetic insult.
    is_toxic = np.arange(400) % 4 == 0
    docs_df = make_documents_df(
        spark,
        [
            generate_text(n, 30) + " grub" * int(toxic)
            for n, toxic in enumerate(is_toxic)
        ],
    )
    model = toxicity.train(docs_df, frame(spark, LABELS_SCHEMA, enumerate(is_toxic)))
    assert (
        partition_layouts
        == [
            (
                False,
                to_multiset((partition_id, partition_id) for partition_id in range(4)),
            )
        ]
        * 3
    )
    assert ((score_documents(docs_df, model) >= 0.5) == is_toxic).all()


def test_trains_and_scores_on_texts_without_tokens(spark):
    docs_df = make_documents_df(spark, [None, "", "?!"])
    model = toxicity.train(docs_df, frame(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]))
    assert len(model.terms) == 0 and len(set(score_documents(docs_df, model))) == 1


def test_gradient_matches_numerical_log_loss_gradient():
    examples = Examples(
        Ragged(np.array([0, 1, 2, 1, 2]), np.array([0, 3, 3, 5])),
        np.array([1, 2, 0.5, 1, 3]),
    )
    labels = np.array([1, 0, 0])
    model = FactorizationMachine.untrained(3, 2, 0.3)
    params = np.random.default_rng(1).normal(size=len(model.to_vector()))

    def compute_log_loss(vector):
        return -np.log(
            np.abs(1 - labels - model.with_vector(vector).probabilities(examples))
        ).mean()

    numerical_gradient = [
        (compute_log_loss(params + step) - compute_log_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert model.with_vector(params).gradient(examples, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [
        ([], False),
        ([(3, 0), (4, None), (None, 1), (99, 1)], False),
        ([(3, 0), (3, 1)], True),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, is_toxic):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    (score,) = set(
        score_documents(
            docs_df, toxicity.train(docs_df, frame(spark, LABELS_SCHEMA, labels))
        )
    )
    assert 0 < score < 1 and (score >= 0.5) == is_toxic


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_sample_folder
):
    labels_df = queries.read_table(spark, large_sample_folder, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_sample_folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    counts = to_multiset(held_out_df.select("toxic", "predicted"))
    assert (
        counts[1, 1] > 0.9 * (counts[1, 1] + counts[1, 0])
        and counts[0, 1] < 0.005 * counts[0, 0]
    )
