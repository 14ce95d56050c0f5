from pyspark.sql import functions as F

from martwright.llm import quality_rules
from tests.llm.corpus import generate_text
from tests.support import to_multiset, frame, get_physical_plan

SCHEMA = "doc_id bigint, text string, lang string, source string"


def table(spark, rows):
    return frame(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        " \n\t",
        "a b c d e x a b c d e",
        "a a a a a a",
        "#é <\n \n#é <\n \n#é < ",
        "A b c d e a b c d e",
    ]
    metrics_df = quality_rules.compute_metrics(
        table(spark, [(text, None, None) for text in texts])
    )
    assert metrics_df.orderBy("doc_id").select(
        *quality_rules.COUNT_COLUMNS, "base_failed"
    ).collect() == [
        (0, 0, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
        (11, 11, 0, 0, 10, True),
        (6, 6, 0, 0, 6, True),
        (6, 9, 6, 1, 0, True),
        (10, 10, 0, 0, 0, False),
    ]


def test_allows_up_to_20_percent_repeated_words_in_long_text(spark):
    passage = generate_text(1, 10_000, 10**9)
    unique_text = generate_text(2, 80_000, 10**9)
    texts = [
        f"{passage} {unique_text} {passage}",
        f"{passage} {unique_text.partition(' ')[2]} {passage}",
    ]
    metrics_df = quality_rules.compute_metrics(
        table(spark, [(text, "en", "a") for text in texts])
    )
    assert to_multiset(
        metrics_df.select("doc_id", "n_repeat_words", "base_failed")
    ) == to_multiset([(0, 20_000, False), (1, 20_000, True)])


def test_detects_outliers_per_source(spark, nothing_is_small):
    def generate_code_like_text(seed):
        return generate_text(seed, 40).replace(" ", "& ")

    rows = [
        (generate_code_like_text(0), "en", source)
        for source in ("news", "code", "tiny")
    ] + [(generate_code_like_text(0), None, None)]
    rows += [
        (generate_text(seed, 40), *group)
        for seed in range(600)
        for group in [("en", "news"), (None, None)]
    ]
    rows += [(generate_code_like_text(seed), "en", "code") for seed in range(190)]
    docs_df = table(spark, rows).withColumns(
        {"kept": F.lit("clash"), "group": F.lit(1)}
    )
    results_df = quality_rules.evaluate_quality(docs_df, prior_docs=10)
    assert results_df.count() == len(rows)
    assert to_multiset(
        results_df.where("NOT kept").selectExpr("doc_id", "out_of_range[0]")
    ) == to_multiset((doc_id, "symbols") for doc_id in (0, 2, 3))


def test_limits_from_merged_batch_sketches_match_full_dataset(spark):
    metrics_df = quality_rules.compute_metrics(
        table(
            spark,
            [(generate_text(n, 20, 10 + n**2), "en", f"s{n % 2}") for n in range(200)],
        )
    )
    batch_sketches = [
        quality_rules.build_sketches(metrics_df.where(predicate))
        for predicate in ("doc_id < 70", "doc_id >= 70")
    ]
    full_limits_df = quality_rules.compute_limits(
        quality_rules.build_sketches(metrics_df)
    )
    assert to_multiset(
        quality_rules.compute_limits(batch_sketches[0].union(batch_sketches[1]))
    ) == to_multiset(full_limits_df)
    assert not any(
        node in get_physical_plan(full_limits_df)
        for node in ("Python", "Pandas", "Arrow")
    )


def test_drops_outliers_and_preserves_schema_without_shuffle(spark):
    passing_rows = [
        (n % 90 or None, generate_text(n, 40), "en", None) for n in [*range(100), 5]
    ]
    failing_rows = [
        (1, generate_text(1, 40).replace(" ", "& "), "en", None),
        (2, None, None, None),
        (None, "", "en", "a"),
    ]
    docs_df = frame(spark, SCHEMA, passing_rows + failing_rows).withColumns(
        {name: F.lit(7) for name in ("row", "kept", "a.b")}
    )
    filtered_df = quality_rules.drop_outliers(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    )
    assert to_multiset(filtered_df) == to_multiset(
        (*row, 7, 7, 7) for row in passing_rows
    )
    assert quality_rules.drop_outliers(docs_df.limit(0)).collect() == []


def test_applies_historical_limits_to_new_batch(spark, nothing_is_small):
    historical_metrics_df = quality_rules.compute_metrics(
        table(spark, [(generate_text(n, 40), "en", "news") for n in range(100)])
    )
    batch_df = table(
        spark,
        [
            (generate_text(1, 40).replace(" ", "& "), "en", source)
            for source in ("news", "unseen")
        ],
    )
    filtered_df = quality_rules.drop_outliers(
        batch_df,
        quality_rules.compute_limits(
            quality_rules.build_sketches(historical_metrics_df)
        ),
    )
    assert [row.source for row in filtered_df.collect()] == ["unseen"]
