"""Test the queries against reference SQL and on empty tables, and the pipeline on one synthetic case per stage."""

import html
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm import queries, sql
from martwright.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    run_documents_sql,
    write_tables,
)
from tests.support import to_multiset

QUERY_SQL_PAIRS = [
    (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES),
    (queries.deduplicated_lines, sql.DEDUPLICATED_LINES),
    (queries.quality_verdicts, sql.QUALITY_COUNTS),
    (queries.language_model_scores, sql.UNIGRAM_SCORES),
]
FOOTER = generate_text(1, 12)
ITEM = generate_text(2, 20)

# "grub" is a placeholder for a toxic term.
TOXIC_DOCS = {100 + n: f"{generate_text(100 + n, 40)} grub" for n in range(40)}
CLEAN_DOCS = {200 + n: generate_text(200 + n, 40) for n in range(80)} | dict(
    enumerate(EDGE_CASE_TEXTS)
)
DOCS_WITH_FOOTER = {
    300 + n: f"{generate_text(300 + n, 40)}\n{FOOTER}" for n in range(5)
}
NEAR_DUPLICATE_DOCS = {
    400 + n: apply_random_edits(generate_text(400, 300), n, 1) for n in range(3)
}
CONTAMINATED_DOCS = {500: f"{generate_text(500, 200)} {ITEM} {generate_text(501, 200)}"}


@pytest.fixture(scope="module")
def planted_folder(tmp_path_factory):
    texts = (
        TOXIC_DOCS
        | CLEAN_DOCS
        | DOCS_WITH_FOOTER
        | NEAR_DUPLICATE_DOCS
        | CONTAMINATED_DOCS
    )
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, [None, "en"][n % 2], [None, "a", "b"][n % 3], None)
            for n, text in texts.items()
        ],
        labels=[
            (doc_id, 1, doc_id in TOXIC_DOCS) for doc_id in TOXIC_DOCS | CLEAN_DOCS
        ],
        benchmark=[(0, ITEM)],
    )


@pytest.fixture(scope="module")
def blank_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("blank"))


@pytest.mark.parametrize("tables", ["sample_folder", "planted_folder", "blank_folder"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, request, tables, query, statement):
    folder = request.getfixturevalue(tables)
    columns, expected_rows = run_documents_sql(folder, statement)
    rows = query(spark, folder).select(columns).collect()
    for row, expected_row in zip(sorted(rows), sorted(expected_rows), strict=True):
        assert list(row) == [
            pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
            for value in expected_row
        ]


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.archived_pages,
        queries.contaminated_documents,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, blank_folder, query):
    assert query(spark, blank_folder).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    pages_df = queries.read_table(spark, sample_folder, "pages")
    rows = (
        queries.page_texts(spark, sample_folder)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


def test_each_stage_removes_targeted_content_and_preserves_schema(
    spark, planted_folder
):
    colliding_columns = {
        name: F.lit(name)
        for name in ("n_dropped", "original", "row", "score", "component_id", "a.b")
    }
    docs_df = queries.read_table(spark, planted_folder, "documents").withColumns(
        colliding_columns
    )
    trimmed_texts = {
        doc_id: text.partition("\n")[0]
        for doc_id, text in DOCS_WITH_FOOTER.items()
        if doc_id < 304
    }
    final_texts = (
        CLEAN_DOCS | DOCS_WITH_FOOTER | trimmed_texts | {400: NEAR_DUPLICATE_DOCS[400]}
    )
    expected_by_stage = [
        CLEAN_DOCS | DOCS_WITH_FOOTER | NEAR_DUPLICATE_DOCS | CONTAMINATED_DOCS,
        final_texts | NEAR_DUPLICATE_DOCS | CONTAMINATED_DOCS,
        final_texts | CONTAMINATED_DOCS,
        final_texts,
    ]
    for (_, stage), texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df, input_df = materialize(stage(spark, docs_df, planted_folder)), docs_df
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(
            texts.items()
        )
    assert to_multiset(docs_df.select("doc_id", "n_chars").dropna()) == to_multiset(
        (n, len(text)) for n, text in trimmed_texts.items()
    )
    encoded_df = corpus_pipeline.encode(spark, docs_df, planted_folder)
    assert to_multiset(
        encoded_df.select("doc_id", "row", "round_trips")
    ) == to_multiset((doc_id, "row", True) for doc_id in final_texts)
