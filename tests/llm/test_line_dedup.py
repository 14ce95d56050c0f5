import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, frame


def brute_force_line_dedup(texts, indexed_ids, min_chars=40, min_docs=5):
    def normalize(line):
        return line.encode().lower().strip().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id in indexed_ids:
        for line in (texts[doc_id] or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_corpus(size=60):
    rng = random.Random(1)
    line_pool = [
        *(generate_text(seed, 12) for seed in range(70)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "short",
        "",
    ]
    transforms = [str, str.upper, " \t{}\r".format, "{} ".format]
    texts = [
        "\n".join(rng.choice(transforms)(rng.choice(line_pool)) for _ in range(12))
        for _ in range(size)
    ]
    return dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, "\n".join([line_pool[0]] * 20_000)])
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_dedup_matches_brute_force_with_and_without_broadcast(spark, broadcast_bytes):
    texts = make_corpus()
    docs_df = make_documents_df(spark, texts)
    index = LineIndex.build(docs_df, shard_buckets=8)
    assert index.shards > 1
    assert to_multiset(index.dedup(docs_df, broadcast_bytes)) == to_multiset(
        brute_force_line_dedup(texts, texts)
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    texts = make_corpus()
    docs_df = make_documents_df(spark, texts)
    initial_index = LineIndex.build(docs_df.where("doc_id < 10"), shard_buckets=2)
    index_after_insert = initial_index.insert(docs_df.where("doc_id >= 5"))
    assert index_after_insert.shards > initial_index.shards
    assert to_multiset(index_after_insert.dedup(docs_df)) == to_multiset(
        brute_force_line_dedup(texts, texts)
    )

    index_after_insert.save(str(tmp_path / "index"))
    index_after_delete = LineIndex.load(spark, str(tmp_path / "index")).delete(
        docs_df.where("doc_id >= 40")
    )
    assert index_after_delete.shards == index_after_insert.shards
    assert to_multiset(index_after_delete.dedup(docs_df)) == to_multiset(
        brute_force_line_dedup(texts, range(40))
    )

    empty_index = index_after_delete.delete(docs_df)
    assert empty_index.counts.isEmpty() and not any(
        any(row.table) for row in empty_index.filters.collect()
    )


def test_upserting_a_document_removes_its_old_lines_from_the_index(spark):
    docs_df = make_documents_df(spark, ["shared line", "shared line"])
    index = LineIndex.build(docs_df, min_chars=5, min_docs=2).insert(
        make_documents_df(spark, {1: "another line"})
    )
    assert to_multiset(index.dedup(docs_df).select("n_dropped")) == to_multiset(
        [(0,), (0,)]
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "same\nown"),
        (1, "same\nown"),
        (1, "other\nsame"),
        (2, "same"),
        (None, "same"),
    ]
    docs_df = frame(spark, "doc_id bigint, text string", rows).withColumns(
        {"lines": F.lit("x"), "n_lines": F.lit("y")}
    )
    assert to_multiset(dedup_lines(docs_df, min_chars=3, min_docs=2)) == to_multiset(
        [
            *[(1, "own", "x", 2, 1)] * 2,
            (1, "other", "x", 2, 1),
            (2, "same", "x", 1, 0),
            (None, "same", "x", 1, 0),
        ]
    )
