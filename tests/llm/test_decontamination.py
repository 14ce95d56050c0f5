import re
import string

import pytest
from pyspark.sql import functions as F

from martwright.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    tokenize,
)
from tests.support import to_multiset, frame, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def containment(item, text):
    item, text = (
        tokenize(re.sub(f"[{re.escape(string.punctuation)}]", " ", raw_text or ""))
        for raw_text in (item, text)
    )
    width = min(len(item), 5)
    item_ngrams, text_ngrams = (
        {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}
        for tokens in (item, text)
    )
    return len(item_ngrams & text_ngrams) / len(item_ngrams) if item else 0


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(80, 1 << 20), (50, 2000), (100, 1 << 20)]
)
def test_contamination_flags_match_brute_force(spark, percent, block_bytes):
    items = [
        *(generate_text(size, size) for size in (2, 4, 5, 6, 9, 14, 20, 37, 68, 300)),
        None,
        "",
        "?!",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 50_000)} {items[5]}",
        items[4].rpartition(" ")[0],
        f"{items[6]}. {items[7]}",
    ]
    for n, item in enumerate(items[:10] * 5):
        texts.append(
            f'{generate_text(1000 + n, n)} "{apply_random_edits(item, n, n // 10).upper().replace(" ", ", ", 1)}" end'
        )
    benchmark_df = frame(spark, ITEMS_SCHEMA, [*enumerate(items), (5, items[5])])
    flags_df = decontamination.flag_contaminated(
        make_documents_df(spark, texts), benchmark_df, 5, percent, block_bytes
    )
    for row in flags_df.collect():
        scores = {
            n: containment(item, texts[row.doc_id]) for n, item in enumerate(items)
        }
        matches = {n: score for n, score in scores.items() if score >= percent / 100}
        assert row[1:] == (
            bool(matches),
            max(matches.values(), default=0),
            list(matches),
        )


def test_drop_contaminated_preserves_clean_rows_and_columns_without_shuffle(spark):
    item = generate_text(1, 20)
    rows = [(1, item), (2, "clean"), (2, "clean"), (None, None), (None, item)]
    docs_df = frame(spark, "doc_id bigint, text string", rows).withColumn(
        "matches", F.lit(1)
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, frame(spark, ITEMS_SCHEMA, [(None, item)])
    )
    assert to_multiset(clean_df) == to_multiset(
        (*row, 1) for row in rows[1:4]
    ) and "Exchange" not in get_physical_plan(clean_df)
    assert decontamination.drop_contaminated(
        docs_df, frame(spark, ITEMS_SCHEMA, [])
    ).count() == len(rows)
