"""Main text extraction from web pages by site template removal.

Each page's subtrees are hashed and counted per host. Subtrees that appear on many of a host's pages form its
template, which detects boilerplate regardless of markup. Boilerplate that varies between pages, such as ads and
comments, and boilerplate on hosts with few pages are detected from markup instead (`html_outline`).

Pages are scanned twice, once to count and once to extract, so the counting pass shuffles only hashes.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import words
from martwright.llm.html_outline import ARTICLE, UNMARKED, Outline, parse_outline
from martwright.llm.steps import store_compacted, use_small_batches
from martwright.operators.skew import skew_join
from martwright.session import materialize

# Inside an article, a subtree counts as template only if it appears on at least this fraction of the host's pages.
ARTICLE_SHARE = 0.9

# Outside an article, a block with at least this link density is treated as a menu.
MENU_LINK_SHARE = 0.7

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def find_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.4
) -> DataFrame:
    """Return one row per `host` with a detected `template`, listing each recurring subtree's `digest` and `share`.

    A subtree is recurring if it appears on at least `min_pages` pages and at least `min_share` of the host's pages.
    Pages with identical content count once, so duplicated articles are not mistaken for a template. Regardless of
    page count, a template has at most 1 / `min_share` times as many subtrees as the host's average page.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches_by_text_size(batches):
            hashes, digests = zip(
                *(
                    _compute_fingerprints(parse_outline(html))
                    for html in batch["text"].to_pylist()
                )
            )
            lists = pa.array(digests, pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "content": pa.array(hashes, pa.int64()),
                    "digests": lists,
                }
            )

    use_small_batches(pages.sparkSession)
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), F.col("html").alias("text")
    ).dropna()
    hashed = store_compacted(
        with_host.mapInArrow(
            hash_subtrees, "host string, content long, digests array<long>"
        )
    )
    totals = hashed.groupBy("host").agg(F.count_distinct("content").alias("host_pages"))
    subtrees = hashed.select("host", "content", F.explode("digests").alias("digest"))
    counts = subtrees.groupBy("host", "digest").agg(
        F.count_distinct("content").alias("pages")
    )
    repeated = skew_join(
        materialize(counts.where(F.col("pages") >= min_pages)),
        totals,
        ["host"],
        "inner",
    )
    shares = repeated.withColumn("share", F.col("pages") / F.col("host_pages")).where(
        F.col("share") >= min_share
    )
    return materialize(
        shares.groupBy("host").agg(
            F.collect_list(F.struct("digest", "share")).alias("template")
        )
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Replace `html` in `pages` with the main `text`, joining its blocks with newlines in document order.

    Templates are detected from `pages` unless `templates` from an earlier crawl is provided. Null or empty HTML
    produces empty text, and pages without a host have no template. All rows, including duplicates, and all other
    columns are preserved, except that an existing `text` column is overwritten.
    """
    templates = find_templates(pages) if templates is None else templates

    @F.arrow_udf("string")
    def extract_main_texts(markup: pa.Array, host_templates: pa.Array) -> pa.Array:
        lookups = (
            {entry["digest"]: entry["share"] for entry in entries.as_py() or ()}
            for entries in host_templates
        )
        return pa.array(
            [
                extract_main_text(parse_outline(html.as_py() or ""), lookup)
                for html, lookup in zip(markup, lookups)
            ],
            pa.string(),
        )

    use_small_batches(pages.sparkSession)
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), F.struct("*").alias("page")
    )
    extracted = (
        F.col("page")
        .withField("text", extract_main_texts("page.html", "template"))
        .dropFields("html")
    )
    return (
        skew_join(with_host, templates, ["host"])
        .select(extracted.alias("page"))
        .select("page.*")
    )


def extract_main_text(page: Outline, template: dict[int, float]) -> str:
    """Return the text in the page's highest-priority scope after removing boilerplate, menus and `template` subtrees.

    An article consisting mostly of recurring subtrees is a near-duplicate of other articles and is kept in full.
    """
    template_ranges = [
        tree.blocks
        for tree in page.subtrees
        if tree.scope != ARTICLE and tree.digest in template
    ]
    recurring_ranges = [
        tree.blocks
        for tree in page.subtrees
        if template.get(tree.digest, 0) >= ARTICLE_SHARE
    ]
    flags = zip(
        page.blocks,
        *(
            _count_block_coverage(page, ranges)
            for ranges in (page.furniture, template_ranges, recurring_ranges)
        )
    )
    candidates = [
        (block, is_recurring)
        for block, is_boilerplate, is_template, is_recurring in flags
        if not is_boilerplate
        and (
            block.scope == ARTICLE
            or not (
                is_template or block.link_chars >= MENU_LINK_SHARE * len(block.text)
            )
        )
    ]
    scope = max((block.scope for block, _ in candidates), default=UNMARKED)
    full_text = "\n".join(block.text for block, _ in candidates if block.scope == scope)
    unique_text = "\n".join(
        block.text
        for block, is_recurring in candidates
        if block.scope == scope and not is_recurring
    )
    return unique_text if 2 * len(unique_text) > len(full_text) else full_text


def _count_block_coverage(page: Outline, block_ranges: Iterable[range]) -> list[int]:
    """Count the ranges that cover each block."""
    deltas = [0] * (len(page.blocks) + 1)
    for block_range in block_ranges:
        deltas[block_range.start] += 1
        deltas[block_range.stop] -= 1
    return list(accumulate(deltas[:-1]))


def _compute_fingerprints(page: Outline) -> tuple[int, list[int]]:
    """Return the page's content hash and distinct subtree hashes, skipping subtrees that are entirely boilerplate."""
    content_mask = [
        not coverage for coverage in _count_block_coverage(page, page.furniture)
    ]
    prefix_sums = [0, *accumulate(content_mask)]
    text = "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )
    digests = {
        tree.digest
        for tree in page.subtrees
        if prefix_sums[tree.blocks.stop] > prefix_sums[tree.blocks.start]
    }
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode()), signed=True), list(
        digests
    )
