"""Segment words into pieces using joins and higher-order functions.

Every substring up to the maximum piece length is joined to the piece table. The matches form the edges of the
word's lattice. A Viterbi forward pass folds over the edges by end position and keeps one cell per position, holding
the last edge of the best path to it. A second fold backtracks through those cells from the end.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and cannot be meaningfully
summed, so each edge is instead validated against a preceding cell (`piece_model.build_merge_rules`), and the longest
valid edge is selected. In both cases the path matches SentencePiece's segmentation.
"""

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import piece_model
from martwright.llm.piece_model import PieceModel

# Words up to this many bytes are used as join keys without hashing.
SHORT_WORD_BYTES = 48

_FOLD_BLOCK = 256

FoldStep = Callable[[Column, Column], Column]


def word_key(word: Column) -> Column:
    """Return the join key for a word. Long words are hashed to avoid copying them into every edge."""
    return F.when(F.octet_length(word) <= SHORT_WORD_BYTES, word).otherwise(
        F.sha2(word, 256)
    )


def segment(
    distinct_words: DataFrame, model: PieceModel, num_partitions: int
) -> DataFrame:
    """Return the `key` and piece `ids` of each `word`. Out-of-vocabulary characters are encoded as `~code point`."""
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    piece_table = piece_model.build_merge_rules(model) if model.is_bpe else model.pieces
    pieces = distinct_words.sparkSession.createDataFrame(piece_table)
    # Partition by key before exploding so that the edges can be regrouped without another shuffle.
    keyed = distinct_words.select(
        word_key(F.col("word")).alias("key"), "word"
    ).repartition(num_partitions, "key")
    lookaheads = F.regexp_extract_all(
        "word", F.lit(f"(?s)(?=(.{{1,{max_piece_length}}})).")
    )
    starts = keyed.sortWithinPartitions("key").select(
        "key", F.posexplode(lookaheads).alias("start", "ahead")
    )
    spans = starts.withColumn(
        "chars", F.explode(F.sequence(F.lit(1), F.length("ahead")))
    )
    substrings = spans.withColumn("piece", F.left("ahead", "chars"))
    matched = substrings.join(F.broadcast(pieces), "piece", "left").where(
        F.isnotnull("id") | (F.col("chars") == 1)
    )

    piece_id = F.coalesce("id", F.bitwise_not(F.ascii("piece")))
    edge_cols = [
        (F.col("start") + F.col("chars")).alias("end"),
        "start",
        piece_id.alias("id"),
    ]
    if model.is_bpe:
        edge = F.struct(*edge_cols, "node", "right_chars", "first_node", "end_node")
        step = _merge_step
    else:
        score = F.coalesce("score", F.lit(model.unknown_score()).cast("float"))
        edge = F.struct(*edge_cols, score.alias("score"))
        step = _viterbi_step
    lattices = matched.groupBy("key").agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )

    fields = lattices.schema["edges"].dataType.elementType.fields
    initial_cells = F.array(
        F.struct(*[F.lit(0).cast(field.dataType).alias(field.name) for field in fields])
    )
    cells = lattices.select(
        "key",
        _fold(F.col("edges"), initial_cells, step, max_piece_length + 1).alias("cells"),
    )
    path = _fold(F.reverse("cells"), F.slice("cells", -1, 1), _backtrack_step, 1)
    return cells.select("key", F.reverse(path["id"]).alias("ids"))


def _cell_at(cells: Column, position: Column) -> Column:
    return F.element_at(cells, position - F.element_at(cells, -1)["end"] - 1)


def _viterbi_step(cells: Column, edge: Column) -> Column:
    """Append a cell for the edge's end position, or replace the existing cell if the total score is higher."""
    last_cell = F.element_at(cells, -1)
    score = _cell_at(cells, edge["start"])["score"] + edge["score"]
    cell = F.array(edge.withField("score", score))
    appended = F.concat(cells, cell)
    replaced = F.concat(F.slice(cells, 1, F.size(cells) - 1), cell)
    return (
        F.when(last_cell["end"] < edge["end"], appended)
        .when(score > last_cell["score"], replaced)
        .otherwise(cells)
    )


def _merge_step(cells: Column, edge: Column) -> Column:
    """Keep the first valid BPE edge per end position. Longer edges come first; single characters are always valid."""
    prev_node = _cell_at(cells, edge["end"] - edge["right_chars"])["node"]
    is_valid = F.isnull(edge["right_chars"]) | (
        (prev_node >= edge["first_node"]) & (prev_node < edge["end_node"])
    )
    is_new_position = F.element_at(cells, -1)["end"] < edge["end"]
    return F.when(is_new_position & is_valid, F.concat(cells, F.array(edge))).otherwise(
        cells
    )


def _backtrack_step(path: Column, cell: Column) -> Column:
    is_on_path = (cell["end"] == F.element_at(path, -1)["start"]) & (cell["end"] > 0)
    return F.when(is_on_path, F.concat(path, F.array(cell))).otherwise(path)


def _fold(items: Column, initial: Column, step: FoldStep, lookback: int) -> Column:
    """Run `aggregate` with a step that grows an array and reads only its last `lookback` elements.

    Appending to an array copies it. To avoid quadratic cost on very long words, items are folded in blocks, and only
    the last `lookback` elements are carried into the next block's accumulator.
    """

    def fold_block(chunks: Column, start: Column) -> Column:
        current = F.element_at(chunks, -1)
        num_finalised = F.greatest(F.size(current) - lookback, F.lit(0))
        folded = F.aggregate(
            F.slice(items, start, _FOLD_BLOCK),
            F.slice(current, num_finalised + 1, lookback),
            step,
        )
        return F.concat(
            F.slice(chunks, 1, F.size(chunks) - 1),
            F.array(F.slice(current, 1, num_finalised), folded),
        )

    block_results = F.aggregate(
        F.sequence(F.lit(1), F.size(items), F.lit(_FOLD_BLOCK)),
        F.array(initial),
        fold_block,
    )
    return F.when(
        F.size(items) <= _FOLD_BLOCK, F.aggregate(items, initial, step)
    ).otherwise(F.flatten(block_results))
