"""Apply a chat template's state machine to a DataFrame of conversation turns.

No task loads a whole conversation into memory. Turns are streamed in order, and long conversations are split into
chunks (the `stretch` column) that separate tasks format. To find each chunk's start state, a first pass reads only
the roles and computes the chunk's end state for every possible start state. These small tables are then composed.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.chat_template import MARKDOWN_TEMPLATE, ChatTemplate, unescape

TURNS_PER_CHUNK = 256

_TURN_SCHEMA = (
    "conv_id long, position long, role string, segments array<struct<text: string, loss: boolean>>, "
    "in_order boolean, may_end boolean"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "in_order boolean, complete boolean"
)
_BATCH_ROWS = 512


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = MARKDOWN_TEMPLATE,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per turn: `conv_id`, zero-based `position`, `role`, and text `segments` with loss flags.

    `in_order` marks a valid transition, and `may_end` marks a turn that leaves the conversation in a final state.
    Turns are sorted by `turn` (nulls last), with ties broken by role and text. A null role or text is treated as empty,
    duplicate rows stay separate turns, rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    chunk_keys = ["conv_id", "stretch"]
    sort_keys = [*chunk_keys, F.asc_nulls_last("turn"), F.asc_nulls_last("role")]
    chunked_df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv_id"),
        F.coalesce(F.expr(f"turn div {int(stretch_turns)}"), F.lit(2**63 - 1)).alias(
            "stretch"
        ),
        "turn",
        "role",
        "text",
    )

    def compute_chunk_transitions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0, 1)):
            end_states, count = template.states, 0
            for *_, role in group:
                end_states, count = [
                    template.step(state, role or "")[0] for state in end_states
                ], count + 1
            yield *key, count, end_states

    def resolve_start_states(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            state, position = template.start, 0
            for *key, count, end_states in group:
                if position:
                    yield *key, state, position
                state = end_states[template.states.index(state)]
                position = position + count

    def render_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_key, _, state, start_position), group in groupby(
            rows, itemgetter(0, 1, 2, 3)
        ):
            state = template.start if state is None else state
            for position, (*_, role, text) in enumerate(group, start_position or 0):
                segments = template.segments(state, role or "", text or "")
                state, in_order = template.step(state, role or "")
                yield conv_key[
                    "id"
                ], position, role or "", segments, in_order, state in template.final

    key_schema = "conv_id struct<id: long>, stretch long"
    roles_df = (
        chunked_df.drop("text")
        .repartition(*chunk_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("turn")
    )
    transitions_df = _map_partitions(
        roles_df,
        compute_chunk_transitions,
        f"{key_schema}, turns long, exits array<string>",
    )
    by_conversation_df = transitions_df.repartition("conv_id").sortWithinPartitions(
        *chunk_keys
    )
    starts_df = _map_partitions(
        by_conversation_df,
        resolve_start_states,
        f"{key_schema}, state string, first long",
    )
    joined_df = chunked_df.repartition(*chunk_keys).join(
        starts_df.repartition(*chunk_keys), chunk_keys, "left"
    )
    sorted_df = joined_df.sortWithinPartitions(*sort_keys, F.asc_nulls_last("text"))
    return _map_partitions(
        sorted_df.select(*chunk_keys, "state", "first", "role", "text"),
        render_turns,
        _TURN_SCHEMA,
    )


def validate_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return `n_turns`, `first_slip` (first out-of-order position, if any) and `complete` per formatted conversation."""
    return formatted_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_slip"),
        F.max_by("may_end", "position").alias("complete"),
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = MARKDOWN_TEMPLATE
) -> DataFrame:
    """Parse the output of `format_turns` and hash each conversation's turns and the text included in the loss.

    `turns_sha256` covers the role and text of each turn, each followed by a newline. Partial digests cannot be
    merged, so each conversation is streamed through a single task in constant memory.
    """

    def hash_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            chars = 0
            all_in_order = True
            for _, segments, in_order, may_end in group:
                formatted_text = "".join(segment["text"] for segment in segments)
                loss_text = unescape(
                    "".join(segment["text"] for segment in segments if segment["loss"])
                )
                for role, text in template.parse(formatted_text):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                chars = chars + len(formatted_text)
                all_in_order &= in_order
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars, all_in_order, may_end

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return _map_partitions(
        sorted_df.select("conv_id", "segments", "in_order", "may_end"),
        hash_conversations,
        _DIGEST_SCHEMA,
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func`, which consumes and yields row tuples, to each partition."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(process_partition, schema)
