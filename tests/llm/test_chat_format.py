"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.chat_format import (
    format_turns,
    compute_round_trip_digests,
    validate_conversations,
)
from martwright.llm.chat_template import MARKDOWN_TEMPLATE, ChatTemplate
from tests.support import to_multiset, frame

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "### ",
    "#",
    " ",
    "</turn>",
    "</tu",
    "<",
    "\\",
    "\\3c;",
    "\n",
    "### User:\n",
    "user",
    ":",
    "é",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)

# Turn formatting is state-dependent: the first user turn has its own opening delimiter.
QUIZ_TEMPLATE = {
    "start": "new",
    "final": ["answered"],
    "controls": ["<<"],
    "stranger": {"opening": "<<other {role}>", "closing": "<<"},
    "moves": [
        {
            "states": ["new"],
            "role": "user",
            "target": "asked",
            "frame": {"opening": "<<first>", "closing": "<<"},
        },
        {
            "states": ["answered"],
            "role": "user",
            "target": "asked",
            "frame": {"opening": "<<next>", "closing": "<<"},
        },
        {
            "states": ["asked"],
            "role": "assistant",
            "target": "answered",
            "frame": {
                "opening": "<<answer>",
                "closing": "<<",
                "learn_text": True,
                "learn_closing": True,
            },
        },
    ],
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    for template in (MARKDOWN_TEMPLATE, ChatTemplate.from_dict(QUIZ_TEMPLATE)):
        rendered = "".join(
            segment.text
            for turn in turns
            for segment in template.segments(template.start, *turn)
        )
        assert list(template.parse(rendered)) == turns
    assert not any(
        control in MARKDOWN_TEMPLATE.escape(text)
        for _, text in turns
        for control in ("### ", "</turn>")
    )


def test_segments_and_loss_mask_depend_on_state(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b<"), (1, 2, "user", None)]
    formatted_df = format_turns(
        frame(spark, SCHEMA, rows),
        ChatTemplate.from_dict(QUIZ_TEMPLATE),
        stretch_turns=1,
    )
    assert [row.segments for row in formatted_df.orderBy("position").collect()] == [
        [("<<first>", False), ("a", False), ("<<", False)],
        [("<<answer>", False), ("b\\3c;", True), ("<<", True)],
        [("<<next>", False), ("", False), ("<<", False)],
    ]


@pytest.mark.parametrize("stretch_turns", [2, 256])
def test_turn_order_validation_is_independent_of_chunk_size(spark, stretch_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "?": None}
    role_sequences = ["suaua", "ua" * 400, "uau", "uaauaua", "aua", "ua?ua", "uasua"]
    rows = [
        (conv_id, turn, roles[role], "")
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role in enumerate(sequence)
    ]
    formatted_df = format_turns(
        frame(spark, SCHEMA, random.Random(1).sample(rows, len(rows))),
        MARKDOWN_TEMPLATE,
        stretch_turns,
    )
    first_invalid_turns = [None, None, None, 2, 0, 2, 2]
    assert to_multiset(validate_conversations(formatted_df)) == to_multiset(
        (n, len(sequence), first_invalid_turns[n], sequence != "uau")
        for n, sequence in enumerate(role_sequences)
    )


def test_edge_case_rows_round_trip_in_order(spark):
    long_text = "### " * 100_000
    ordered_turns = [
        (-5, "user", "a"),
        (1, "assistant", long_text),
        (1, "user", "b"),
        (1, "user", "b"),
        (1, None, None),
    ]
    ordered_turns += [(None, "assistant", "\\é")]
    turns_df = frame(
        spark,
        SCHEMA,
        [(conv_id, *turn) for conv_id in (7, None) for turn in reversed(ordered_turns)],
    )
    digests_df = compute_round_trip_digests(
        format_turns(turns_df.withColumn("state", F.lit(1)))
    ).drop("formatted_chars")
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    expected = (
        6,
        sha256(transcript),
        len(long_text) + 2,
        sha256(long_text + "\\é"),
        False,
        True,
    )
    assert to_multiset(digests_df) == to_multiset([(7, *expected), (None, *expected)])
    assert compute_round_trip_digests(format_turns(turns_df.limit(0))).isEmpty()


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate.from_dict({**QUIZ_TEMPLATE, "controls": ["[["]})
    with pytest.raises(ValueError, match="two moves"):
        ChatTemplate.from_dict({**QUIZ_TEMPLATE, "moves": QUIZ_TEMPLATE["moves"] * 2})
