import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from martwright.llm import piece_coding, piece_lattice, piece_model, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import to_multiset, frame, get_physical_plan


@pytest.fixture(scope="module")
def serialized():
    return (Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL).read_bytes()


def generate_edge_case_texts(model_bytes):
    """Generate texts with concatenated random pieces, repeated characters, unknown characters and one very long word."""
    rng = random.Random(1)
    pieces = piece_model.parse(model_bytes).pieces["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    texts += [
        "".join(rng.choices("  aelst.-=*\r\n\U0001f9ecก", k=80)) for _ in range(300)
    ]
    texts += [char * size + "x" for char in " .-=a0\r" for size in range(1, 40)]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        "<s> </s> <0x41> <unk>",
        "".join(rng.choices("aeinrst", k=60_000)),
    ]


def make_model_variant(
    model_bytes, kind=TrainerSpec.BPE, byte_fallback=True, tidy_spaces=False
):
    proto = ModelProto.FromString(model_bytes)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        kind,
        byte_fallback,
    )
    proto.normalizer_spec.remove_extra_whitespaces = tidy_spaces
    rng = random.Random(2)
    for piece in proto.pieces:
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
        if piece.type == piece.NORMAL and kind == TrainerSpec.UNIGRAM:
            piece.score = -rng.randrange(16, 64) / 4
    return proto.SerializeToString()


@pytest.mark.parametrize(
    ("changes", "broadcast_words"),
    [
        ({}, 1 << 20),
        ({}, 0),
        ({"kind": TrainerSpec.UNIGRAM}, 50),
        (
            {"kind": TrainerSpec.UNIGRAM, "byte_fallback": False, "tidy_spaces": True},
            1 << 20,
        ),
    ],
)
def test_encode_and_decode_match_sentencepiece(
    spark, serialized, changes, broadcast_words
):
    texts = generate_edge_case_texts(serialized)
    variant_bytes = make_model_variant(serialized, **changes)
    model = piece_model.parse(variant_bytes)
    reference = SentencePieceProcessor(model_proto=variant_bytes)
    encoded_df = piece_coding.encode(
        make_documents_df(spark, texts), model, broadcast_words
    )
    rows = (
        encoded_df.withColumn("decoded", piece_coding.decode(F.col("ids"), model))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == [reference.encode(text or "") for text in texts]
    expected = (
        [reference.decode(row.ids) for row in rows]
        if "tidy_spaces" in changes
        else [text or "" for text in texts]
    )
    assert [row.decoded for row in rows] == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, serialized, nothing_is_small
):
    rows = [
        (1, "the cat"),
        (1, "the cat"),
        (1, "a dog"),
        (None, "the ▁end"),
        (None, None),
    ]
    docs_df = frame(spark, "doc_id bigint, text string", rows).withColumns(
        {"ids": F.lit("x"), "row": F.lit(3)}
    )
    encoded_df = piece_coding.encode(
        docs_df, piece_model.parse(serialized), broadcast_words=1
    )
    reference = SentencePieceProcessor(model_proto=serialized)
    assert to_multiset(
        (doc_id, *ids, row) for doc_id, ids, row in encoded_df.collect()
    ) == to_multiset(
        (doc_id, *reference.encode(text or ""), 3) for doc_id, text in rows
    )


def test_decodes_edge_case_token_ids(spark, serialized):
    ids_df = spark.sql(
        "VALUES (0, NULL), (1, array()), (2, array(1, 272, NULL, 2)), (3, array(258)) AS t(n, ids)"
    )
    decoded_df = ids_df.select(
        "n", piece_coding.decode(F.col("ids"), piece_model.parse(serialized))
    )
    assert to_multiset(decoded_df) == to_multiset(enumerate(["", "", "the", "�"]))


def test_lattice_edges_are_joined_and_grouped_without_extra_shuffle(spark, serialized):
    plan = get_physical_plan(
        piece_lattice.segment(
            frame(spark, "word string", [("cat",)]), piece_model.parse(serialized), 4
        )
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "BroadcastHashJoin" in plan
        and "Python" not in plan
    )
