"""Parse a SentencePiece model into lookup tables for Spark: its vocabulary and the boundaries no piece can span."""

from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from martwright.llm.words import Ragged, sizes_to_offsets

# SentencePiece's space marker, and the penalty it subtracts from the minimum piece score for unknown characters.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float32()}
)


class PieceModel(NamedTuple):
    """A parsed SentencePiece model.

    `pieces` holds the `piece`, `id` and `score` of each NORMAL piece. `surfaces` maps every id to its decoded bytes.
    """

    is_bpe: bool
    pieces: pa.Table
    surfaces: pa.Array
    byte_ids: np.ndarray | None
    unknown_id: int
    adds_space: bool
    normalizer: bytes | None
    can_cut: np.ndarray

    def unknown_score(self) -> float:
        return pc.min(self.pieces["score"]).as_py() - _UNKNOWN_PENALTY

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts into independently encodable words. Return the words and per-text offsets.

        Texts are split between any two characters whose adjoining bytes are never adjacent within a piece.
        """
        normalised = self._normalised(texts.cast(pa.large_string()).fill_null(""))
        text_offsets = sizes_to_offsets(pc.binary_length(normalised).to_numpy())
        data = b"".join([*normalised.cast(pa.large_binary()).to_pylist(), bytes(8)])
        is_boundary = np.ones(text_offsets[-1] + 1, bool)
        is_boundary[1:] = self.can_cut[
            np.ndarray(text_offsets[-1], "<u2", data, strides=(1,))
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def spell_unknowns(self, ids: Ragged) -> Ragged:
        """Replace each `~code point` placeholder with its byte fallback ids.

        If the model has no byte fallback, collapse each run of placeholders into a single unknown id.
        """
        is_unknown = ids.values < 0
        if self.byte_ids is None:
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[ids.offsets] = False
            resolved_ids = Ragged(
                np.where(is_unknown, np.int32(self.unknown_id), ids.values), ids.offsets
            )
            return resolved_ids.where(~(is_unknown & follows_unknown[:-1]))
        unknown_positions = np.flatnonzero(is_unknown)
        code_points = ~ids.values[unknown_positions]
        insert_positions = np.repeat(
            unknown_positions,
            np.searchsorted([0x80, 0x800, 0x10000], code_points, "right"),
        )
        resolved_ids = np.insert(ids.values, insert_positions, -1)
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        resolved_ids[resolved_ids < 0] = self.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return Ragged(
            resolved_ids, ids.offsets + np.searchsorted(insert_positions, ids.offsets)
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normalizer
            )
            texts = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()],
                pa.large_string(),
            )
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARKER, " ")


def load(spark: SparkSession, path: str) -> PieceModel:
    """Load a SentencePiece model from any path that Spark can read."""
    return parse(bytes(spark.read.format("binaryFile").load(path).first().content))


def parse(serialized: bytes) -> PieceModel:
    """Parse a unigram or BPE model. User-defined symbols and `treat_whitespace_as_suffix` are not supported."""
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    norm_spec = proto.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only unigram and BPE models that put the space before a word are supported."
        )
    normal_pieces = []
    surfaces = []
    byte_ids = np.zeros(256, np.int32)
    unknown_id = 0
    for piece_id, entry in enumerate(proto.pieces):
        text = entry.piece.replace(_SPACE_MARKER, " ")
        match entry.type:
            case piece_types.NORMAL:
                normal_pieces.append(
                    {"piece": text, "id": piece_id, "score": entry.score}
                )
                surfaces.append(text.encode())
            case piece_types.BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            case piece_types.UNKNOWN:
                unknown_id = piece_id
                surfaces.append(trainer_spec.unk_surface.encode())
            case piece_types.CONTROL:
                surfaces.append(b"")
            case _:
                raise ValueError(
                    f"The symbol {entry.piece!r} is of a kind that is not supported."
                )
    can_split = np.ones((256, 256), bool)
    can_split[0x80:0xC0] = False
    for left, right in {
        pair for row in normal_pieces for pair in pairwise(row["piece"].encode())
    }:
        can_split[right, left] = False
    return PieceModel(
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        pieces=pa.Table.from_pylist(normal_pieces, _PIECE_SCHEMA),
        surfaces=pa.array(surfaces, pa.large_binary()),
        byte_ids=byte_ids if trainer_spec.byte_fallback else None,
        unknown_id=unknown_id,
        adds_space=norm_spec.add_dummy_prefix,
        normalizer=(
            serialized
            if norm_spec.precompiled_charsmap or norm_spec.remove_extra_whitespaces
            else None
        ),
        can_cut=can_split.ravel(),
    )


def build_merge_rules(model: PieceModel) -> pa.Table:
    """Build a table of BPE pieces, each with the condition under which merging by score produces it.

    A piece is merged from a left part and a right part of `right_chars` characters. The merge applies at the end of a
    text if and only if the text before the right part ends in the left part, or in a piece that absorbs the left part
    in a later merge. `node` is a piece's preorder index in a depth-first traversal from each right part to the pieces
    built from it, latest merge first. The pieces that allow a merge then form the range [`first_node`, `end_node`).
    """
    vocab = model.pieces.to_pydict()
    ids = dict(zip(vocab["piece"], vocab["id"]))
    scores = dict(zip(vocab["piece"], vocab["score"]))
    merges = {
        piece: merge for piece in scores if (merge := _find_last_merge(piece, scores))
    }
    children = defaultdict(list)
    for piece, (_, right, min_score) in sorted(
        merges.items(), key=lambda entry: entry[1][2]
    ):
        children[right].append((min_score, piece))
    nodes, subtree_ends = {}, {}

    def visit(piece: str) -> None:
        nodes[piece] = len(nodes)
        for _, child in children[piece]:
            visit(child)
        subtree_ends[piece] = len(nodes)

    for character in sorted(set("".join(scores))):
        visit(character)

    def build_rule(piece: str) -> tuple:
        if piece not in merges:
            return piece, ids.get(piece, ~ord(piece)), nodes[piece], None, None, None
        left, right, min_score = merges[piece]
        competing_merges = children[left]
        cutoff = bisect_left(competing_merges, min_score, key=lambda entry: entry[0])
        end_node = (
            nodes[competing_merges[cutoff][1]]
            if cutoff < len(competing_merges)
            else subtree_ends[left]
        )
        return piece, ids[piece], nodes[piece], len(right), nodes[left], end_node

    int_fields = [
        (name, pa.int32())
        for name in ("id", "node", "right_chars", "first_node", "end_node")
    ]
    return pa.Table.from_struct_array(
        pa.array(
            map(build_rule, nodes), pa.struct([("piece", pa.string()), *int_fields])
        )
    )


def _find_last_merge(
    piece: str, scores: dict[str, float]
) -> tuple[str, str, float] | None:
    """Return the final merge's two parts and the minimum score over all merges, or None if `piece` is unreachable."""
    parts, min_score = list(piece), float("inf")
    while candidates := [
        (-scores[pair], i)
        for i, pair in enumerate(map("".join, pairwise(parts)))
        if pair in scores
    ]:
        cost, i = min(candidates)
        min_score = min(min_score, -cost)
        if len(parts) == 2:
            return parts[0], parts[1], min_score
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return None
