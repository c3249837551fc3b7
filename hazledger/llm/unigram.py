"""SentencePiece encoding and decoding, using Unigram Viterbi search (Kudo, 2018).

A double-array trie finds every piece that occurs in a text, and the encoding is the path with the highest total log
score. Ties are broken in favour of the longer last piece. An out-of-vocabulary character falls back to one piece
per UTF-8 byte, or to the unknown piece if the model has no byte pieces.

Unigram model files provide log scores directly. BPE files contain merge ranks, from which log scores are derived
using Zipf's law. The resulting ids decode to the same text with any decoder, but can differ from those produced by
the BPE merge algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hazledger.llm.arrays import (
    split_batches,
    strings_to_buffers,
    dictionary_encode_lists,
    expand_codes,
    get_list_offsets,
    build_list_array,
    lengths_to_offsets,
    split_before_spaces,
)
from hazledger.llm.documents import document_id, sanitize_text
from hazledger.llm.double_array import NONE, DoubleArrayTrie

# The symbol SentencePiece uses to represent a space in a piece.
SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
# Bytes of distinct words to search per chunk, which limits the size of the lattice in memory.
LATTICE_BYTES = 2**18


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary prepared for Viterbi search.

    The trie stores spaces in place of space markers, so a literal marker in the input text is preserved.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    # The bytes that each id decodes to.
    surfaces: pa.BinaryArray
    unknown_id: int
    # The piece id for each byte value, or None if byte fallback is disabled.
    byte_ids: np.ndarray | None
    adds_prefix: bool
    spans_words: bool
    # The serialised model, or None if it has no normalisation rules that modify text.
    rules: bytes | None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as piece ids. Unless pieces span words, each distinct word is encoded only once."""
        texts = self._normalized(texts.cast(pa.string()))
        words = (
            build_list_array(np.arange(len(texts) + 1), texts)
            if self.spans_words
            else split_before_spaces(texts)
        )
        codes, distinct_words = dictionary_encode_lists(words)
        chunks = split_batches(
            [pa.record_batch({"word": distinct_words})], "word", LATTICE_BYTES
        )
        encoded_chunks = [self._search(chunk["word"]) for chunk in chunks]
        return (
            expand_codes(codes, pa.concat_arrays(encoded_chunks))
            if encoded_chunks
            else codes
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Control pieces are dropped, and invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.scores)), flat_ids, self.unknown_id
        )
        offsets, data = strings_to_buffers(self.surfaces.take(flat_ids))
        text_offsets = offsets[get_list_offsets(ids)]
        prefix = b" " * self.adds_prefix
        texts = (
            data[start:stop].tobytes().removeprefix(prefix)
            for start, stop in zip(text_offsets, text_offsets[1:])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.rules)

    def _normalized(self, texts: pa.StringArray) -> pa.StringArray:
        if self.rules:
            normalized = [
                self._normalizer.normalize(text) for text in texts.to_pylist()
            ]
            return pc.replace_substring(
                pa.array(normalized, pa.string()), SPACE_MARKER, " "
            )
        prefixed = pc.binary_join_element_wise("", texts, " " * self.adds_prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _search(self, words: pa.StringArray) -> pa.ListArray:
        offsets, data = strings_to_buffers(words)
        starts, ends, ids = self._lattice(offsets, data)
        path = _find_viterbi_path(starts, ends, self.scores[ids], len(data))
        starts, ids = starts[path], ids[path]
        is_unknown = ids == self.unknown_id
        if self.byte_ids is None:
            # Collapse consecutive unknown characters into a single piece.
            is_continuation = (
                is_unknown & np.roll(is_unknown, 1) & ~np.isin(starts, offsets)
            )
            starts = starts[~is_continuation]
            ids = ids[~is_continuation]
        elif is_unknown.any():
            id_by_offset = np.where(
                np.repeat(is_unknown, ends[path] - starts), self.byte_ids[data], NONE
            )
            id_by_offset[starts[~is_unknown]] = ids[~is_unknown]
            starts = np.flatnonzero(id_by_offset != NONE)
            ids = id_by_offset[starts]
        return build_list_array(np.searchsorted(starts, offsets), ids.astype(np.int32))

    def _lattice(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the start, end and id of every piece within a word. Unmatched characters get the unknown piece."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        piece_edges = self.trie.prefixes(
            data, char_starts, np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        )
        unmatched_ends = np.zeros(len(data), np.int32)
        unmatched_ends[char_starts] = np.append(char_starts[1:], len(data))
        starts, ends, _ = piece_edges
        unmatched_ends[starts[ends == unmatched_ends[starts]]] = 0
        unmatched_starts = np.flatnonzero(unmatched_ends).astype(np.int32)
        unknown_edges = np.stack(
            [
                unmatched_starts,
                unmatched_ends[unmatched_starts],
                np.full_like(unmatched_starts, self.unknown_id),
            ]
        )
        return np.concatenate([piece_edges, unknown_edges], axis=1)


def _find_viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the Viterbi path through a lattice of `n_bytes` bytes, as edge indices in text order.

    Every path goes through the positions that no edge crosses, so they split the lattice into independent segments.
    The search is vectorised across segments, with one iteration per offset from the segment start.
    """
    crossing_counts = np.cumsum(
        np.bincount(starts + 1, minlength=n_bytes + 1)
        - np.bincount(ends, minlength=n_bytes + 1)
    )
    is_boundary = crossing_counts == 0
    positions = np.arange(n_bytes + 1, dtype=np.int32)
    distance = (positions - np.maximum.accumulate(np.where(is_boundary, positions, 0)))[
        starts
    ]
    edges_by_distance = np.argsort(
        distance.astype(np.min_scalar_type(distance.max())), kind="stable"
    )
    step_offsets = np.unique(lengths_to_offsets(np.bincount(distance))).tolist()

    best_scores = np.full(n_bytes + 1, -np.inf)
    backpointers = np.zeros(n_bytes + 1, np.int64)
    for start, stop in zip(step_offsets, step_offsets[1:]):
        edges = edges_by_distance[start:stop]
        edge_ends = ends[edges]
        path_scores = scores[edges] + (best_scores[starts[edges]] if start else 0.0)
        is_better = path_scores > best_scores[edge_ends]
        improved_ends = edge_ends[is_better]
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_scores[is_better],
            edges[is_better],
        )

    on_path = np.zeros(n_bytes + 1, bool)
    cursors = np.flatnonzero(is_boundary)[1:]
    while len(cursors):
        on_path[cursors] = True
        cursors = starts[backpointers[cursors]]
        cursors = cursors[~is_boundary[cursors]]
    return backpointers[on_path]


def load_model(path: str) -> UnigramModel:
    """Read a SentencePiece model file."""
    model_bytes = Path(path).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    piece_proto = ModelProto.SentencePiece
    if proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(
            "models that put the white space marker at the end of a piece are not supported"
        )
    piece_types = np.array([piece.type for piece in proto.pieces])
    surfaces = [
        piece.piece.replace(SPACE_MARKER, " ").encode() for piece in proto.pieces
    ]
    (unknown_id,) = np.flatnonzero(piece_types == piece_proto.UNKNOWN).tolist()
    piece_to_id = {
        surfaces[i]: i
        for i in np.flatnonzero(
            (piece_types == piece_proto.NORMAL)
            | (piece_types == piece_proto.USER_DEFINED)
        )
    }

    scores = np.array([piece.score for piece in proto.pieces])
    is_normal = piece_types == piece_proto.NORMAL
    if proto.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        zipf_weights = 1 / np.arange(1, is_normal.sum() + 1)
        scores[is_normal] = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
    scores[piece_types == piece_proto.USER_DEFINED] = 0.0
    scores[unknown_id] = scores[is_normal].min() - UNKNOWN_PENALTY

    byte_ids = np.full(256, NONE, np.int32)
    for i in np.flatnonzero(piece_types == piece_proto.BYTE):
        surfaces[i] = bytes.fromhex(proto.pieces[i].piece[3:5])
        byte_ids[ord(surfaces[i])] = i
    for i in np.flatnonzero(piece_types == piece_proto.CONTROL):
        surfaces[i] = b""
    surfaces[unknown_id] = proto.trainer_spec.unk_surface.encode()

    normalizer = proto.normalizer_spec
    return UnigramModel(
        trie=DoubleArrayTrie.build(piece_to_id),
        scores=scores,
        surfaces=pa.array(surfaces, pa.binary()),
        unknown_id=unknown_id,
        byte_ids=byte_ids if proto.trainer_spec.byte_fallback else None,
        adds_prefix=normalizer.add_dummy_prefix,
        spans_words=any(b" " in piece.lstrip(b" ") for piece in piece_to_id),
        rules=(
            model_bytes
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
    )


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the input) for each row.

    Null and empty texts have no ids. With byte fallback and no normalisation rules, encoding is lossless.
    """
    texts_df = docs.select(document_id(), sanitize_text().alias("text"))
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return texts_df.mapInArrow(partial(_encode_batches, model), schema)


def decode_documents(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode `token_ids` and return `doc_id` and `text` for each row.

    A null list is treated as empty. Null and out-of-range ids decode as the unknown piece.
    """
    ids = coalesce(
        col("token_ids").cast("array<int>"), array().cast("array<int>")
    ).alias("token_ids")
    return encoded_df.select(document_id(), ids).mapInArrow(
        partial(_decode_batches, model), "doc_id long, text string"
    )


def _encode_batches(
    model: UnigramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        ids = model.encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(model.decode(ids), chunk["text"]),
            }
        )


def _decode_batches(
    model: UnigramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "token_ids"):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": model.decode(chunk["token_ids"])}
        )
