"""SentencePiece tokenisation using unigram Viterbi search (Kudo, 2018), with byte fallback and lossless decoding."""

from collections.abc import Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import iter_batch_slices
from roomtide.llm.frames import with_struct_fields
from roomtide.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
# Log-score penalty for a character encoded with byte fallback, relative to the rarest piece.
FALLBACK_PENALTY = 10.0
SLICE_BYTES = 1 << 20


class Vocabulary:
    """A tokeniser vocabulary built from ``pieces`` (id to piece and log score) and the 256 byte fallback ids."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        bytes_by_id = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for token_id, (piece, _) in pieces.items()
        }
        self.trie = DoubleArrayTrie(
            {piece: token_id for token_id, piece in bytes_by_id.items()}
        )
        self.byte_ids = np.array(byte_ids, np.int32)

        # Text can safely be split between two characters that are not adjacent in any piece.
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for piece in bytes_by_id.values():
            self.joinable[list(piece[:-1]), list(piece[1:])] = True

        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.scores = np.zeros(len(self.spellings))
        self.scores[list(pieces)] = [score for _, score in pieces.values()]
        self.scores[np.delete(self.byte_ids, slice(0x80, 0xC0))] = (
            self.scores.min() - FALLBACK_PENALTY
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the vocabulary from a SentencePiece model file, which must have byte fallback enabled.

        Unigram model scores are log probabilities. BPE model scores are negated merge ranks, which order the pieces
        by frequency, so they are converted to log probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            frequencies = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(frequencies / frequencies.sum())
        return cls(
            {
                token_id: (model.id_to_piece(token_id), score)
                for token_id, score in zip(ids, scores, strict=True)
            },
            byte_ids,
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode texts by splitting at boundaries no piece can span and running Viterbi once per distinct segment."""
        prefixed_texts = [b" " + text if text else b"" for text in texts.to_pylist()]
        text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(segment_offsets) - 1,
            [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)],
        )
        distinct_segments = segments.dictionary_encode()
        encoded = self._viterbi(distinct_segments.dictionary).take(
            distinct_segments.indices
        )
        token_offsets = encoded.offsets.take(
            np.searchsorted(segment_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(
            token_offsets, encoded.values, mask=texts.is_null()
        )

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        ids = encoded.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))),
            ids,
            None,
        )
        offsets = pc.subtract(encoded.offsets, encoded.offsets[0])
        token_bytes = pa.ListArray.from_arrays(
            offsets,
            self.spellings.take(valid_ids).fill_null(b""),
            mask=encoded.is_null(),
        )
        texts = (text.as_py() for text in pc.binary_join(token_bytes, b""))
        return pa.array(
            (
                text and text.removeprefix(b" ").decode(errors="replace")
                for text in texts
            ),
            pa.string(),
        )

    def _lattice(
        self, text: np.ndarray, segment_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and ids of all matching pieces, with byte fallback where no 1-byte piece matches."""
        matches = list(self.trie.matches(text, segment_ends))
        fallback_starts = np.arange(len(text), dtype=np.int32)
        if matches:
            fallback_starts = np.delete(fallback_starts, matches[0][0])
        starts, ids = zip(
            *matches,
            (fallback_starts, self.byte_ids[text[fallback_starts]]),
            strict=True,
        )
        return np.concatenate(starts), np.concatenate(ids)

    def _viterbi(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Return each segment's highest-scoring token ids. Vectorised across segments, advancing one byte per step."""
        sizes = pc.binary_length(segments).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        text = np.frombuffer(
            b"".join(segments.to_numpy(zero_copy_only=False)), np.uint8
        )
        pos_in_segment = np.arange(len(text)) - np.repeat(offsets[:-1], sizes)
        starts, ids = self._lattice(text, np.repeat(offsets[1:], sizes))
        order = np.argsort(pos_in_segment[starts], kind="stable")
        starts, ids = starts[order], ids[order]
        ends = starts + self.lengths[ids]
        scores = self.scores[ids]

        best_scores = np.full(len(text) + 1, -np.inf)
        best_ids = np.zeros(len(text) + 1, np.int32)
        edge_start = 0
        for edge_stop in np.cumsum(np.bincount(pos_in_segment[starts])):
            edges = slice(edge_start, edge_stop)
            end_positions = ends[edge_start:edge_stop]
            path_scores = scores[edges] + (
                best_scores[starts[edges]] if edge_start else 0
            )
            improved = path_scores > best_scores[end_positions]
            (
                best_scores[end_positions[improved]],
                best_ids[end_positions[improved]],
                edge_start,
            ) = (path_scores[improved], ids[edges][improved], edge_stop)

        is_token_end = np.zeros(len(text) + 1, bool)
        positions = offsets[1:]
        segment_starts = offsets[:-1]
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.lengths[best_ids[positions]]
            positions, segment_starts = (
                positions[positions > segment_starts],
                segment_starts[positions > segment_starts],
            )
        return pa.ListArray.from_arrays(
            np.cumsum(is_token_end, dtype=np.int32)[offsets], best_ids[is_token_end]
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise ``text`` without truncation, adding the most probable ``token_ids``, ``n_tokens`` and ``round_trip``.

    Text is not normalised. A leading space is added so that the first word is tokenised like any other.
    Out-of-vocabulary characters and literal space markers use byte fallback, so decoding restores any valid text
    exactly. ``round_trip`` verifies this by decoding the ids and comparing the result with the input.

    Ties are broken in favour of the longer final piece. Empty text produces an empty array, and null text produces
    null ids and a token count of 0. Rows are encoded independently, other columns are preserved, and empty input
    produces empty output.
    """

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        round_trip_ok = pc.equal(
            vocabulary.decode(ids).cast(texts.type), texts
        ).fill_null(True)
        token_counts = ids.value_lengths().fill_null(0).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [ids, token_counts, round_trip_ok], ["token_ids", "n_tokens", "round_trip"]
        )

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_slice(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, SLICE_BYTES)
            ]
        )

    return with_struct_fields(docs, encode_udf(F.col("text").cast("binary")))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, restoring spaces, joining fallback bytes and removing the leading space.

    Control, unknown and null ids are skipped. Invalid UTF-8 is replaced with U+FFFD. Null input returns null.
    """

    @F.arrow_udf("string")
    def decode_udf(encoded: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                vocabulary.decode(encoded[batch_slice])
                for batch_slice in iter_batch_slices(encoded, SLICE_BYTES // 4)
            ]
        )

    return decode_udf(token_ids)
