"""Tests for SentencePiece encoding: parity with the library's unigram tokenizer, and encode/decode round trips."""

import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import pieces, queries
from roomtide.llm.trie import DoubleArrayTrie
from tests.builders import make_df, values
from tests.llm.corpus import SYLLABLES, make_documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary() -> pieces.Vocabulary:
    return queries.load_vocabulary()


def build_unigram_model(vocabulary: pieces.Vocabulary) -> bytes:
    """Serialize the vocabulary's pieces and scores as a unigram model file with normalization disabled."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    special_pieces = [
        serialize_piece("<unk>", 0, 2),
        serialize_piece("<s>", 0, 3),
        serialize_piece("</s>", 0, 3),
    ]
    special_pieces += [serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    normal_entries = list(
        zip(vocabulary.spellings.to_pylist(), vocabulary.scores, strict=True)
    )[len(special_pieces) :]
    normal_pieces = [
        serialize_piece(text.decode().replace(" ", pieces.SPACE_MARKER), score, 1)
        for text, score in normal_entries
    ]
    return b"".join(
        [
            *special_pieces,
            *normal_pieces,
            b"\x12\x05\x18\x01\x98\x02\x01",
            b"\x1a\x04\x18\x01\x20\x00",
        ]
    )


def test_token_ids_match_sentencepiece(vocabulary, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(vocabulary))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    texts = [prose(seed, 30, lang) for seed in range(20) for lang in SYLLABLES] + [
        "Tokenizing 漢字 🦩\tand\nlines, 42."
    ]
    encoded = pieces.Vocabulary.load(str(tmp_path / "unigram.model")).encode(
        pa.array(texts, pa.binary())
    )
    assert encoded.to_pylist() == reference_tokenizer.encode(texts)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁ab\n<s>")))
def test_encode_decode_round_trip(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.binary()))).to_pylist()
        == texts
    )


@given(st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)), st.text("ab\0ÿ"))
def test_trie_matches_all_keys_at_every_offset(words, text):
    keys = {word.encode("latin-1"): i for i, word in enumerate(words)}
    data = text.encode("latin-1")
    matches = DoubleArrayTrie(keys).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {pair for starts, ids in matches for pair in zip(starts, ids, strict=True)}
    assert actual == {
        (offset, keys[key])
        for key in keys
        for offset in range(len(data))
        if data.startswith(key, offset)
    }


def test_handles_edge_case_documents(vocabulary):
    docs = make_documents(
        [None, "", " ", "the", "the", prose(1, 300_000), "a" * 50_000]
    )
    result = pieces.encode(
        with_conflicting_columns(docs, "token_ids", "n_tokens"), vocabulary
    )
    assert values(result, "round_trip") == [True] * 7
    assert values(
        result.withColumn("text", pieces.decode("token_ids", vocabulary)),
        "doc_id",
        "text",
    ) == values(docs)
    assert values(result, "n_tokens", by="doc_id")[:5] == [0, 0, 1, 1, 1]
    assert pieces.encode(make_documents([]), vocabulary).isEmpty()


def test_decode_skips_control_and_invalid_ids(vocabulary):
    ids_df = make_df(
        "ids array<int>",
        [([1, 272, None, -5, 99_999, int(vocabulary.byte_ids[0xFF]), 2],)],
    )
    assert values(ids_df.select(pieces.decode("ids", vocabulary).alias("text"))) == [
        "the\N{REPLACEMENT CHARACTER}"
    ]
