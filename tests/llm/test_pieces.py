import struct
from array import array

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_corpus, table
from threadloom.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    SharedPrefixViterbi,
)
from threadloom.llm.pieces import decode_documents, encode_documents, load_piece_model

# Synthetic unigram vocabulary, with scores chosen to avoid ties between segmentations of a word.
UNIGRAMS = {
    "▁": -3.1,
    "a": -2.3,
    "b": -2.9,
    "c": -4.2,
    "▁a": -3.7,
    "ab": -4.05,
    "bc": -3.33,
}


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


def build_unigram_model():
    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry, 1) for entry in UNIGRAMS.items()),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_word_tokenization_matches_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    viterbi = SharedPrefixViterbi(model)
    words = st.tuples(
        st.integers(0, 20), st.text("aeinrsthe.-=\n\r01é梦\U0001f9f5", max_size=30)
    )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(words.map(lambda word: WORD_BOUNDARY_MARKER * (1 + word[0]) + word[1]))
    )
    def assert_matches_reference(prefixed_words):
        for word, ids in viterbi.encode(set(prefixed_words) - {WORD_BOUNDARY_MARKER}):
            assert list(array("i", ids)) == reference.encode(
                word[1:].replace(WORD_BOUNDARY_MARKER, " ")
            )

    assert_matches_reference()


def test_encodes_and_decodes_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_corpus(),
        (600, "x" * 50_000),
        (601, "  two\0 <s> \U0001f9f5 "),
        (602, f"a{WORD_BOUNDARY_MARKER}b"),
    ]
    reference = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = encode_documents(documents(spark, rows), model)
    expected = [(i, reference.encode(text or ""), i != 602) for i, text in rows]
    assert_same_rows(encoded_df.drop("n_tokens"), expected)
    expected_texts = [
        (i, (text or "").replace(WORD_BOUNDARY_MARKER, " ")) for i, text in rows
    ]
    assert_same_rows(decode_documents(encoded_df, model), expected_texts)


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_unigram_model())
    unigram_model = load_piece_model(spark, str(tmp_path / "unigram.model"))
    reference = SentencePieceProcessor(model_proto=build_unigram_model())
    rows = list(enumerate(["abc  ab abcab a", "cabc ??b", " b "]))
    encoded_df = encode_documents(documents(spark, rows), unigram_model).select(
        "doc_id", "ids"
    )
    assert_same_rows(encoded_df, [(i, reference.encode(text)) for i, text in rows])


def test_decode_handles_missing_special_and_invalid_ids(spark, model):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [None, 10**6]),
        (5, [model.byte_ids[0xFF]]),
    ]
    encoded_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    expected = [(1, ""), (2, ""), (3, ""), (4, "⁇  ⁇ "), (5, "�")]
    assert_same_rows(decode_documents(encoded_df, model), expected)


def test_empty_input_and_unsupported_models(spark, model):
    assert encode_documents(documents(spark, []), model).collect() == []
    assert_same_rows(
        encode_documents(documents(spark, [(1,)]), model), [(1, 0, [], True)]
    )
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(build_unigram_model() + b"\x12\x02\x18\x03")
