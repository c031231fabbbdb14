"""Test priority-queue BPE encoding, and decoding, against the SentencePiece library."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, make_dirty_documents
from wardlens.llm.jobs import PIECE_MODEL
from wardlens.llm.piece_codec import Encoder, PieceCodec, encode_texts
from wardlens.llm.vocabularies import ID_TYPE, tokenizer_file

MODEL_PATH = tokenizer_file(PIECE_MODEL)
CODEC = PieceCodec(Path(MODEL_PATH).read_bytes())
LIBRARY, ENCODER = CODEC.library(), Encoder(CODEC)


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\r.,;▁aeinrst=-é"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(texts):
    packed = ENCODER.encode(texts).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in packed] == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 280)
            | st.integers(0, 31_999)
            | st.just(LIBRARY.piece_to_id("▁"))
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(sequences):
    packed = pa.array([np.array(ids, ID_TYPE).tobytes() for ids in sequences])
    assert CODEC.decode(packed).to_pylist() == [
        LIBRARY.decode(ids) for ids in sequences
    ]


def test_verify_detects_incorrect_merge():
    faulty_codec = PieceCodec(CODEC.serialized)
    faulty_codec.merge = lambda segment: CODEC.merge(segment.replace("k", "c"))
    encoder = Encoder(faulty_codec)
    encoder.encode(["fine", "a kettle"])
    with pytest.raises(ValueError, match="encodes this differently"):
        encoder.verify("fine")


def test_encodes_rows_with_null_or_duplicate_ids(spark):
    assert (
        encode_texts(
            make_dirty_documents(create_documents_df(spark, ["a", None])), MODEL_PATH
        ).count()
        == 6
    )
    assert encode_texts(create_documents_df(spark, []), MODEL_PATH).count() == 0
