"""Splitting, hashing and joining words, in pieces of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from plain import blank_words

from tabletext.llm import words as w

TEXTS = st.lists(st.none() | st.text("aB é\n\t", max_size=40), max_size=8)


@pytest.mark.parametrize("piece_bytes", [1, 9, 1 << 18])
@settings(max_examples=60, deadline=None)
@given(texts=TEXTS)
def test_words_are_hashed_and_joined(piece_bytes, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(w, "PIECE_BYTES", piece_bytes)
        words = w.split_words(pa.array(texts, pa.string()), w.BLANK_SEPARATED)
        hashes = w.word_hashes(words).tolist()
        joined = w.joined_words(words, words.rows[:-1], np.diff(words.rows)).to_pylist()
    expected = [blank_words(text) for text in texts]
    assert joined == [" ".join(found) for found in expected]
    flat = [word for found in expected for word in found]
    assert len(hashes) == len(flat)
    assert len(set(zip(flat, hashes, strict=True))) == len(set(flat)) == len(set(hashes))
