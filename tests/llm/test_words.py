"""Hashes of words don't depend on the size of the slice that holds them."""

import pyarrow as pa

from skymart.llm.words import LETTERS, SLICE_BYTES, Words


def test_long_texts_leave_no_large_tables_behind():
    text = "alpha beta gamma "
    many = Words(pa.array([text * (SLICE_BYTES // len(text) + 2)]), LETTERS)
    assert set(many.hashes.tolist()) == set(Words(pa.array([text]), LETTERS).hashes.tolist())
    assert len(Words._powers) <= SLICE_BYTES + 1
