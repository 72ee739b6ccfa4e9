"""Ids put together from words equal those of the tokenizer itself."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skymart.llm.packing import WordEncoder, pack
from skymart.llm.queries import tokenizer_json

SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]
TOKENIZER, ENCODER = Tokenizer.from_str(tokenizer_json()), WordEncoder(tokenizer_json())
PIECES = st.one_of(st.sampled_from([*SPACES, "<|endoftext|>", "'s", "̀", "​", "\x00", "Σ", "İ"]), st.text(max_size=4))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), max_size=4))
def test_ids_of_any_text(texts):
    expected = [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(memoryview(ids).cast("I")) for ids in ENCODER.encode(texts)] == expected


def test_all_kinds_of_white_space_are_packed(spark):
    """Invented texts of short words between random white space."""
    rng = random.Random(2)
    texts = ["".join(rng.choice("abC. é") + rng.choice(SPACES) * rng.randint(0, 2) for _ in range(5000)) for _ in range(4)]
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_json()).collect()
    for k, text in enumerate(texts):
        ids = len(TOKENIZER.encode(text, add_special_tokens=False).ids)
        assert sum(p["length"] for p in pieces if p["doc_id"] == k) == ids + 1


def test_words_are_learnt_once_whatever_mark_follows():
    encoder, texts = WordEncoder(tokenizer_json()), ["Größe, Haus. Haus", None, "Haus! Größe; " + "ab" * 600 + ","]
    expected = [TOKENIZER.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [list(memoryview(ids).cast("I")) for ids in encoder.encode(texts)] == expected
    assert len(encoder.known) == 3 + 4  # words and marks
