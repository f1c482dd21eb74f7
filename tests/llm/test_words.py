from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import slice_by_text_bytes
from quayside.llm.words import Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é \t\n", max_size=40) | st.text("ab", max_size=30)
)


@settings(max_examples=300)
@given(TEXTS_STRATEGY)
def test_splits_on_whitespace_and_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == [
        (text or "").encode().split() for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@settings(max_examples=100)
@given(TEXTS_STRATEGY)
def test_slices_cover_each_text_exactly_once(texts):
    slices = list(slice_by_text_bytes(pa.array(texts, pa.string()), limit=16))
    assert [text for row_slice in slices for text in texts[row_slice]] == texts
    assert all(
        sum(len(text or "") for text in texts[row_slice][:-1]) < 16
        for row_slice in slices
    )
