from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quiver.llm.text import find_words, span_hashes, windows, word_hashes

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t\x0b\x1f\xa0界", max_size=12)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_are_those_of_split(texts):
    w = find_words(pa.array(texts, pa.string()))
    got = [[w.data[a:b].tobytes() for a, b in zip(w.start[i:j], w.end[i:j])] for i, j in zip(w.first[:-1], w.first[1:])]
    assert got == [(t or "").encode().split() for t in texts]


def test_equal_windows_hash_alike_wherever_they_stand():
    w = find_words(pa.array(["x y z q", "a a x y z"]))
    h = word_hashes(w)
    at = windows(w, 3)
    assert at.tolist() == [0, 1, 4, 5, 6]
    values = span_hashes(h, at, at + 3)
    assert values[0] == values[4] and len(np.unique(values)) == 4
