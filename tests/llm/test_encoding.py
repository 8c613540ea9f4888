"""Words are encoded in steps of bounded size."""

import numpy as np
import pyarrow as pa

from clicktrail.llm.encoding import Known


def test_new_words_reach_the_tokenizer_in_small_steps():
    sizes = []

    def encode(words):
        sizes.append(sum(map(len, words.to_pylist())))
        return np.array([int(w) for w in words.to_pylist()], "<u4"), np.ones(len(words), np.int64)

    known, words = Known(encode), pa.array([str(i) for i in range(1_000_000, 1_200_000)])
    assert known.places(words).tolist() == list(range(200_000))
    assert known.ids.tolist() == list(range(1_000_000, 1_200_000)) and len(known.sizes) == 200_000
    assert sum(sizes) == 1_400_000 and max(sizes) <= 250_000
