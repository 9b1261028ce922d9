import random
import tracemalloc

import numpy as np
import pytest

from playhead.llm.arrays import Characters, span_hashes
from tests.llm.corpus import generate_text


@pytest.mark.parametrize("size", [40, 2**19 - 1, 2**19, 2**19 + 1, 3 * 2**19 + 50])
def test_span_hash_is_independent_of_offset(size):
    symbols = np.random.default_rng(size).integers(256, size=size, dtype=np.uint8)
    starts = np.array([0, 7, 2**19 - 9, 2**19, 2**20 - 1, size - 3, size]).clip(0, size)
    ends = np.minimum(starts + 20, size)
    expected = [
        span_hashes(symbols[start:end], np.array([0]), np.array([end - start]))[0]
        for start, end in zip(starts, ends)
    ]
    assert span_hashes(symbols, starts, ends).tolist() == expected
    sliding_hashes = span_hashes(symbols, slice(size - 19), slice(20, None))
    is_full_length = ends - starts == 20
    assert (
        sliding_hashes[starts[is_full_length]].tolist()
        == np.array(expected)[is_full_length].tolist()
    )


def test_long_text_word_hashes_match_short_text_with_bounded_memory():
    short_text = generate_text(random.Random(0), 1000) + " "
    short_hashes, _ = Characters.of([short_text]).word_hashes([3, 5])
    long_text_chars = Characters.of(["", short_text * 600, "!"])
    tracemalloc.start()
    hashes, bounds = long_text_chars.word_hashes([3, 5])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (hashes == np.tile(short_hashes, 600)).all() and bounds.tolist() == [
        0,
        0,
        600_000,
        600_000,
    ]
    assert peak_bytes < 20 * len(long_text_chars.codes)
