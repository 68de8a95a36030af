"""Keys by which similar sets of shingles find each other; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from innsight.llm.jaccard_join import set_keys, shingle_sets, size_classes
from innsight.llm.near_keys import least_differing, sized_parity


def keys(text, percent=90):
    return set(set_keys(*shingle_sets([text.encode()], 3), percent, size_classes(percent))[0].tolist())


def shingles(text):
    return set(shingle_sets([text.encode()], 3)[0].tolist())


def test_similar_sets_share_a_key():
    rng = random.Random(1)
    similar = 0
    for _ in range(600):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 400))]
        other = list(words)
        for _ in range(rng.randrange(1, 2 + len(words) // 50)):
            at = rng.randrange(len(other))
            other[at:at + 1] = rng.choice([[], ["new", other[at]], [f"v{rng.randrange(99)}"]])
        a, b = " ".join(words), " ".join(other)
        if 100 * len(shingles(a) & shingles(b)) >= 90 * len(shingles(a) | shingles(b)):
            similar += 1
            assert keys(a) & keys(b)
    assert similar > 200


def test_a_common_passage_brings_no_texts_together():
    rng = random.Random(2)
    passage = " ".join(f"common{i}" for i in range(100))
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(30)]
    found = [k for text in texts for k in keys(text)]
    assert len(set(found)) > 0.95 * len(found)


def test_parities_tell_large_sets_apart():
    def bits(tokens):
        size = np.array([len(tokens)])
        return sized_parity(tokens.astype("u8") * np.uint64(0x9E3779B97F4A7C15), size, 2 * size * 20 / 180, 32)

    for size in (100, 6_000, 9_000, 40_000):
        own, similar, other = np.arange(size), np.arange(size // 10, size + size // 12), np.arange(size, 2 * size)
        near, far = least_differing(bits(own) * 2, bits(similar) + bits(other))
        assert near <= size // 10 + size // 12
        assert far > 2 * size * 20 / 180


def test_parities_on_different_numbers_of_bits_compare():
    size = np.array([9_000, 9_300])
    tokens = np.concatenate([np.arange(9_000), np.arange(9_300)]).astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    few, many = sized_parity(tokens, size, np.array([2_000, 2_100]), 32)
    assert len(few) < len(many)
    assert 200 < least_differing([few, many], [many, few])[0] <= 300
