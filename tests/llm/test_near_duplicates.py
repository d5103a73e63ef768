"""Candidates for near-duplicates: sets that link are never parted, and unrelated ones seldom meet."""

import numpy as np
import pytest

from gavel.llm.near_duplicates import equal_parts, linked_groups, sketch, sketched_groups


def random_set(seed: int, size: int) -> np.ndarray:
    return np.unique(np.random.default_rng(seed).integers(-(1 << 63), 1 << 63, size))


@pytest.mark.parametrize("percent", [80, 90])
def test_one_common_phrase_makes_no_candidates(percent):
    for size in range(300, 3000, 100):
        assert equal_parts(random_set(size, size), percent)[1] > 1


def test_sketches_part_unrelated_sets_and_keep_links():
    sets = []
    for seed in range(40):
        one = random_set(seed, 200 + 40 * seed)
        sets += [one, one[len(one) // 6 :]]  # five sixths in common
    sets.append(np.empty(0, np.int64))
    expected = linked_groups(sets, 80)
    assert (expected == [i // 2 * 2 for i in range(81)]).all()
    assert (sketched_groups([sketch(s) for s in sets], 80) == expected).all()
