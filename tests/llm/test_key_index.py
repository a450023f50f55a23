"""Tests for the vectorised hash table, using a dict as the reference."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pumpledger.llm.key_index import KeyIndex

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


def assert_lookup_matches_dict(keys: list[int], extra_keys: list[int]) -> None:
    positions = {key: position for position, key in enumerate(keys)}
    lookup_keys = extra_keys + keys + extra_keys
    actual = KeyIndex(np.array(keys, np.int64)).find(np.array(lookup_keys, np.int64))
    assert actual.tolist() == [positions.get(key, -1) for key in lookup_keys]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(LONGS, unique=True), st.lists(LONGS))
@example([], [0])
@example([0], [])
def test_lookup_matches_dict_for_arbitrary_keys(keys, extra_keys):
    assert_lookup_matches_dict(keys, extra_keys)


def test_lookup_matches_dict_for_packed_symbol_pairs():
    pairs = [left << 32 | right for left in range(400) for right in range(400)]
    assert_lookup_matches_dict(pairs[::3], pairs)


def test_probing_wraps_around_when_keys_collide_in_last_slot(monkeypatch):
    monkeypatch.setattr(
        KeyIndex,
        "_homes",
        lambda index, keys: np.full(len(keys), len(index._slots) - 1),
    )
    assert_lookup_matches_dict([5, 0, -9, 7], [1, 2])
