"""A byte-level double-array trie (Aoe, 1989) with vectorized prefix search from many offsets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT, NONE = 0, -1
# When placing a node's children, skip free slots more than this far behind the last used slot.
BASE_SEARCH_WINDOW = 1024


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`. A key ending at `t` has `value[t]`."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys and non-negative values."""
        base, check, value = {}, {}, {}
        used, last_used = bytearray(b"\x01") + bytes(512), ROOT
        stack = [(ROOT, 0, sorted(entries))] if entries else []
        while stack:
            state, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_label = min(children)
            slot = used.find(0, max(min_label, last_used - BASE_SEARCH_WINDOW))
            while any(used[slot - min_label + label] for label in children):
                slot = used.find(0, slot + 1)
            base[state] = slot - min_label
            for label, group in children.items():
                child = base[state] + label
                used[child], check[child], last_used = 1, state, max(last_used, child)
                stack.append((child, depth + 1, group))
            used += bytes(last_used + 513 - len(used))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(used), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, NONE), to_dense(value, NONE))

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the start, end and value of each key in `data` that begins at one of `starts` and fits its limit."""
        matches = [np.empty((3, 0), np.int32)]
        states = np.full(len(starts), ROOT, np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            has_transition = self.check[next_states] == states
            values = self.value[next_states]
            terminal = np.flatnonzero(has_transition & (values != NONE))
            matches.append(
                np.stack(
                    [starts[terminal], starts[terminal] + length, values[terminal]]
                )
            )
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]
        return np.concatenate(matches, axis=1)
