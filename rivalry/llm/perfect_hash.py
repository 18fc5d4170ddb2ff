"""A minimal perfect hash of 64-bit keys: each of ``n`` keys has a slot of its own in ``0 .. n - 1``.

Built in levels.  A level gives every key that is left a place in a table of
twice their number; keys that are alone in their place stay there, the others
go on to the next level.
"""

from __future__ import annotations

import numpy as np

from rivalry.llm.common import mix


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        left = np.unique(keys.astype(np.uint64))
        self.keys = np.zeros(len(left), np.uint64)
        self.levels: list[np.ndarray] = []
        used = 0
        while len(left):
            table = np.full(2 * len(left), -1, np.int32)
            place = self._place(left, len(self.levels), len(table))
            alone = np.bincount(place, minlength=len(table))[place] == 1
            slots = np.arange(used, used + alone.sum())
            table[place[alone]], self.keys[slots] = slots, left[alone]
            self.levels.append(table)
            used, left = used + len(slots), left[~alone]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(keys + salt) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that it wasn't built from."""
        keys = keys.astype(np.uint64)
        slots = np.full(len(keys), -1, np.int64)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self._place(keys[open_], level, len(table))]
        slots[slots >= 0] = np.where(self.keys[slots[slots >= 0]] == keys[slots >= 0], slots[slots >= 0], -1)
        return slots
