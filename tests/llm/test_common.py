"""Hashes of byte windows."""

from __future__ import annotations

import numpy as np

from rivalry.llm.common import WindowHash


def test_long_arrays_leave_no_long_tables_behind():
    data = np.tile(np.arange(200, dtype=np.uint8), 8000)
    starts = np.array([5, 1_200_005])
    first, second = WindowHash(data)(starts, starts + 30)
    assert first == second == WindowHash(data[:100])(starts[:1], starts[:1] + 30)[0]
    assert max(len(WindowHash._powers), len(WindowHash._inverse)) <= WindowHash.KEPT < len(data)
