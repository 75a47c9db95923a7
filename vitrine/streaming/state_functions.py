"""Per-key state functions that run in Python workers.

This module imports only pandas and is pickled by value, so executors run it
without the package being installed there.
"""

from __future__ import annotations

import pandas as pd


def bucket_moves(buckets):
    """State function: a user's purchase count so far; emits a move between buckets.

    ``buckets`` is a sequence of ``(position, lowest, highest or None)``.
    """
    bounds = [(pos, lo, hi) for pos, lo, hi in buckets]

    def position(n: int) -> int:
        for pos, lo, hi in bounds:
            if n >= lo and (hi is None or n <= hi):
                return pos
        return -1

    def update(key, batches, state):
        before = state.get[0] if state.exists else 0
        after = before + sum(len(b) for b in batches)
        state.update((after,))
        old, new = position(before), position(after)
        if old != new:
            yield pd.DataFrame({"from_position": [old], "to_position": [new]})

    return update
