"""Runs of strings that share a core, against a comparison of all their strings."""

import random
from collections import Counter

from vitrine.llm.repeated_bytes import CORE, LENGTH, recurring_starts


def test_recurring_starts_match_all_strings():
    rng = random.Random(5)
    sides = LENGTH - CORE
    runs = []
    for core in range(6):
        middle = bytes([65 + core]) * CORE
        left, right = (bytes(rng.choice(b"xy") for _ in range(sides)) for _ in range(2))
        for _ in range(12):
            # Made-up surroundings that agree with the core's own over a random stretch.
            a, b = rng.randint(0, sides), rng.randint(0, sides)
            before = bytes(rng.choice(b"pq") for _ in range(sides - a)) + left[sides - a :]
            after = right[:b] + bytes(rng.choice(b"pq") for _ in range(sides - b))
            first, last = sorted(rng.sample(range(sides + 1), 2))
            runs.append((core, sides - first, last - first + 1, (before + middle + after)[first : last + LENGTH]))
    runs = list({r[3]: r for r in runs}.values())
    counts = Counter(data[i : i + LENGTH] for _, _, strings, data in runs for i in range(strings))
    wanted = [[i for i in range(n) if counts[data[i : i + LENGTH]] > 1] for _, _, n, data in runs]
    assert any(wanted) and not all(wanted)
    assert recurring_starts(runs) == wanted
    assert recurring_starts([]) == []
