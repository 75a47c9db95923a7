"""Linear suffix sorting by groups of suffixes with the same Lyndon prefix."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text``, in order; the end counts as the smallest symbol.

    Suffixes begin in groups by first symbol. Groups are taken from the
    highest down. Each member points to the nearest earlier suffix of a lower
    group, and a suffix that n members point to continues with n copies of
    the group's prefix, so it moves into a new group right above its old one,
    above those with fewer copies. Every group then holds the suffixes of one
    Lyndon prefix. Their order within a group is that of what follows the
    prefix, which is a smaller suffix, so one pass upwards puts all in place.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for k, i in enumerate(order):
        if k and text[i] != text[order[k - 1]]:
            first = k
        place[i], group[i], end[first] = k, first, k + 1

    smaller = [-1] * n
    high = n
    while high:
        low = group[order[high - 1]]
        copies: dict[int, int] = {}
        for i in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        by_count: dict[int, list[int]] = defaultdict(list)
        for j, count in copies.items():
            by_count[count].append(j)
        for count in sorted(by_count, reverse=True):
            ends: dict[int, int] = {}
            for j in by_count[count]:
                old = group[j]
                last = end[old] - 1
                ends.setdefault(old, last + 1)
                other, at = order[last], place[j]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
                end[old] = last
            starts = {old: end[old] for old in ends}
            for j in by_count[count]:
                group[j] = starts[group[j]]
            for old, start in starts.items():
                end[start] = ends[old]
        high = low

    free = list(range(n))
    placed = [False] * n
    out = [0] * n
    for k in range(-1, n):
        j = (n if k < 0 else out[k]) - 1
        while j >= 0 and not placed[j]:
            start = group[j]
            out[free[start]] = j
            free[start] += 1
            placed[j] = True
            j = smaller[j]
    return out
