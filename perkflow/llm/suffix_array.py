"""Suffix arrays by linear grouping.

Suffixes are grouped by their Lyndon prefix (the longest prefix that is smaller
than all its own proper suffixes). Groups are taken from the largest to the
smallest. Each suffix of a group points to the nearest earlier suffix of a
smaller group; a suffix that k members point to has its own prefix continued by
k copies of the group's prefix, so it moves up, behind its old group, the further
the larger k is. When all groups are final, one pass from the smallest suffix on
fills in the order within each group. No prefix is ever ranked or renamed again.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start places of the suffixes of ``symbols`` (whole numbers) in ascending order."""
    n = len(symbols)
    # Groups are ranges of ``order``; a group is known by the first place of its range.
    order = sorted(range(n), key=symbols.__getitem__)
    rank, group, size = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for place, i in enumerate(order):
        if place and symbols[i] != symbols[order[place - 1]]:
            first = place
        rank[i], group[i] = place, first
        size[first] += 1
    group.append(-1)  # before the text: smaller than every group
    pointer = list(range(-1, n - 1))

    end = n
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        pointed: dict[int, int] = {}
        for i in members:
            p = i - 1
            while group[p] >= start:
                p = pointer[p]
            pointer[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for p in by_count[count]:  # to the upper end of the old group's range
                old = group[p]
                moved[old] = taken = moved.get(old, 0) + 1
                place, last = rank[p], old + size[old] - taken
                other = order[last]
                order[place], order[last], rank[other], rank[p] = other, p, place, last
            for old, taken in moved.items():
                size[old] -= taken
                new = old + size[old]
                if new != old:
                    size[new] = taken
                    for place in range(new, new + taken):
                        group[order[place]] = new
                else:
                    size[old] = taken  # the whole group moved: it stays where it is
        end = start

    result, free, placed = [-1] * n, list(range(n)), bytearray(n + 1)
    placed[n] = 1  # the place before the text, as index -1

    def place_before(i: int) -> None:
        """Place the suffixes whose next smaller suffix starts at ``i``."""
        i -= 1
        while not placed[i]:
            at = group[i]
            result[free[at]] = i
            free[at] += 1
            placed[i] = 1
            i = pointer[i]

    place_before(n)
    for at in range(n):
        place_before(result[at])
    return result
