"""Suffix array of an integer string in linear time, by groups of Lyndon prefixes.

The Lyndon prefix of a suffix ends where the next smaller suffix begins.  Suffixes start out
in groups by first symbol.  The highest group is final; it extends the Lyndon prefix of the
nearest smaller suffix before each of its members, which moves that suffix to a new group
just above its old one.  When all groups are final, the suffixes that end at a sorted suffix
are sorted too: each takes the next place of its group.  No string is renamed or sorted again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in order; its last symbol must be its only smallest."""
    n = len(text)
    start: dict[int, int] = {}
    size: dict[int, int] = {}
    last: dict[int, int] = {}  # group by the place after its end
    at = 0
    for symbol, count in sorted(Counter(text).items()):
        start[symbol], size[at] = at, count
        at += count
        last[at] = at - count
    group = [start[symbol] for symbol in text]
    members: dict[int, list[int]] = {g: [] for g in size}
    for i, g in enumerate(group):
        members[g].append(i)
    smaller = list(range(-1, n - 1))

    end = n
    while end:
        g = last[end]
        if size[g] == 1:
            # Most groups are of one suffix; the general case below does the same.
            for i in members[g]:
                if group[i] == g:
                    break
            j = smaller[i]
            while j >= 0 and group[j] >= g:
                j = smaller[j]
            smaller[i] = j
            end = g
            if j >= 0:
                old = group[j]
                left = size[old]
                if left > 1:
                    size[old] = left = left - 1
                    group[j] = new = old + left
                    size[new], last[new + 1], last[new], members[new] = 1, new, old, (j,)
            continue
        copies: dict[int, int] = {}
        for i in members.pop(g):
            if group[i] != g:
                continue  # has moved up since
            j = smaller[i]
            while j >= 0 and group[j] >= g:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in copies.items():
            moved.setdefault((group[j], count), []).append(j)
        # The more copies of the prefix follow, the higher the suffix.
        for (old, _), own in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            if len(own) == size[old]:
                continue  # all that is left of the group moves together
            size[old] -= len(own)
            new = old + size[old]
            size[new], last[new + len(own)], last[new], members[new] = len(own), new, old, own
            for j in own:
                group[j] = new
        end = g

    order = [n - 1] * n
    free = {g: g for g in set(group)}
    for rank in range(n):
        i = order[rank]
        stop, i = smaller[i], i - 1
        while i != stop:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            i = smaller[i]
    return order
