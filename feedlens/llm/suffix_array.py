"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest prefix that is a Lyndon word.
Groups are taken from the highest to the lowest; each suffix of a group points
to the nearest suffix before it in a lower group, whose Lyndon prefix the
group's extends, so that suffixes pointed to move up into groups of their own.
With the groups in place, one pass from the smallest suffix on follows the same
pointers and gives every suffix its final rank. No names are sorted again and
nothing recurses.

After U. Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction", CPM 2016.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a string of integers, in lexicographic order."""
    n = len(symbols) + 1
    if n == 1:
        return np.empty(0, np.int64)
    # A last symbol below all others ends the string.
    text = np.append(np.asarray(symbols, np.int64), np.min(symbols) - 1)
    by_first = np.argsort(text, kind="stable")
    first = text[by_first]
    starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    sizes = np.diff(np.append(starts, n))
    # A group is named by its first slot in ``members``; ``slot`` inverts ``members``.
    members = by_first.tolist()
    slot, group = np.empty(n, np.int64), np.empty(n, np.int64)
    slot[by_first] = np.arange(n)
    group[by_first] = np.repeat(starts, sizes)
    size_of = np.zeros(n, np.int64)
    size_of[starts] = sizes
    slot, group, size = slot.tolist(), group.tolist(), size_of.tolist()
    lower = [-1] * n  # nearest earlier suffix in a lower group

    last = n
    while last > 0:
        current = group[members[last - 1]]
        if last - current == 1:  # most groups of varied text: one suffix, one move
            last = current
            i = members[current]
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                g = group[j]
                size[g] -= 1
                end, at = g + size[g], slot[j]
                other = members[end]
                members[at], members[end] = other, j
                slot[other], slot[j] = at, end
                group[j] = end
                size[end] = 1
            continue
        pointed = []
        for i in sorted(members[current:last]):
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointed.append(j)
        last = current
        if len(set(pointed)) < len(pointed):  # more often pointed to, higher up
            times: dict[int, list[int]] = {}
            for j, k in Counter(pointed).items():
                times.setdefault(k, []).append(j)
            rounds = [times[k] for k in sorted(times, reverse=True)]
        else:
            rounds = [pointed] if pointed else []
        for moved in rounds:
            left = [group[j] for j in moved]
            for j, g in zip(moved, left, strict=True):  # to the end of its old group
                size[g] -= 1
                end, at = g + size[g], slot[j]
                other = members[end]
                members[at], members[end] = other, j
                slot[other], slot[j] = at, end
            grown: dict[int, int] = {}
            for j, g in zip(moved, left, strict=True):
                grown[g] = grown.get(g, 0) + 1
            new = {g: g + size[g] for g in grown}
            for j, g in zip(moved, left, strict=True):
                group[j] = new[g]
            for g, k in grown.items():
                size[new[g]] = k

    free = list(range(n))  # next slot to fill, by group
    order = [-1] * n
    order[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    for rank in range(n):
        j = order[rank] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = lower[j]
    return np.array(order[1:], np.int64)
