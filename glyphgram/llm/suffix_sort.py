"""Suffix sorting by Lyndon groups, without recursive renaming."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (integers >= 0) in ascending order.

    Suffixes start grouped by their first symbol.  Groups are processed from
    the highest down; each member looks up the nearest earlier suffix of a
    lower group (its previous-smaller pointer), and those suffixes move to new
    groups behind their old ones, the more often they were met the higher.  At
    the end a group holds the suffixes with equal Lyndon prefixes, and one
    ascending pass along the pointers puts every suffix in its place.  Each
    suffix is grouped and placed once; only the members of one group are ever
    sorted, by position.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = np.asarray(symbols)[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    starts = np.repeat(first, np.diff(np.append(first, size)))
    places = np.empty(size, dtype=np.int64)
    places[order] = np.arange(size)
    groups = np.empty(size, dtype=np.int64)
    groups[order] = starts
    members = order.tolist()  # suffixes, group after group
    place = places.tolist()  # where each suffix stands in members
    group = groups.tolist()  # where each suffix's group begins
    length = [0] * size  # members of the group that begins here
    for begin, count in zip(first.tolist(), np.diff(np.append(first, size)).tolist(), strict=True):
        length[begin] = count
    smaller = [-1] * size
    end = size
    while end > 0:
        begin = group[members[end - 1]]
        met: dict[int, int] = {}
        for suffix in sorted(members[begin:end]) if end - begin > 1 else members[begin:end]:
            earlier = suffix - 1
            while earlier >= 0 and group[earlier] >= begin:
                earlier = smaller[earlier]
            smaller[suffix] = earlier
            if earlier >= 0:
                met[earlier] = met.get(earlier, 0) + 1
        if len(met) == 1:
            levels = [list(met)]
        else:
            by_count: dict[int, list[int]] = {}
            for earlier, count in met.items():
                by_count.setdefault(count, []).append(earlier)
            levels = [by_count[count] for count in sorted(by_count, reverse=True)]
        for level in levels:
            moved: dict[int, int] = {}
            for suffix in level:
                # Swap to the end of the old group, in front of those that moved before.
                old = group[suffix]
                count = moved.get(old, 0) + 1
                moved[old] = count
                target, source = old + length[old] - count, place[suffix]
                other = members[target]
                members[source], members[target] = other, suffix
                place[other], place[suffix] = source, target
            for old, count in moved.items():
                left = length[old] - count
                length[old] = left
                new = old + left
                length[new] = count
                if left:
                    for at in range(new, new + count):
                        group[members[at]] = new
        end = begin
    # The empty suffix comes first; each placed suffix places those that point past it.
    result = [-1] * size
    free = list(range(size))  # next free place of the group that begins here
    placed = bytearray(size)
    at = -1
    suffix = size
    while True:
        chain = suffix - 1
        while chain >= 0 and not placed[chain]:
            placed[chain] = 1
            begin = group[chain]
            result[free[begin]] = chain
            free[begin] += 1
            chain = smaller[chain]
        at += 1
        if at == size:
            return np.array(result, dtype=np.int64)
        suffix = result[at]
