"""Sorts all suffixes of a sequence in groups of equal Lyndon prefixes."""

from __future__ import annotations


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` in ascending order.

    Suffixes start out grouped by their first symbol. Groups are taken from the
    highest down: each member looks for the nearest position before it that no group has
    claimed yet, its previous smaller suffix, and that suffix's group is split, as
    its Lyndon prefix now goes on with the member's. When every group holds
    one Lyndon prefix, the order is written out from the least suffix up: whatever
    stands before a written suffix, back along the pointers, takes the next place of its own group.
    No sequence of new names is sorted on the way.
    """
    n = len(symbols)
    if not n:
        return []
    names = {symbol: k for k, symbol in enumerate(sorted(set(symbols)))}
    group = [names[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in names]
    for i, g in enumerate(group):
        members[g].append(i)
    top = len(names) - 1
    below = list(range(-1, top))
    above = [*range(1, top + 1), -1]
    before, done = [-1] * n, bytearray(n)
    g = top
    while g >= 0:
        parents: dict[int, int] = {}
        for i in members[g]:
            if group[i] != g:  # it has moved to a higher group
                continue
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            done[i] = 1
            if p >= 0:
                parents[p] = parents.get(p, 0) + 1
        if parents:
            # Parents that the same prefix follows more often come in higher groups.
            split: dict[tuple[int, int], list[int]] = {}
            for p in sorted(parents):
                split.setdefault((-parents[p], group[p]), []).append(p)
            for _, old in sorted(split):
                moved = split[_, old]
                new = len(members)
                members.append(moved)
                for p in moved:
                    group[p] = new
                below.append(old)
                above.append(above[old])
                if above[old] >= 0:
                    below[above[old]] = new
                above[old] = new
        g = below[g]

    place, at, g = [0] * len(members), 0, 0
    while g >= 0:
        place[g] = at
        at += sum(group[i] == g for i in members[g])
        g = above[g]
    order, placed = [-1] * n, bytearray(n)
    last = n  # the empty suffix comes first
    for k in range(-1, n):
        p = (order[k] if k >= 0 else last) - 1
        while p >= 0 and not placed[p]:
            order[place[group[p]]] = p
            place[group[p]] += 1
            placed[p] = 1
            p = before[p]
    return order


def common_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """Length of the common prefix of each suffix in ``order`` with the one before it."""
    n = len(symbols)
    rank, common, size = [0] * n, [0] * n, 0
    for k, i in enumerate(order):
        rank[i] = k
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while i + size < n and j + size < n and symbols[i + size] == symbols[j + size]:
                size += 1
            common[rank[i]] = size
            size = max(0, size - 1)
        else:
            size = 0
    return common
