"""Linear suffix sorting by Lyndon prefixes.

Every suffix begins with a longest Lyndon word, and suffixes with different
such prefixes are ordered like the prefixes.  Suffixes start out grouped by
their first byte.  Groups are taken from the largest down: each member extends
the prefix of the nearest suffix before it that lies in a smaller group, so
those suffixes are split off upwards, by how many members they gained.  Then
the groups are final, and one pass over the growing result puts each suffix
into the next free place of its group when the smaller suffix that follows it
in the text has its turn.
"""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text``, in ascending order."""
    n = len(text)
    letters = sorted(set(text))
    number = {b: g for g, b in enumerate(letters)}
    group = [number[b] for b in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [len(m) for m in members]
    below, above = list(range(-1, len(letters) - 1)), list(range(1, len(letters) + 1))  # the groups next to each
    # The nearest earlier suffix of a smaller group; until a suffix has its
    # turn, some position that no such suffix lies behind.
    smaller = list(range(-1, n))
    waiting = bytearray(b"\x01") * n
    finished: list[int] = []
    top = len(letters) - 1
    while top >= 0:
        here = [s for s in members[top] if group[s] == top]
        members[top] = []
        finished.append(top)
        for s in here:
            waiting[s] = 0
        gained: dict[int, int] = {}
        for s in here:
            p = smaller[s]
            while p >= 0 and not waiting[p]:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                gained[p] = gained.get(p, 0) + 1
        grown: dict[int, dict[int, list[int]]] = {}
        for p, count in gained.items():
            grown.setdefault(group[p], {}).setdefault(count, []).append(p)
        for old, by_count in grown.items():
            parts = [by_count[c] for c in sorted(by_count)] if len(by_count) > 1 else [*by_count.values()]
            if sum(map(len, parts)) == size[old]:
                del parts[0]  # nothing else is left of the old group, so the first part keeps its place
            under = old
            for part in parts:
                new, over = len(members), above[under]
                members.append(part)
                size.append(len(part))
                size[old] -= len(part)
                below.append(under)
                above.append(over)
                above[under] = below[over] = new
                under = new
                for p in part:
                    group[p] = new
        top = below[top]
    place = [0] * len(members)
    at = 0
    for g in reversed(finished):
        place[g] = at
        at += size[g]
    order, placed = [0] * n, bytearray(n)
    for turn in range(-1, n):
        s = (order[turn] if turn >= 0 else n) - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            order[place[g]] = s
            place[g] += 1
            placed[s] = 1
            s = smaller[s]
    return order
