"""Suffix arrays of many short texts at once, by grouping suffixes instead of renaming them.

The construction is linear (Baier, *Linear-time suffix sorting*, CPM 2016). Suffixes start in groups
by their first byte. Groups are processed in descending order: each member points to the last
suffix before it in a lower group, and those pointed at move up within their group by the number of
pointers, so that in the end a group holds the suffixes with one Lyndon word as their longest such
prefix. What follows that word is a smaller suffix, so groups in ascending order get their final
order from places already known.

Texts are sorted in separate lanes, each with groups of its own. A step handles one group of every
lane, so that numpy works on long arrays.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``starts[k] .. ends[k] - 1``, one range after another."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def group_suffixes(text: np.ndarray, order: np.ndarray, group: np.ndarray, end: np.ndarray, top: np.ndarray,
                   floor: np.ndarray) -> np.ndarray:
    """Split the groups until each has one Lyndon prefix; returns the lengths of these prefixes.

    ``order`` lists the suffixes by group, ``group`` has each one's first place in it and ``end``
    the place behind a group; all three are updated.
    """
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    before, width = np.arange(-1, len(text) - 1), np.ones(len(text), np.int64)
    moved = np.zeros(len(text), bool)
    while len(top):
        start = group[order[top - 1]]
        members = order[ranges(start, top)]
        low = start > floor
        top, floor = start[low], floor[low]
        # The last suffix before each member in a lower group: skip what is known to be higher.
        climbing = members
        while len(climbing):
            at = before[climbing]
            higher = group[at] >= group[climbing]
            climbing, at = climbing[higher], at[higher]
            before[climbing] = before[at]
        parent = before[members]
        inside = text[parent] > 0
        parent = parent[inside]
        if not len(parent):
            continue
        np.add.at(width, parent, width[members[inside]])
        parent, pointers = np.unique(parent, return_counts=True)
        by_group = np.lexsort((pointers, group[parent]))
        parent, pointers = parent[by_group], pointers[by_group]
        old = group[parent]
        first = runs(old)
        size = np.diff(first, append=len(old))
        tail = end[old[first]] - size       # those that move take the end of their group
        slots = ranges(tail, tail + size)
        moved[parent] = True
        there = order[slots]
        staying = there[~moved[there]]
        moved[parent] = False
        freed = place[parent]
        freed = freed[freed < np.repeat(tail, size)]
        order[freed], place[staying] = staying, freed
        order[slots], place[parent] = parent, slots
        new = runs(old, pointers)
        length = np.diff(new, append=len(old))
        end[old[first]] = tail
        end[slots[new]] = slots[new] + length
        group[parent] = np.repeat(slots[new], length)
    return width


def sort_suffixes(text: np.ndarray, lane: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, lane by lane.

    Symbols are positive, and a 0 ends each string: suffixes reach no further, and equal ones stand
    in any order. ``lane`` ascends; each lane ends with a 0, and so does lane 0, which is one 0 at
    the front.
    """
    order = np.lexsort((text, lane))
    starts = runs(lane[order], text[order])
    group, end = np.empty(len(text), np.int64), np.zeros(len(text) + 1, np.int64)
    group[order] = np.repeat(starts, np.diff(starts, append=len(text)))
    end[starts] = np.append(starts[1:], len(text))
    first = runs(lane)[1:]
    top, floor = np.append(first[1:], len(text)), end[first]
    some = top > floor
    width = group_suffixes(text, order, group, end, top[some], floor[some])

    rank = group.copy()
    starts = runs(group[order])
    ends = np.append(starts[1:], len(text))
    open_groups = (ends - starts > 1) & (text[order[starts]] > 0)
    starts, ends = starts[open_groups], ends[open_groups]
    if not len(starts):
        return order
    lanes = runs(lane[order[starts]])
    turn = np.arange(len(starts)) - np.repeat(lanes, np.diff(lanes, append=len(starts)))
    by_turn = np.argsort(turn, kind="stable")
    starts, ends = starts[by_turn], ends[by_turn]
    for own in np.split(np.arange(len(starts)), runs(turn[by_turn])[1:]):
        slots = ranges(starts[own], ends[own])
        members = order[slots]
        # The smaller suffix behind the prefix; one that repeats the prefix is greater the more it does.
        rest, repeats = members + width[members], np.zeros(len(members), np.int64)
        again = np.flatnonzero(group[rest] == group[members])
        while len(again):
            repeats[again] += 1
            rest[again] += width[rest[again]]
            again = again[group[rest[again]] == group[members[again]]]
        members = members[np.lexsort((rank[rest], repeats, group[members]))]
        order[slots], rank[members] = members, slots
    return order
