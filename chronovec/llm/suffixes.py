"""Suffix arrays in linear time by grouping, without recursion (after Baier, "Linear-time Suffix Sorting", 2016)."""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in ascending order; a suffix that ends first is the smaller.

    Suffixes are first grouped by their Lyndon prefix, the part before the next smaller suffix. Groups start out by
    first byte and are visited from the highest down. A visited group's suffixes extend the prefix of the nearest
    earlier suffix of a lower group, once for each that points to it, and so move it to a new group just above its old one.
    Within a group, suffixes are ordered by what follows their prefix; going through the result from its least suffix
    on, each one places the suffixes whose prefix ends where it begins.
    """
    size = len(text)
    if not size:
        return np.zeros(0, dtype=np.int64)
    codes = np.frombuffer(text, dtype=np.uint8)
    first = np.argsort(codes, kind="stable")
    counts = np.bincount(codes, minlength=256)
    starts = np.cumsum(counts) - counts
    order = first.tolist()
    place = np.empty(size, dtype=np.int64)
    place[first] = np.arange(size)
    place = place.tolist()
    group = starts[codes].tolist()  # a group is named by its first place
    sizes = [0] * size
    for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
        if count:
            sizes[start] = count
    lower = _group_by_lyndon_prefix(size, order, place, group, sizes)
    return np.array(_order_groups(size, group, lower), dtype=np.int64)


def _group_by_lyndon_prefix(size: int, order: list, place: list, group: list, sizes: list) -> list[int]:
    """Refine ``group`` in place; returns for each suffix the nearest earlier one of a lower group, or -1."""
    lower = [-1] * size
    end = size
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            at = suffix - 1
            while at >= 0 and group[at] >= start:
                at = lower[at]
            lower[suffix] = at
            if at >= 0:
                pointed[at] = pointed.get(at, 0) + 1
        end = start
        while pointed:
            # Those pointed to once more than the others of their group go above them.
            moved: dict[int, int] = {}
            for suffix in pointed:
                old = group[suffix]
                moved[old] = count = moved.get(old, 0) + 1
                last = old + sizes[old] - count
                other, here = order[last], place[suffix]
                order[here], order[last] = other, suffix
                place[other], place[suffix] = here, last
            for old, count in moved.items():
                if count < sizes[old]:
                    above = old + sizes[old] - count
                    sizes[old] -= count
                    sizes[above] = count
                    for suffix in order[above : above + count]:
                        group[suffix] = above
            pointed = {suffix: times - 1 for suffix, times in pointed.items() if times > 1}
    return lower


def _order_groups(size: int, group: list[int], lower: list[int]) -> list[int]:
    out = [-1] * size
    free = list(range(size))
    placed = bytearray(size)
    ends = size  # the empty suffix comes first of all
    for at in range(-1, size):
        suffix = (ends if at < 0 else out[at]) - 1
        while suffix >= 0 and not placed[suffix]:
            name = group[suffix]
            out[free[name]] = suffix
            free[name] += 1
            placed[suffix] = 1
            suffix = lower[suffix]
    return out


def equal_windows(text: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` bytes at ``starts``, a number that equal windows share."""
    chosen = np.zeros(len(text) + 1, dtype=bool)
    chosen[starts] = True
    ordered = suffix_array(text)
    ordered = ordered[chosen[ordered]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, dtype=np.uint8), width)
    new = np.ones(len(ordered), dtype=bool)
    for first in range(1, len(ordered), 50_000):
        part = slice(first, min(first + 50_000, len(ordered)))
        new[part] = (windows[ordered[part]] != windows[ordered[part.start - 1 : part.stop - 1]]).any(axis=1)
    number = np.zeros(len(text) + 1, dtype=np.int64)
    number[ordered] = np.cumsum(new)
    return number[starts]
