"""Suffix arrays by doubling: suffixes sorted by their first symbols are sorted by twice as many next.

What follows a suffix's first symbols is a suffix too, whose place by as many symbols is
already known. Suffixes that have found their place are left alone, so later rounds only
look at long repeats. Sorting plain numbers is many times faster than sorting positions by
them, so a suffix's position is kept in the low bits of its number while both fit.
"""

from __future__ import annotations

import numpy as np


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that sort ``keys``, which are not negative, and the sorted keys."""
    bits = max(len(keys) - 1, 1).bit_length()
    if int(keys.max()) >> (63 - bits):
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    both = np.sort((keys << bits) | np.arange(len(keys)))
    return both & ((1 << bits) - 1), both >> bits


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. ``symbols`` are below 32,768 and end with the only 0."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    bits, reach, keys = (size - 1).bit_length(), 1, symbols.astype(np.int64)
    width = int(keys.max()).bit_length()
    while 2 * width <= 63 - bits and reach < size:  # several symbols in one number
        following = np.append(keys[reach:], np.zeros(reach, np.int64))
        keys, width, reach = (keys << width) | following, 2 * width, 2 * reach
    order, keys = in_order(keys)
    first = np.append(True, keys[1:] != keys[:-1])  # whether a suffix differs from the one before it
    slots, place = np.arange(size), np.empty(size, np.int64)
    place[order] = np.maximum.accumulate(np.where(first, slots, 0))
    while True:
        open = ~(first & np.append(first[1:], True))
        slots, first = slots[open], first[open]
        if not len(slots):
            return order
        # Equal suffixes don't reach the end, whose symbol is the only 0, so something follows each.
        some = order[slots]
        by, keys = in_order(((np.cumsum(first) - 1) << bits) | place[some + reach])
        order[slots] = some = some[by]
        first = np.append(True, keys[1:] != keys[:-1])
        place[some] = np.maximum.accumulate(np.where(first, slots, 0))
        reach *= 2
