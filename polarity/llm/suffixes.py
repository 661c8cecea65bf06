"""Suffix arrays of byte strings by induced sorting, with whole buckets moved at a time."""

from __future__ import annotations

import numpy as np


def _grouped(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by character, the ordered characters, each one's place among its equals, and counts."""
    order = np.argsort(chars, kind="stable")
    chars, counts = chars[order], np.bincount(chars, minlength=256)
    return order, chars, np.arange(len(chars)) - (np.cumsum(counts) - counts)[chars], counts


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones (``starts``) in order."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    array = np.full(len(text), -1, np.int32)
    order, chars, place, n = _grouped(text[starts])
    tails = ends - n
    array[tails[chars] + place] = starts[order]
    free = heads.copy()

    def larger(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        order, chars, place, n = _grouped(text[before])
        array[free[chars] + place] = before[order]
        free[:] += n

    used = np.flatnonzero(counts)
    for c in used:
        done = heads[c]
        while done < free[c]:
            done, found = free[c], array[done:free[c]]
            larger(found)
        larger(array[tails[c]:ends[c]])
    first = ends.copy()

    def smallest(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before]]
        order, chars, place, n = _grouped(text[before])
        array[first[chars] - 1 - place] = before[order]
        first[:] -= n

    for c in used[::-1]:
        done = ends[c]
        while done > first[c]:
            done, found = first[c], array[first[c]:done][::-1]
            smallest(found)
        smallest(array[heads[c]:free[c]][::-1])
    return array


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of the suffixes at ``a`` and ``b``, eight bytes at a time."""
    buffer = text.tobytes() + bytes(16)
    eight = np.ndarray((len(text) + 8,), "<u8", buffer, strides=(1,))
    lengths, active = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(active):
        done = lengths[active]
        differ = eight[a[active] + done] ^ eight[b[active] + done]
        equal = sum(((differ & np.uint64(256**k - 1)) == 0).astype(np.int64) for k in range(1, 8)) + (differ == 0)
        lengths[active] += equal
        active = active[equal == 8]
    return lengths


def _order_names(names: np.ndarray) -> np.ndarray:
    """Suffixes of a string of numbers in order, by ranks of pairs of twice the length each time."""
    ranks, width = names.astype(np.int64), 1
    while True:
        pair = ranks * (len(ranks) + 1)
        pair[:-width] += ranks[width:] + 1
        order = np.argsort(pair, kind="stable")
        new = np.cumsum(np.append(0, np.diff(pair[order]) != 0))
        if new[-1] == len(ranks) - 1:
            return order
        ranks[order] = new
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` is uint8 and ends with its only 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    step = np.sign(np.diff(text.astype(np.int16)))
    change = np.where(step != 0, np.arange(len(step)), len(step))
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.append(np.append(step, 1)[change] > 0, True)
    starts = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(starts) < 2:
        return _induce(text, smaller, starts)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    array = _induce(text, smaller, starts)
    ordered = array[is_start[array]]  # by leftmost-smaller substring
    lengths = np.zeros(len(text), np.int64)
    lengths[starts] = np.append(np.diff(starts) + 1, 1)
    a, b = ordered[1:], ordered[:-1]
    new = (lengths[a] != lengths[b]) | (common_prefixes(text, a, b) < lengths[a])
    names = np.zeros(len(text), np.int64)
    names[ordered] = np.append(0, np.cumsum(new))
    if new.all():
        return _induce(text, smaller, ordered)
    return _induce(text, smaller, starts[_order_names(names[starts])])


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start elsewhere in ``text``.

    A suffix shares its longest prefix with a neighbour in the suffix array.  In
    text order, the shared length falls by one at each step unless the characters
    before the two differ, so only there it has to be compared.
    """
    array = suffix_array(text)
    before = np.zeros(len(text), np.int64)
    before[array[1:]] = array[:-1]
    at = np.arange(len(text))
    compared = (at == 0) | (before == 0) | (text[at - 1] != text[before - 1])
    compared[array[0]] = False
    where = np.flatnonzero(compared)
    reach = np.zeros(len(text), np.int64)
    reach[where] = where + common_prefixes(text, where, before[where])
    shared = np.maximum.accumulate(reach) - at
    shared[array[0]] = 0
    found = shared >= length
    found[before[found]] = True
    return found
