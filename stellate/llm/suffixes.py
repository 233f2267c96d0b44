"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

The steps are those of induced sorting, with buckets filled whole instead of one
suffix at a time: a bucket is ready once all buckets that it depends on are ranked.
"""

from __future__ import annotations

import numpy as np

from stellate.llm.text import prefix_hashes, span_hashes


def by_bucket(bucket: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by bucket, and where each bucket begins."""
    return np.argsort(bucket, kind="stable"), np.r_[0, np.cumsum(np.bincount(bucket, minlength=n))]


def stretches(at: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Indexes of the chosen buckets' entries."""
    count = at[chosen + 1] - at[chosen]
    ends = np.cumsum(count)
    return np.repeat(at[chosen] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)


def induce(text: np.ndarray, members: np.ndarray, after: np.ndarray, first: np.ndarray, up: bool, rank: np.ndarray) -> None:
    """Rank ``members`` from the ranks of the suffixes behind their runs of equal symbols.

    ``first`` has the first free rank of each bucket. ``up`` is for larger suffixes
    (those before a smaller symbol), which wait for smaller buckets.
    """
    buckets = len(first)
    order, at = by_bucket(text[members], buckets)
    members = members[order]
    follows = after[members]
    waits = np.zeros(len(members), bool)
    inside = np.zeros(len(rank), bool)
    inside[members] = True
    waits = inside[follows]
    pending = np.bincount(text[members[waits]], minlength=buckets)
    edges_to = text[members[waits]]
    edge_order, edge_at = by_bucket(text[follows[waits]], buckets)
    edges_to = edges_to[edge_order]
    ready = np.flatnonzero((pending == 0) & (at[1:] > at[:-1]))
    while len(ready):
        chosen = stretches(at, ready)
        now, then = members[chosen], follows[chosen]
        run = then - now
        key = np.lexsort((rank[then], run if up else -run, text[now]))
        count = at[ready + 1] - at[ready]
        rank[now[key]] = np.repeat(first[ready] - (np.cumsum(count) - count), count) + np.arange(len(now))
        targets = edges_to[stretches(edge_at, ready)]
        if not len(targets):
            break
        targets, freed = np.unique(targets, return_counts=True)
        pending[targets] -= freed
        ready = targets[pending[targets] == 0]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of small non-negative integers, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    ends = np.flatnonzero(np.r_[text[1:] != text[:-1], True]) + 1
    after = np.repeat(ends, np.diff(np.r_[0, ends]))
    smaller = np.r_[text, -1][after] > text
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    count = np.bincount(text)
    last = np.cumsum(count)
    first_small = last - np.bincount(text[smaller], minlength=len(count))
    large, small = np.flatnonzero(~smaller), np.flatnonzero(smaller)

    def induced(sorted_leftmost: np.ndarray) -> np.ndarray:
        rank = np.full(n + 1, -1, np.int64)
        order, at = by_bucket(text[sorted_leftmost], len(count))
        placed = sorted_leftmost[order]
        rank[placed] = (last - np.diff(at))[text[placed]] + np.arange(len(placed)) - at[text[placed]]
        induce(text, large, after, last - count, True, rank)
        induce(text, small, after, first_small, False, rank)
        out = np.empty(n, np.int64)
        out[rank[:n]] = np.arange(n)
        return out

    if len(leftmost) > 1:
        order = induced(leftmost)
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        end = np.zeros(n, np.int64)
        end[leftmost] = np.r_[leftmost[1:] + 1, n]
        pieces = span_hashes(prefix_hashes(text), order, end[order])
        pieces_differ = pieces[1:] != pieces[:-1]
        pieces_differ |= (order[1:] == leftmost[-1]) | (order[:-1] == leftmost[-1])
        name = np.zeros(n, np.int64)
        name[order] = np.r_[0, np.cumsum(pieces_differ)]
        if not pieces_differ.all():
            order = leftmost[suffix_array(name[leftmost])]
        leftmost = order
    return induced(leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, part_end: np.ndarray) -> np.ndarray:
    """For each position, the length of what its suffix shares with the suffix sorted before it.

    Lengths stop at ``part_end``, the end of the part that a position is in. Only
    positions whose preceding symbols differ are compared; behind each of them the
    length falls by one a position.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (before <= 0) | (at == 0) | (part_end != np.r_[-1, part_end[:-1]])
    fresh |= text[at - 1] != text[np.maximum(before, 1) - 1]
    one = np.flatnonzero(fresh)
    other = before[one]
    room = np.where(other < 0, 0, np.minimum(part_end[one] - one, n - other))
    sums, length = prefix_hashes(text), np.zeros(len(one), np.int64)
    step = 1 << max(0, int(room.max(initial=0)).bit_length() - 1)
    while step:
        fits = np.flatnonzero(length + step <= room)
        a, b = one[fits] + length[fits], other[fits] + length[fits]
        length[fits[span_hashes(sums, a, a + step) == span_hashes(sums, b, b + step)]] += step
        step //= 2
    owner = np.cumsum(fresh) - 1
    return length[owner] - (at - one[owner])
