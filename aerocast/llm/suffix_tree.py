"""Suffix trees of number sequences, for the common extensions of two places."""

from __future__ import annotations

import numpy as np


def _build(codes: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree of a sequence that ends in a code of its own.

    Returns the edges, keyed by ``parent * width + first code``, and where the
    edge into each node starts and stops; node 0 is the root.
    """
    n = len(codes)
    start, stop, link, edges = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for at, code in enumerate(codes):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + codes[edge]
            below = edges.get(key)
            if below is None:
                edges[key] = len(start)
                start.append(at)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                size = stop[below] - start[below]
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                middle = start[below] + length
                if codes[middle] == code:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(start)
                edges[key] = split
                edges[split * width + codes[middle]] = below
                edges[split * width + code] = split + 1
                start += [start[below], at]
                stop += [middle, n]
                link += [0, 0]
                start[below] = middle
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return edges, start, stop


class CommonExtensions:
    """How far the suffixes at any two places of a sequence agree, in constant
    time: the depth of the lowest common ancestor of their leaves.

    An Euler tour of the tree meets the leaves in suffix order.  Of the visits
    between two neighbouring leaves only the one nearest to the root matters,
    so one depth a leaf is kept; the ancestor of two leaves is then the lowest
    depth between them, looked up in a table of minima over powers of two.
    """

    def __init__(self, sequence: np.ndarray):
        codes = [*(sequence + 1).tolist(), 0]  # the end comes before any other code
        width = max(codes) + 1
        edges, start, stop = _build(codes, width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)[::-1]
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        parents = keys[order] // width
        first = np.searchsorted(-parents, -np.arange(len(start)), "left").tolist()
        last = np.searchsorted(-parents, -np.arange(len(start)), "right").tolist()
        depth = [0] * len(start)
        suffixes, between, lowest, n = [], [], 0, len(codes)
        tour = [(0, 0)]
        while tour:
            node, above = tour.pop()
            if above < lowest:
                lowest = above
            if stop[node] == n and node:
                suffixes.append(start[node] - above)
                between.append(lowest)
                lowest = n
            else:
                depth[node] = below = above + stop[node] - start[node]
                tour += [(child, below) for child in children[first[node]:last[node]]]
        self.rank = np.empty(n, np.int64)  #: place of each suffix in sorted order, the empty one first
        self.rank[suffixes] = np.arange(n)
        minima = [np.array(between, np.int32)]
        while 2 << len(minima) <= 2 * n:
            half = 1 << len(minima) - 1
            shorter = minima[-1]
            minima.append(np.concatenate([np.minimum(shorter[:-half], shorter[half:]), shorter[-half:]]))
        self.minima = np.stack(minima)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension from each place in ``a`` and the
        different place in ``b``."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])
