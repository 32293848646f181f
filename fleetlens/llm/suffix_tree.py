"""Longest common extensions of a sequence's suffixes, from its suffix tree.

``SuffixTree`` is built online by Ukkonen's method.  An Euler tour of it lists the leaves from
the smallest suffix to the greatest, with the depth of the branch between neighbours.  The
lowest common ancestor of two leaves is the shallowest branch between them, which a table of
minima over power-of-two stretches gives in constant time, for any number of pairs at once.
"""

from __future__ import annotations

import numpy as np


def _build(symbols: list[int]) -> tuple[list[int], list[int], list[dict | None]]:
    """First and last place of every node's edge label, and its children by first symbol.

    The last symbol must occur nowhere else.  Leaves are made in the order of their suffixes."""
    size = len(symbols)
    first, last, link, children = [0], [0], [0], [{}]
    node = edge = depth = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = at
            child = children[node].get(symbols[edge])
            if child is None:
                children[node][symbols[edge]] = len(first)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                label = last[child] - first[child]
                if depth >= label:
                    node, edge, depth = child, edge + label, depth - label
                    continue
                split = first[child] + depth
                if symbols[split] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    depth += 1
                    break
                middle = len(first)
                children[node][symbols[edge]] = middle
                first.append(first[child])
                last.append(split)
                link.append(0)
                children.append({symbols[split]: child, symbol: middle + 1})
                first[child] = split
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            first.append(at)
            last.append(size)
            link.append(0)
            children.append(None)
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = at - waiting + 1
    return first, last, children


def _tour(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Place of every suffix in sorted order, and the depth of the branch after each place."""
    first, last, children = _build(symbols)
    suffix_of, count = [0] * len(first), 0
    for node, below in enumerate(children):
        if below is None:
            suffix_of[node] = count
            count += 1
    rank, branches = [0] * count, []
    place = depth = 0
    stack = [(0, 0)]
    while stack:
        node, above = stack.pop()
        if node < 0:
            branches.append(above)
            continue
        below = children[node]
        if below is None:
            rank[suffix_of[node]] = place
            place += 1
            continue
        depth = above + last[node] - first[node]
        order = sorted(below, reverse=True)
        for symbol in order[:-1]:
            stack.append((below[symbol], depth))
            stack.append((-1, depth))
        stack.append((below[order[-1]], depth))
    return np.array(rank, np.int64), np.array(branches, np.int32)


class SuffixTree:
    """Answers how far two suffixes agree.  The last symbol must occur nowhere else."""

    def __init__(self, symbols: list[int]):
        self.rank, branches = _tour(symbols)
        self.minima = [branches]
        width = 1
        while 2 * width <= len(branches):
            shorter = self.minima[-1]
            self.minima.append(np.minimum(shorter[:-width], shorter[width:]))
            width *= 2

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of each pair of different suffixes."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return out
