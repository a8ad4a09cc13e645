"""Suffix trees of number sequences, and how far two of their suffixes agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 to ``letters``.

    A node and a letter lead to the child whose edge starts with that letter.  The
    number 0 ends the sequence.  Takes about 400 bytes for each number of the
    sequence while it is built.
    """

    def __init__(self, sequence: np.ndarray, letters: int):
        self.letters = letters
        self.size = len(sequence)
        text = [*sequence.tolist(), 0]
        end_of_text = len(text)
        step = letters + 1
        start, end, link, depth, edges = [0], [0], [0], [0], {}
        node, edge, length, waiting = 0, 0, 0, 0
        for i, letter in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if length == 0:
                    edge = i
                key = node * step + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i)
                    end.append(end_of_text)
                    link.append(0)
                    depth.append(end_of_text - i + waiting - 1)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[child]
                    along = end[child] - first
                    if length >= along:
                        edge += along
                        length -= along
                        node = child
                        continue
                    if text[first + length] == letter:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = edges[key] = len(start)
                    start += (first, i)
                    end += (first + length, end_of_text)
                    link += (0, 0)
                    depth += (waiting - 1, end_of_text - i + waiting - 1)
                    start[child] = first + length
                    edges[split * step + text[first + length]] = child
                    edges[split * step + letter] = split + 1
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._depth = np.array(depth)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self._parents, self._letters = np.divmod(keys, step)
        self._children = np.fromiter(edges.values(), np.int64, len(edges))

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk round the tree: suffixes in the order of their leaves, and where the walk turns.

        The second array holds, for each two leaves next to each other, the depth of
        the node at which the walk turns from one to the other, which is their lowest
        common ancestor.  ``descending`` reverses the order of all letters except the
        end of the sequence.
        """
        letters = (self.letters + 1 - self._letters) % (self.letters + 1) if descending else self._letters
        # The last child put on the stack is the first one visited.
        order = np.lexsort((-letters, self._parents))
        children = self._children[order].tolist()
        degree = np.bincount(self._parents, minlength=len(self._depth))
        first = [0, *np.cumsum(degree).tolist()]
        visited, stack = [], [0]
        while stack:
            node = stack.pop()
            visited.append(node)
            stack += children[first[node] : first[node + 1]]
        walk = np.array(visited)
        parent = np.zeros(len(self._depth), np.int64)
        parent[self._children] = self._parents
        leaf = np.flatnonzero(degree[walk] == 0)
        # The node visited after a leaf is a later child of the place of the turn.
        turns = self._depth[parent[walk[leaf[:-1] + 1]]]
        return self.size + 1 - self._depth[walk[leaf]], turns.astype(np.int32)


class CommonPrefixes:
    """Lengths of common prefixes of suffixes, each in constant time from a tour of their tree."""

    def __init__(self, leaves: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._least = [turns]
        while (width := 1 << len(self._least) - 1) * 2 <= len(turns):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-width], last[width:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``a`` and at ``b``, two different places, share."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for step in np.unique(level).tolist():
            at = np.flatnonzero(level == step)
            least = self._least[step]
            out[at] = np.minimum(least[low[at]], least[high[at] - (1 << step)])
        return out
