"""Trees as balanced parentheses: one bit for entering a node and one for leaving it."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A tree in which the parenthesis that closes each node is found by blocks.

    ``excess`` counts the nodes open after each place. It changes by one from place to place, so
    a block of places holds a certain excess exactly if that lies between the block's lowest and
    highest. Both are kept for each block, and for pairs of blocks, pairs of pairs and so on.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        count = -(-len(opens) // BLOCK)
        self.blocks = 1 << max(0, count - 1).bit_length()
        filled = np.full(self.blocks * BLOCK, self.excess[-1] if len(opens) else 0)
        filled[: len(opens)] = self.excess
        self.low, self.high = (np.zeros(2 * self.blocks, np.int64) for _ in range(2))
        self.low[self.blocks :], self.high[self.blocks :] = filled.reshape(-1, BLOCK).min(axis=1), filled.reshape(-1, BLOCK).max(axis=1)
        level = self.blocks
        while level > 1:
            for tree, best in ((self.low, np.minimum), (self.high, np.maximum)):
                tree[level // 2 : level] = best(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2

    def holds(self, node: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (self.low[node] <= target) & (target <= self.high[node])

    def scan(self, at: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place from ``at`` to the end of its block with the excess ``target``, else -1."""
        found, open_, at = np.full(len(at), -1), np.arange(len(at)), at.copy()
        while len(open_):
            open_ = open_[at[open_] < len(self.excess)]
            hit = self.excess[at[open_]] == target[open_]
            found[open_[hit]] = at[open_[hit]]
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] % BLOCK != 0]
        return found

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """For each opening parenthesis, the place of the one that closes it."""
        target = self.excess[at] - 1
        found = np.full(len(at), -1)
        inner = np.flatnonzero((at + 1) % BLOCK != 0)
        found[inner] = self.scan(at[inner] + 1, target[inner])
        far = np.flatnonzero(found < 0)
        node = at[far] // BLOCK + 1 + self.blocks
        # Up and to the right until a group of blocks holds the target, then down to its first one.
        climbing = np.arange(len(far))
        while len(climbing):
            node[climbing] //= node[climbing] & -node[climbing]
            climbing = climbing[~self.holds(node[climbing], target[far[climbing]])]
            node[climbing] += 1
        while len(down := np.flatnonzero(node < self.blocks)):
            left = 2 * node[down]
            node[down] = np.where(self.holds(left, target[far[down]]), left, left + 1)
        found[far] = self.scan((node - self.blocks) * BLOCK, target[far])
        return found
