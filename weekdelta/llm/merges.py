"""Byte-pair merging of short symbol sequences, and which tokens may stand side by side.

A token sequence is the result of byte-pair encoding exactly if each token
encodes to itself and no merge joins symbols across a boundary of two
neighbours. That local rule lets an encoder work from left to right without
replaying the merges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import inf


class Merges:
    """``rank(a, b)`` gives the priority of merging two neighbours (lowest first), or None.

    A merged symbol must rank after the symbols that it is made of, as in every trained vocabulary.
    """

    def __init__(self, rank: Callable[[Sequence, Sequence], float | None]):
        self.rank = rank
        self._edges: dict[Sequence, tuple[list, list] | None] = {}

    def encode(self, text: Sequence) -> list:
        """Merge the symbols of ``text`` until no merge applies; meant for a few dozen symbols."""
        return self._merge(text)[0]

    def _merge(self, text: Sequence) -> tuple[list, tuple | None]:
        parts, last = [text[i:i + 1] for i in range(len(text))], None
        while len(parts) > 1:
            ranked = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:]))
                      if (rank := self.rank(*pair)) is not None]
            if not ranked:
                break
            rank, i = min(ranked)
            last = (*parts[i:i + 2], rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts, last

    def edges(self, token: Sequence) -> tuple[list, list] | None:
        """Symbols that stand at the left and right edge while ``token`` is merged, with the rank that ends each.

        None for a token that its own symbols do not merge to.
        """
        if token not in self._edges:
            parts, last = self._merge(token)
            if len(parts) > 1:
                self._edges[token] = None
            elif last is None:
                self._edges[token] = [(token, inf)], [(token, inf)]
            else:
                a, b, rank = last
                left, right = self.edges(a)[0], self.edges(b)[1]
                self._edges[token] = ([(token, inf), (a, rank), *left[1:]],
                                      [(token, inf), (b, rank), *right[1:]])
        return self._edges[token]

    def right_edge(self, token: Sequence) -> tuple:
        """What :meth:`joins` needs to know of a token in order to judge what comes after it."""
        return tuple(self.edges(token)[1])

    def joins(self, right_edge: tuple, token: Sequence) -> bool:
        """Whether a merge crosses from a token with this right edge into ``token``."""
        for a, a_ends in right_edge:
            for b, b_ends in self.edges(token)[0]:
                rank = self.rank(a, b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return True
        return False
