"""One deterministic automaton for many regexes, run over all texts of a batch at once.

The regexes are read backwards and compiled together by subset construction, then minimised.
One pass over the bytes, from last to first, thus finds every place where a match of any rule
begins.  Texts are cut at bytes after which the state is the same whatever came before, and
the pieces advance side by side, one numpy step for each byte position.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np

# Pieces are cut at the first possible byte after so many.
PIECE = 192


class _Graph:
    """Nondeterministic automaton: edges on byte sets, and free moves."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, items, to: int, fold: bool) -> int:
        """The node from which ``items``, read backwards, lead to ``to``."""
        for kind, value in items:  # the first item is read last
            to = self._item(kind, value, to, fold)
        return to

    def _item(self, kind, value, to: int, fold: bool) -> int:
        if kind in (op.LITERAL, op.NOT_LITERAL, op.IN):
            start = self.node()
            self.edges[start].append((_bytes(kind, value, fold), to))
            return start
        if kind is op.SUBPATTERN:
            return self.add(value[3], to, fold)
        if kind is op.BRANCH:
            start = self.node()
            self.free[start] = [self.add(branch, to, fold) for branch in value[1]]
            return start
        if kind is op.MAX_REPEAT:
            least, most, items = value
            if most is op.MAXREPEAT:
                loop = self.node()
                self.free[loop] = [to, self.add(items, loop, fold)]
                to = loop
            else:
                for _ in range(most - least):
                    start = self.node()
                    self.free[start] = [to, self.add(items, to, fold)]
                    to = start
            for _ in range(least):
                to = self.add(items, to, fold)
            return to
        raise ValueError(f"not supported in a rule: {kind}")

    def closure(self, nodes) -> frozenset[int]:
        seen, open_nodes = set(nodes), list(nodes)
        while open_nodes:
            for n in self.free[open_nodes.pop()]:
                if n not in seen:
                    seen.add(n)
                    open_nodes.append(n)
        return frozenset(seen)


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    negated = kind is op.NOT_LITERAL
    for k, v in value if kind is op.IN else [(op.LITERAL, value)]:
        if k is op.NEGATE:
            negated = True
        elif k is op.RANGE:
            found.update(range(v[0], v[1] + 1))
        elif k is op.LITERAL:
            found.add(v)
        else:
            raise ValueError(f"not supported in a rule: {k}")
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
    return frozenset(set(range(256)) - found if negated else found)


def _minimise(moves: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text tells apart; ``accepts`` has a set of rules (bits) for each."""
    part = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([part, part[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == part.max():
            break
        part = finer
    first = np.unique(part, return_index=True)[1]
    return np.concatenate([[part[0]], part]), np.column_stack([accepts[first], part[moves[first]]])


class Automaton:
    """Where matches of ``patterns`` (bytes regexes) begin."""

    def __init__(self, patterns: list[re.Pattern]):
        graph = _Graph()
        ends = [graph.node() for _ in patterns]
        starts = [graph.add(_parser.parse(p.pattern, p.flags), end, bool(p.flags & re.IGNORECASE))
                  for p, end in zip(patterns, ends)]
        begin = graph.closure(starts)
        states, table, accepts = {begin: 0}, [], []
        for state in (queue := [begin]):
            accepts.append(sum(1 << k for k, end in enumerate(ends) if end in state))
            edges = [e for n in state for e in graph.edges[n]]
            row, seen = np.zeros(256, np.int64), {}
            for b in range(256):
                reached = frozenset(to for on, to in edges if b in on)
                if reached not in seen:  # a match may begin anywhere, so the start is always on
                    new = seen[reached] = graph.closure(reached) | begin
                    if new not in states:
                        states[new] = len(states)
                        queue.append(new)
                row[b] = states[seen[reached]]
            table.append(row)
        part, merged = _minimise(np.array(table), np.array(accepts))
        order = np.argsort(merged[:, 0] != 0, kind="stable")  # accepting states come last
        place = np.argsort(order)
        self.start = int(place[part[0]])
        self.accepts = merged[order, 0]
        self.moves = place[merged[order, 1:]].astype(np.int32)
        self.plain = int((self.accepts == 0).sum())
        self.resets = (self.moves == self.moves[:1]).all(axis=0)

    def starts(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` at which a match within one text begins, in order, and the set
        of rules (as bits) that match there.  ``limits`` says where texts begin and end."""
        cuts = np.flatnonzero(self.resets[data]) + 1
        cuts = cuts[np.diff(cuts // PIECE, prepend=-1) > 0]
        ends = np.union1d(cuts, limits[1:])
        ends = ends[ends > 0]
        sizes = np.diff(ends, prepend=0)
        order = np.argsort(-sizes, kind="stable")
        at, sizes = ends[order] - 1, sizes[order]
        state = np.full(len(at), self.start, np.int32)
        flat = self.moves.ravel()
        active = len(at) - np.searchsorted(sizes[::-1], np.arange(1, (sizes[0] if len(sizes) else 0) + 1))
        places, rules = [], []
        for step, n in enumerate(active.tolist()):
            now = at[:n] - step
            state = flat[state[:n] * 256 + data[now]]
            hit = np.flatnonzero(state >= self.plain)
            if len(hit):
                places.append(now[hit])
                rules.append(self.accepts[state[hit]])
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places, rules = np.concatenate(places), np.concatenate(rules)
        order = np.argsort(places)
        return places[order], rules[order]
