"""Probabilistic automata learned from example strings.

A prefix tree counts how the examples go on after every prefix. States whose
continuations don't differ significantly are merged, which turns the tree into a
small automaton that also knows strings it has never seen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

CONFIDENCE = 0.05
_UNSEEN = 0.01  # weight of a step that no example took


@dataclass
class Automaton:
    """States with their visits, ends, and visits and target per next symbol."""

    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    counts: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def add(self, symbols: str) -> None:
        state = 0
        self.visits[0] += 1
        for s in symbols:
            if s not in self.steps[state]:
                self.steps[state][s] = len(self.visits)
                self.visits.append(0)
                self.ends.append(0)
                self.steps.append({})
                self.counts.append({})
            self.counts[state][s] = self.counts[state].get(s, 0) + 1
            state = self.steps[state][s]
            self.visits[state] += 1
        self.ends[state] += 1

    def likelihood(self, symbols: str) -> float:
        """Mean log2 probability per step of ``symbols``, its end included."""
        state: int | None = 0
        total = 0.0
        for s in symbols:
            seen = 0 if state is None else self.counts[state].get(s, 0)
            total += math.log2((seen or _UNSEEN) / ((self.visits[state] if state is not None else 0) + 1))
            state = self.steps[state].get(s) if state is not None else None
        seen = 0 if state is None else self.ends[state]
        total += math.log2((seen or _UNSEEN) / ((self.visits[state] if state is not None else 0) + 1))
        return total / (len(symbols) + 1)


def _differ(seen: int, of: int, other_seen: int, other_of: int, bound: float) -> bool:
    """Whether two shares differ more than chance allows (Hoeffding's bound)."""
    return abs(seen / of - other_seen / other_of) > bound * (of ** -0.5 + other_of ** -0.5)


def _compatible(m: Automaton, a: int, b: int, bound: float) -> bool:
    pairs = [(a, b)]
    while pairs:
        x, y = pairs.pop()
        nx, ny = m.visits[x], m.visits[y]
        if _differ(m.ends[x], nx, m.ends[y], ny, bound):
            return False
        for s in m.counts[x].keys() | m.counts[y].keys():
            if _differ(m.counts[x].get(s, 0), nx, m.counts[y].get(s, 0), ny, bound):
                return False
            if s in m.steps[x] and s in m.steps[y]:
                pairs.append((m.steps[x][s], m.steps[y][s]))
    return True


def _fold(m: Automaton, a: int, b: int) -> None:
    """Add the tree below ``b`` to state ``a``."""
    pairs = [(a, b)]
    while pairs:
        x, y = pairs.pop()
        m.visits[x] += m.visits[y]
        m.ends[x] += m.ends[y]
        for s, target in m.steps[y].items():
            m.counts[x][s] = m.counts[x].get(s, 0) + m.counts[y][s]
            if s in m.steps[x]:
                pairs.append((m.steps[x][s], target))
            else:
                m.steps[x][s] = target


def learn_automaton(examples: list[str], confidence: float = CONFIDENCE) -> Automaton:
    """Build the prefix tree of ``examples`` and merge compatible states."""
    m = Automaton()
    for example in sorted(examples):
        m.add(example)
    bound = math.sqrt(0.5 * math.log(2 / confidence))
    settled = [0]
    while True:
        known = set(settled)
        border = [(m.visits[t], s, x) for x in settled for s, t in m.steps[x].items() if t not in known]
        if not border:
            break
        _, symbol, parent = max(border)
        state = m.steps[parent][symbol]
        match = next((x for x in settled if _compatible(m, x, state, bound)), None)
        if match is None:
            settled.append(state)
        else:
            m.steps[parent][symbol] = match
            _fold(m, match, state)
    place = {x: i for i, x in enumerate(settled)}
    return Automaton([m.visits[x] for x in settled], [m.ends[x] for x in settled],
                     [{s: place[t] for s, t in m.steps[x].items()} for x in settled],
                     [m.counts[x] for x in settled])
