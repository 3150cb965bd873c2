"""Probabilistic automata learned from example strings by merging states.

The examples form a prefix tree that counts how often each state is reached,
left by each character and ended in.  States whose futures do not differ by more
than chance are merged, outward from the root.  What remains tells fixed parts
of a format (a prefix, a separator, groups of digits) from its random parts.

Branches follow the class of a character (digit, hexadecimal letter, other
letter, sign), so that few examples suffice; within a class, each state keeps
its own frequencies of characters.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable

#: Characters that lead to the same state; any other one is a class of its own.
CLASSES = [string.digits, "abcdef", string.ascii_lowercase[6:], "ABCDEF", string.ascii_uppercase[6:]]
_CLASS = {char: members[0] for members in CLASSES for char in members}
_SIZE = {members[0]: len(members) for members in CLASSES}


def class_of(char: str) -> str:
    return _CLASS.get(char, char)


class Automaton:
    """``alpha`` is the chance at which states that are alike may be kept
    apart; each state leaves the share ``unseen`` to classes that it has not met."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05, unseen: float = 1e-3):
        self.next: list[dict[str, int]] = []  # by class
        self.taken: list[Counter] = []  # by character; the end counts as the empty one
        self.reached: list[int] = []
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._new_state()
        for example in examples:
            self._add(example)
        self._derive(self._merge_states(), unseen)

    def _new_state(self) -> int:
        self.next.append({})
        self.taken.append(Counter())
        self.reached.append(0)
        return len(self.next) - 1

    def _add(self, example: str) -> None:
        state = 0
        for char in example:
            self.reached[state] += 1
            self.taken[state][char] += 1
            kind = class_of(char)
            if kind not in self.next[state]:
                self.next[state][kind] = self._new_state()
            state = self.next[state][kind]
        self.reached[state] += 1
        self.taken[state][""] += 1

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no share differs by more than chance allows (Hoeffding), here and in what follows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.reached[a], self.reached[b]
            bound = self.bound * (n ** -0.5 + m ** -0.5)
            if bound >= 1:  # too few examples to tell anything
                continue
            chars = self.taken[a].keys() | self.taken[b].keys()
            if any(abs(self.taken[a][c] / n - self.taken[b][c] / m) > bound for c in chars):
                return False
            shares = Counter()
            for c in chars:
                shares[class_of(c)] += self.taken[a][c] / n - self.taken[b][c] / m
            if any(abs(s) > bound for s in shares.values()):
                return False
            pairs.extend((self.next[a][k], self.next[b][k]) for k in self.next[a].keys() & self.next[b].keys())
        return True

    def _fit(self, state: int, other: int) -> float:
        """How well the classes that leave ``state`` explain those that leave ``other``."""
        mine, theirs = Counter(), Counter()
        for counts, by_class in ((self.taken[state], mine), (self.taken[other], theirs)):
            for char, n in counts.items():
                by_class[class_of(char)] += n
        return sum(n * math.log(mine[k] / self.reached[state] + 1e-3) for k, n in theirs.items())

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the subtree ``tree`` to ``into`` and what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.reached[a] += self.reached[b]
            self.taken[a].update(self.taken[b])
            for kind, follower in self.next[b].items():
                if kind in self.next[a]:
                    pairs.append((self.next[a][kind], follower))
                else:
                    self.next[a][kind] = follower

    def _merge_states(self) -> list[int]:
        """The states that stay.  The most used state next to them joins the one
        that explains it best, of those it is compatible with, or stays itself."""
        settled = [0]
        while True:
            border = [(self.reached[t], s, k) for s in settled for k, t in self.next[s].items() if t not in settled]
            if not border:
                return settled
            _, parent, kind = max(border)
            state = self.next[parent][kind]
            fitting = [s for s in settled if self._compatible(s, state)]
            if fitting:
                self.next[parent][kind] = best = max(fitting, key=lambda s: self._fit(s, state))
                self._fold(best, state)
            else:
                settled.append(state)

    def _derive(self, states: list[int], unseen: float) -> None:
        """Log probabilities of characters and their followers, for each state."""
        place = {s: i for i, s in enumerate(states)}
        self.rare = math.log(unseen / 96)
        self.steps: list[dict[str, tuple[float, int]]] = []
        for s in states:
            by_class = Counter()
            for char, n in self.taken[s].items():
                by_class[class_of(char)] += n
            steps = {}
            for kind, n in by_class.items():
                for char in next((c for c in CLASSES if c[0] == kind), [kind]):
                    share = n / self.reached[s] * (self.taken[s][char] + 1) / (n + _SIZE.get(kind, 1))
                    steps[char] = math.log((1 - unseen) * share), place[self.next[s][kind]] if kind else 0
            self.steps.append(steps)
        del self.next, self.taken, self.reached

    def likelihood(self, text: str) -> float:
        """The log probability of ``text``, never infinite.  A character that its
        state has not met is taken as the first of a new string."""
        state, total = 0, 0.0
        for char in text:
            step = self.steps[state].get(char)
            if step is None:
                total += self.rare
                step = self.steps[0].get(char, (0.0, 0))
            total += step[0]
            state = step[1]
        end = self.steps[state].get("")
        return total + (end[0] if end else self.rare)
