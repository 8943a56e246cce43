"""Probabilistic automata inferred from example strings.

A prefix tree counts how the examples continue. States whose continuations are
statistically alike are merged, which turns the tree into a small automaton
that gives any string a likelihood.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterable

CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
CLASS = {char: chars for chars in CLASSES for char in chars}
END = ""
PRIOR = 20


def free_symbols(examples: Iterable[str]) -> dict[str, str]:
    """The symbol of each letter and digit, which is the set of all characters
    that stand in its place. Classes of characters that follow one another
    about as often as chance has them share a symbol: in a random string digits
    and letters alternate freely, and telling them apart would split its states
    until each has seen one example."""
    single, pairs = Counter[str](), Counter[tuple[str, str]]()
    for example in examples:
        classes = [CLASS.get(char, char) for char in example]
        single.update(classes)
        pairs.update(zip(classes, classes[1:]))
    group = {chars: {chars} for chars in CLASSES}
    for a in CLASSES:
        for b in CLASSES:
            usual = single[a] * single[b] / max(1, single.total())
            if usual and group[a] is not group[b] and min(pairs[a, b], pairs[b, a]) > usual / 2:
                group[a] |= group[b]
                for other in group[b]:
                    group[other] = group[a]
    return {char: "".join(sorted(group[chars])) for char, chars in CLASS.items()}


class Automaton:
    """States number from 0. ``moves[state][symbol]`` is the next state and
    ``counts[state][symbol]`` how many examples took that move; the empty
    symbol ends a string. Symbols are sets of characters; those other than
    letters and digits stand for themselves."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.01):
        self.moves: list[dict[str, int]] = [{}]
        self.counts: list[Counter[str]] = [Counter()]
        self.limit = math.sqrt(0.5 * math.log(2 / confidence))
        examples = list(examples)
        self.symbols = free_symbols(examples)
        for example in examples:
            state = 0
            for char in example:
                symbol = self.symbols.get(char, char)
                self.counts[state][symbol] += 1
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = len(self.moves)
                    self.moves.append({})
                    self.counts.append(Counter())
                state = self.moves[state][symbol]
            self.counts[state][END] += 1
        self._merge_all()

    def _alike(self, a: int, b: int) -> bool:
        """Whether no continuation of the two states differs by more than
        chance allows (Hoeffding's bound), here or further on."""
        pairs = deque([(a, b)])
        while pairs:
            a, b = pairs.popleft()
            n, m = self.counts[a].total(), self.counts[b].total()
            bound = self.limit * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][symbol] / n - self.counts[b][symbol] / m) > bound:
                    return False
                if symbol in self.moves[a] and symbol in self.moves[b]:
                    pairs.append((self.moves[a][symbol], self.moves[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state it is merged with."""
        pairs = deque([(into, tree)])
        while pairs:
            into, tree = pairs.popleft()
            self.counts[into] += self.counts[tree]
            for symbol, after in self.moves[tree].items():
                if symbol in self.moves[into]:
                    pairs.append((self.moves[into][symbol], after))
                else:
                    self.moves[into][symbol] = after

    def _merge_all(self) -> None:
        settled, border = [0], deque((0, symbol) for symbol in sorted(self.moves[0]))
        while border:
            parent, symbol = border.popleft()
            state = self.moves[parent][symbol]
            if state in settled:
                continue
            same = next((other for other in settled if self._alike(other, state)), None)
            if same is None:
                settled.append(state)
                border.extend((state, after) for after in sorted(self.moves[state]))
            else:
                self.moves[parent][symbol] = same
                self._fold(same, state)
                border.extend((s, after) for s in settled for after in sorted(self.moves[s]) if self.moves[s][after] not in settled)
        self.states = settled

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability that the automaton writes
        ``text``. Every state also allows any of 64 characters with the
        weight of ``PRIOR`` examples, so one that few examples reached does
        not repeat them by heart."""
        state: int | None = 0
        total = 0.0
        for char in [*text, END]:
            symbol = self.symbols.get(char, char)
            if state is None:
                total += math.log(1e-3 / 64)
                continue
            counts = self.counts[state]
            size = max(1, len(symbol))
            total += math.log((counts[symbol] / size + PRIOR / 64) / (counts.total() + PRIOR))
            state = self.moves[state].get(symbol)
        return total
