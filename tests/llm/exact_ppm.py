"""Symbol-by-symbol reference implementation of PPM with escape method C and exclusion."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

END = 256


class ReferencePpm:
    def __init__(self, texts: Iterable[bytes], order: int):
        self.order = order
        self.followers: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._steps(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][symbol] += 1

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.followers.get(context[backoff:]):
                total = len(counts) + sum(
                    n for candidate, n in counts.items() if candidate not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (END + 1 - len(excluded))

    def bits(self, text: bytes) -> float:
        return -sum(math.log2(self.probability(*step)) for step in self._steps(text))

    def _steps(self, text: bytes) -> Iterator[tuple[tuple, int]]:
        symbols = (*[END] * self.order, *text, END)
        for pos in range(self.order, len(symbols)):
            yield symbols[pos - self.order : pos], symbols[pos]
