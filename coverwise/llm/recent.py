"""A bounded memory of values that are costly to compute and asked for again and again."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Recent:
    """Values by text, computed in batches; texts not used for long are forgotten.

    ``compute`` gets a list of texts and returns their values in order.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int):
        self.compute, self.limit = compute, limit
        self.values, self.older = {}, {}

    def of(self, texts: set) -> dict:
        """A dictionary that holds the values of all ``texts``, until the next call."""
        missing = texts.difference(self.values)
        if len(self.values) + len(missing) > self.limit:
            self.values, self.older, missing = {}, self.values, texts
        self.values.update((text, self.older[text]) for text in missing if text in self.older)
        new = [text for text in missing if text not in self.values]
        if new:
            self.values.update(zip(new, self.compute(new)))
        return self.values
