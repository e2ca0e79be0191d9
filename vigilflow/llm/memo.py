"""A bounded memo for values that many documents share, such as the ids of a word."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Memo(dict):
    """Computes a missing value with ``make`` and keeps it; starts afresh at ``limit`` entries.

    Long keys are computed each time, so that memory stays bounded by
    ``limit * longest`` characters.
    """

    def __init__(self, make: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key: Hashable):
        value = self.make(key)
        if not hasattr(key, "__len__") or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
