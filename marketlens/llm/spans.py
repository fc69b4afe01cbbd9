"""Found passages of a text: their order, their digest columns, and what they overlap."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by the order of ``kinds``, then by end."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def touching(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a passage overlaps any of ``spans``; its time hardly grows with their number."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts, reached = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reached[before - 1] > start

    return test
