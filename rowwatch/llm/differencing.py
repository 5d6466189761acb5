"""Karmarkar-Karp differencing into any number of parts.

A partial partition is a list of slots ``(sum, members)`` from largest to
smallest; slots it lacks are empty.  Differencing takes the two partial
partitions with the largest spread and lays one on the other in opposite order,
so the largest slot of one meets the smallest of the other, until one is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

Slot = tuple[int, object]


def _by_sum(slot: Slot) -> int:
    return -slot[0]


def _spread(slots: list[Slot], parts: int) -> int:
    return slots[0][0] - (slots[-1][0] if len(slots) == parts else 0)


def _laid_on(a: list[Slot], b: list[Slot], parts: int) -> list[Slot]:
    alone = max(0, parts - len(b))  # slots of a that meet an empty slot of b
    met = a[alone:]
    rest = len(b) - len(met)
    pairs = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(met, reversed(b[rest:]), strict=True)]
    return sorted(a[:alone] + b[:rest] + pairs, key=_by_sum)


def difference(partitions: Iterable[list[Slot]], parts: int) -> list[Slot]:
    """The one partition that is left, with at most ``parts`` slots; ties go to the earlier partition."""
    heap = [(-_spread(p, parts), i, p) for i, p in enumerate(partitions) if p]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        a = heapq.heappop(heap)[2]
        b = heap[0][2]
        made = _laid_on(a, b, parts)
        number += 1
        heapq.heapreplace(heap, (-_spread(made, parts), -number, made))
    return heap[0][2] if heap else []


def members(nested: object) -> Iterator[object]:
    """The members of a slot; members themselves are never tuples."""
    stack = [nested]
    while stack:
        top = stack.pop()
        if isinstance(top, tuple):
            stack += top
        else:
            yield top
