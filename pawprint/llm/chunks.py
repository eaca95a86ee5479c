"""Remembering what was computed for the pieces that texts repeat.

Text mostly repeats the same space-separated chunks. Where a result for a text can be put
together from results for its chunks, each distinct chunk is computed once per worker.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa

# Chunks remembered per worker before the memory starts anew (150 to 250 bytes each).
REMEMBERED = 500_000
# Longer chunks rarely repeat, so they are computed each time.
LONGEST = 100


# What the latest kind of task keeps in this worker process for its next tasks.
_kept: dict[Any, Any] = {}


def free_memory() -> None:
    """Drop what earlier tasks keep in this worker process, and give the memory that they used back to the system.

    Workers outlive their tasks, and allocators hold on to freed memory. Without this each
    executor carries the most that any kind of task took before.
    """
    _kept.clear()
    _give_back()


def _give_back() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def kept_in_worker(key: Any, build: Callable[[], Any]) -> Any:
    """``build()``, done once per worker process until tasks of another kind need its memory."""
    if key not in _kept:
        built = build()
        _kept.clear()
        _kept[key] = built
    _give_back()
    return _kept[key]


class ChunkMemory:
    """Values of chunks, computed for many unknown chunks in one call.

    A new memory frees what :func:`kept_in_worker` keeps, so that the memories of tasks of
    several kinds don't add up in workers that serve them all.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], remembered: int = REMEMBERED):
        free_memory()
        self._compute = compute
        self._known: dict[str, Any] = {}
        self._remembered = remembered

    def values(self, chunks: list[str]) -> list[Any]:
        """The value of each chunk, in order; no value may be None."""
        found = list(map(self._known.get, chunks))
        places = [k for k, v in enumerate(found) if v is None]
        if not places:
            return found
        missing = list({chunks[k] for k in places})
        new = dict(zip(missing, self._compute(missing)))
        for k in places:
            found[k] = new[chunks[k]]
        if len(self._known) + len(new) > self._remembered:
            self._known.clear()
        self._known.update((c, v) for c, v in new.items() if len(c) <= LONGEST)
        return found
