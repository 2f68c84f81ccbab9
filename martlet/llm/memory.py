"""Memory of the Python workers that Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def gives_back(work: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """`work`, a function of batches, that returns its memory to the system at its end.

    A worker that waits for its next task would otherwise hold as much as its largest
    task took, beside the workers that are busy.
    """

    @functools.wraps(work)
    def run(batches: Iterable) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library keeps freed memory, and has this function.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run
