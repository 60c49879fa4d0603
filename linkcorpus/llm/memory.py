"""Memory of Python workers, which Spark keeps from one step to the next."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable, Hashable

import pyarrow as pa

_kept: dict = {}

# Only glibc has it, and needs it: it keeps freed memory for later.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def kept(key: Hashable, make: Callable):
    """The model that this worker keeps between tasks; it keeps one, so another key replaces it."""
    if key not in _kept:
        drop_kept()
        _kept[key] = make()
    return _kept[key]


def drop_kept() -> None:
    """Free the model of earlier tasks, for a step that builds a large one of its own."""
    if _kept:
        _kept.clear()
        gc.collect()  # a model may refer to itself
        give_back()


def give_back() -> None:
    """Return to the system what Arrow and the C library still hold of batches that are done.

    Otherwise a step that follows has that much less memory on the same executor.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
