"""Memory of reused Python workers."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory of this Python worker back to the system.

    Workers are reused from stage to stage and otherwise keep what earlier stages needed.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
