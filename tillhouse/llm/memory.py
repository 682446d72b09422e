"""Reduce the memory footprint of Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the operating system.

    Arrow and NumPy use separate allocators, and both retain freed memory. Spark reuses Python
    workers, so that memory would count against the executor in all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
