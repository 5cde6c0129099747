"""Release unused Python worker memory between tasks.

Spark reuses Python workers, and their allocators retain freed memory. Without an explicit release, a worker
stays at its peak memory usage, even during later stages when the JVM needs that memory.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return unused Arrow memory to the OS, along with freed numpy memory if libc supports ``malloc_trim``."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's ``result``, then return the result."""
    release_memory()
    return result


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap ``transform`` to release unused memory after it has processed all of a task's batches."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return wrapper
