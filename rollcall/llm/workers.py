"""Reduce the memory footprint of an executor's Python workers between tasks."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing_memory(task: Task) -> Task:
    """Wrap a task so that its worker releases unused memory to the OS on completion.

    Workers are reused, so their allocators would otherwise retain it through all later stages.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return wrapper
