"""Helpers that reduce per-job Spark overhead for iterative fits that make hundreds of passes over cached data."""

import gc
import os
import pickle
import socket
from collections.abc import Callable
from contextlib import suppress
from functools import cached_property
from typing import Any

from pyspark import StorageLevel, cloudpickle

# The JVM already sees blocks as bytes. Caching them deserialized avoids decompressing them on every pass.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
LARGE_ARRAY_BYTES = 30_000_000
# The package is pickled by value, so its module globals do not persist across tasks on a worker.
PREPARED_WORKER_ENV_VAR = "DOCKTIDE_PREPARED_WORKER"


class PickleCachedFunction:
    """Wraps a task function so that it and its helpers are pickled once and the bytes are reused by later jobs."""

    def __init__(self, function: Callable):
        self.function = function

    def __call__(self, *args: Any) -> Any:
        return self.function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._code,)

    @cached_property
    def _code(self) -> bytes:
        return cloudpickle.dumps(self.function)


def prepare_worker() -> None:
    """Tune each Python worker once to remove three overheads, each of which costs as much as a short pass.

    ``gc.freeze`` stops the garbage collection after every task from scanning loaded modules. Allocating and freeing a
    large array makes the C allocator reuse memory for smaller ones instead of requesting new pages for every block.
    ``TCP_NODELAY`` disables Nagle's algorithm, which can delay the end of a result by 40 ms.
    """
    if os.environ.get(PREPARED_WORKER_ENV_VAR) != str(os.getpid()):
        os.environ[PREPARED_WORKER_ENV_VAR] = str(os.getpid())
        gc.collect()
        for sock in [obj for obj in gc.get_objects() if type(obj) is socket.socket]:
            with suppress(OSError):
                sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
        gc.freeze()
        bytes(LARGE_ARRAY_BYTES)
