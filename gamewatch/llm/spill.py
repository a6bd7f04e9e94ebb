"""Arrays and queues that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are private to one task and stored in the executor's local
directories. They are anonymous and deleted when the task ends, so nothing else can depend on them
and losing an executor only causes a task retry.
"""

import os
import tempfile
from collections import defaultdict, deque
from typing import BinaryIO

import numpy as np


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def spillable_zeros(length: int, dtype: type, memory: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it has more than ``memory`` elements."""
    if length <= memory:
        return np.zeros(length, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillBuffer:
    """An append-only array buffer that spills to disk above ``memory`` elements."""

    def __init__(self, dtype: type, memory: int) -> None:
        self._dtype, self._memory = dtype, memory
        self._parts = [np.zeros(0, dtype)]
        self._file = None
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        """Append values to the buffer."""
        self._parts.append(np.ascontiguousarray(values, self._dtype))
        self.length += len(values)
        if self.length > self._memory:
            self._file = self._file or _create_spill_file()
            self._file.writelines(self._parts)
            self._parts.clear()

    def finish(self) -> np.ndarray:
        """Return all values as one array. Do not append after calling this."""
        if self._file is None:
            self._parts = [np.concatenate(self._parts)]
            return self._parts[0]
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketQueue:
    """A spillable priority queue of packed 64-bit entries, FIFO within each bucket."""

    def __init__(self, memory: int) -> None:
        self._memory = memory
        self._in_memory = 0
        self._file = None
        self._held = defaultdict(deque)
        self._spilled = defaultdict(deque)

    def push(self, bucket: int, entries: np.ndarray) -> None:
        """Append entries to a bucket."""
        self._held[bucket].append(entries.tobytes())
        self._in_memory += len(entries)
        if self._in_memory > self._memory:
            self._spill()

    def pop(self, bucket: int, limit: int) -> np.ndarray:
        """Remove and return a bucket's oldest ``limit`` entries, or all of them if it has fewer."""
        spilled = self._spilled[bucket]
        buffered = self._held[bucket]
        chunks, remaining_bytes = [], 8 * limit
        while remaining_bytes and spilled:
            start, size = spilled.popleft()
            if size > remaining_bytes:
                spilled.appendleft((start + remaining_bytes, size - remaining_bytes))
            self._file.seek(start)
            chunks.append(self._file.read(min(size, remaining_bytes)))
            remaining_bytes -= len(chunks[-1])
        while remaining_bytes and buffered:
            data = buffered.popleft()
            if len(data) > remaining_bytes:
                buffered.appendleft(data[remaining_bytes:])
            chunks.append(data[:remaining_bytes])
            remaining_bytes -= len(chunks[-1])
            self._in_memory -= len(chunks[-1]) // 8
        return np.frombuffer(b"".join(chunks), np.int64)

    def close(self) -> None:
        """Close and delete the spill file, if any."""
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        self._file.seek(0, os.SEEK_END)
        for bucket, buffered in self._held.items():
            if buffered:
                self._spilled[bucket].append(
                    (self._file.tell(), sum(map(len, buffered)))
                )
                self._file.writelines(buffered)
                buffered.clear()
        self._in_memory = 0
