"""Arrays and a priority queue backed by the executor's local disk.

The backing files are anonymous temporary files in Spark's spill directories, and are deleted along with the objects
that own them. They are private to one task, so a retried task simply recreates them.
"""

import os
import tempfile
from collections import defaultdict, deque
from typing import IO

import numpy as np

from faultledger.llm.arrays import find_run_offsets


def create_memmap_array(length: int, dtype: np.dtype | type) -> np.ndarray:
    """Create a zero-filled memory-mapped array, which the OS can page out when memory is low."""
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=max(length, 1)))[:length]


def create_spill_file() -> IO[bytes]:
    """Create an anonymous temporary file in the executor's spill directory."""
    local_dirs = [
        path
        for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        if os.path.isdir(path)
    ]
    return tempfile.TemporaryFile(
        dir=local_dirs[os.getpid() % len(local_dirs)] if local_dirs else None
    )


class DiskQueue:
    """A priority queue of records with small integer priorities, FIFO within each priority.

    When the buffers exceed ``memory`` bytes, the records needed last are spilled to disk, one extent per priority.
    """

    def __init__(self, dtype: np.dtype, memory: int):
        self._dtype, self._memory = dtype, memory
        self._buffers: dict[int, bytearray] = defaultdict(bytearray)
        self._extents: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._buffered = 0
        self._file = create_spill_file()

    def close(self) -> None:
        """Close the spill file and release its disk space."""
        self._file.close()

    def push(self, records: np.ndarray, priorities: np.ndarray) -> None:
        """Add records to the queue. This is fastest when records of equal priority are contiguous."""
        data = records.view(np.uint8).data
        run_offsets = find_run_offsets(priorities)
        byte_offsets = (run_offsets * records.itemsize).tolist()
        for priority, start, stop in zip(
            priorities[run_offsets[:-1]].tolist(), byte_offsets, byte_offsets[1:]
        ):
            self._buffers[priority] += data[start:stop]
        self._buffered += records.nbytes
        if self._buffered > self._memory:
            self._spill()

    def pop(self, priority: int, max_records: int) -> np.ndarray:
        """Remove and return up to ``max_records`` records of the given priority, oldest first."""
        from_disk = bytearray()
        max_bytes = max_records * self._dtype.itemsize
        extents = self._extents[priority]
        while extents and len(from_disk) < max_bytes:
            start, stop = extents.popleft()
            self._file.seek(start)
            from_disk += self._file.read(min(stop - start, max_bytes - len(from_disk)))
            if self._file.tell() < stop:
                extents.appendleft((self._file.tell(), stop))
        from_memory = self._buffers[priority][: max_bytes - len(from_disk)]
        del self._buffers[priority][: len(from_memory)]
        self._buffered -= len(from_memory)
        return np.frombuffer(
            from_disk + from_memory if from_disk else from_memory, self._dtype
        )

    def _spill(self) -> None:
        for priority in sorted(self._buffers, reverse=True):
            if self._buffered <= self._memory // 2:
                break
            start = self._file.seek(0, os.SEEK_END)
            bytes_written = self._file.write(self._buffers.pop(priority))
            self._extents[priority].append((start, start + bytes_written))
            self._buffered -= bytes_written
