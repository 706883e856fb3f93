"""External-memory arrays and a priority queue that spill pages to shared storage when they exceed a task's memory."""

from __future__ import annotations

import ctypes
import math
import sys
import uuid
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from haulstream.llm.storage import resolve_filesystem

_CODEC = "lz4"
_LOOKUP_BLOCKS = 64
_MERGE_FACTOR = 4


class PagePool:
    """An LRU cache of immutable pages that spills to files when it exceeds ``memory_bytes``.

    Spill files are private to the task and go in a new subdirectory of ``spill_dir``, which is deleted on exit. Memory
    is also returned to the OS on exit, because the worker process outlives its task.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self._store, parent_dir = resolve_filesystem(spill_dir)
        self._folder = f"{parent_dir}/pages-{uuid.uuid4().hex}"
        self._room = memory_bytes
        self.block_rows = max(memory_bytes // 3072, 8)
        self._cached: OrderedDict[int, np.ndarray] = OrderedDict()
        self._written: dict[int, tuple[np.dtype, tuple[int, ...]]] = {}
        self._numbers = count()
        self.bytes_written = 0

    def __enter__(self) -> PagePool:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.clear()
        self._written.clear()
        _release_unused_memory()
        if self.bytes_written:
            self._store.delete_dir(self._folder)

    def add(self, page: np.ndarray) -> int:
        """Add a page to the pool and return its id."""
        self._cache(page_id := next(self._numbers), page)
        return page_id

    def get(self, page_id: int) -> np.ndarray:
        """Return a page, loading it from its spill file on a cache miss."""
        if page_id not in self._cached:
            dtype, shape = self._written[page_id]
            with self._store.open_input_stream(
                f"{self._folder}/{page_id}", _CODEC
            ) as file:
                self._cache(
                    page_id,
                    np.ndarray(
                        shape, dtype, file.read(dtype.itemsize * math.prod(shape))
                    ),
                )
        self._cached.move_to_end(page_id)
        return self._cached[page_id]

    def release(self, page_id: int) -> None:
        """Remove a page from the cache and delete its spill file, if any."""
        if (page := self._cached.pop(page_id, None)) is not None:
            self._room += page.nbytes
        if self._written.pop(page_id, None):
            self._store.delete_file(f"{self._folder}/{page_id}")

    def _cache(self, page_id: int, page: np.ndarray) -> None:
        self._room -= page.nbytes
        while self._room < 0 and self._cached:
            evicted_id, evicted_page = self._cached.popitem(last=False)
            self._room += evicted_page.nbytes
            if evicted_id not in self._written:
                if not self.bytes_written:
                    self._store.create_dir(self._folder)
                with self._store.open_output_stream(
                    f"{self._folder}/{evicted_id}", _CODEC
                ) as file:
                    file.write(evicted_page.tobytes())
                self._written[evicted_id] = evicted_page.dtype, evicted_page.shape
                self.bytes_written += evicted_page.nbytes
        self._cached[page_id] = page


def _release_unused_memory() -> None:
    """Return freed memory retained by the Arrow and glibc allocators to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


class Spool:
    """A write-once array built from blocks of any size and stored as fixed-length pages.

    Setting ``for_lookups`` uses fewer, larger pages for random access.
    """

    def __init__(
        self, pool: PagePool, blocks: Iterable[np.ndarray], for_lookups: bool = False
    ):
        self._pool, self._numbers, self.size = pool, [], 0
        self._block_rows = self._page_rows = 1
        buffer: list[np.ndarray] = []
        for block in filter(len, blocks):
            self._block_rows = max(pool.block_rows * 3 // max(block[0].size, 3), 1)
            self._page_rows = self._block_rows * (_LOOKUP_BLOCKS if for_lookups else 1)
            buffer.append(block)
            self.size += len(block)
            if n_full_pages := self.size // self._page_rows - len(self._numbers):
                *pages, remainder = np.split(
                    np.concatenate(buffer),
                    self._page_rows * np.arange(1, n_full_pages + 1),
                )
                self._numbers += [pool.add(page.copy()) for page in pages]
                buffer = [remainder.copy()]
        if self.size % self._page_rows:
            self._numbers.append(pool.add(np.concatenate(buffer)))

    def __del__(self) -> None:
        for page_id in self._numbers:
            self._pool.release(page_id)

    def __iter__(self) -> Iterator[np.ndarray]:
        for page in map(self._pool.get, self._numbers):
            yield from np.split(
                page, range(self._block_rows, len(page), self._block_rows)
            )

    def __reversed__(self) -> Iterator[np.ndarray]:
        for page in map(self._pool.get, reversed(self._numbers)):
            yield page[::-1]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the elements of a one-dimensional spool at ``indices``, fetching each page at most once."""
        if len(self._numbers) == 1:
            return self._pool.get(self._numbers[0])[indices]
        page_indices = indices // self._page_rows
        order = np.argsort(
            page_indices.astype(np.min_scalar_type(len(self._numbers))), kind="stable"
        )
        offsets = (indices - page_indices * self._page_rows)[order]
        result = np.empty(len(indices), np.int64)
        start = 0
        for page_id, end in zip(
            self._numbers, np.bincount(page_indices).cumsum().tolist()
        ):
            if end > start:
                result[order[start:end]] = self._pool.get(page_id)[offsets[start:end]]
            start = end
        return result


class _SortedRun:
    """A run of sorted rows that keeps one block in memory at a time."""

    def __init__(self, blocks: Iterable[np.ndarray], size: int):
        self.blocks, self.size = filter(len, blocks), size
        self.rows = next(self.blocks)

    def advance(self, n_rows: int) -> None:
        self.size -= n_rows
        self.rows = (
            self.rows[n_rows:]
            if n_rows < len(self.rows) or not self.size
            else next(self.blocks)
        )


class SpillQueue:
    """A priority queue of integer rows keyed by their first column, with FIFO ordering for equal keys.

    Rows are added and removed in batches. Each push creates a sorted run, and newer runs are merged into a spool once
    their total size reaches ``_MERGE_FACTOR`` times that of an older run, so the number of runs stays logarithmic.
    """

    def __init__(self, pool: PagePool):
        self._pool = pool
        self._runs: list[_SortedRun] = []
        self._sources = np.empty(0, np.int64)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push_sorted(self, blocks: Iterable[np.ndarray], size: int) -> None:
        """Add ``size`` rows that are already sorted."""
        if not size:
            return
        self._runs.append(_SortedRun(blocks, size))
        n_newer_rows, merge_start = 0, None
        for run_index in reversed(range(len(self._runs))):
            merge_start = (
                run_index
                if n_newer_rows >= _MERGE_FACTOR * self._runs[run_index].size
                else merge_start
            )
            n_newer_rows += self._runs[run_index].size
        if merge_start is not None:
            merge_queue = SpillQueue(self._pool)
            merge_queue._runs, self._runs = (
                self._runs[merge_start:],
                self._runs[:merge_start],
            )
            merged = Spool(self._pool, merge_queue.drain())
            self._runs.append(_SortedRun(merged, merged.size))

    def push(self, rows: np.ndarray) -> None:
        """Add a batch of unsorted rows. The order of equal keys within the batch is not preserved."""
        self.push_sorted(
            Spool(self._pool, [rows.take(np.argsort(rows[:, 0]), axis=0)]), len(rows)
        )

    def peek(self, limit: int) -> np.ndarray:
        """Return the next rows without removing them: at least one, and at most ``limit`` per run."""
        # The merge order is unknown beyond the last visible row of a partially read run.
        run_bounds = (
            (int(run.rows[n_visible - 1, 0]), run_index)
            for run_index, run in enumerate(self._runs)
            if (n_visible := min(limit, len(run.rows))) < run.size
        )
        heads = [run.rows[:limit] for run in self._runs]
        if upper_bound := min(run_bounds, default=None):
            key, run_index = upper_bound
            heads = [
                head[: head[:, 0].searchsorted(key + (i <= run_index))]
                for i, head in enumerate(heads)
            ]
        rows = np.concatenate(heads)
        order = np.argsort(rows[:, 0], kind="stable")
        self._sources = np.arange(len(heads)).repeat(list(map(len, heads)))[order]
        return rows.take(order, axis=0)

    def drop(self, n_rows: int) -> None:
        """Remove the first ``n_rows`` rows returned by the most recent :meth:`peek`."""
        for run, n_consumed in zip(
            self._runs, np.bincount(self._sources[:n_rows]).tolist()
        ):
            if n_consumed:
                run.advance(n_consumed)
        self._runs = [run for run in self._runs if run.size]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in sorted order, one block at a time."""
        while self:
            rows = self.peek(self._pool.block_rows)
            self.drop(len(rows))
            yield rows
