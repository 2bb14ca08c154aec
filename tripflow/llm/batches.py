"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds ``limit`` bytes, plus one value at most."""
    held, room = [], limit
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64)
        start = taken = 0
        while start < len(ends):
            stop = min(int(np.searchsorted(ends, taken + room)) + 1, len(ends))
            held.append(batch[start:stop])
            room -= ends[stop - 1] - taken
            start, taken = stop, ends[stop - 1]
            if room <= 0:
                yield _concat_batches(held)
                held, room = [], limit
    if held:
        yield _concat_batches(held)
    # The worker outlives the task, and would otherwise sit on its peak memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by an integer ``key``, cut into batches so that no key spans two of them."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield _concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield _concat_batches(held)
    pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins, followed by the number of values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
