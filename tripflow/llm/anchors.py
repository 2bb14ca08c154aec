"""Minimiser sampling of suffix start positions for a sparse suffix array.

An anchor is the position with the minimum hash among ``window`` consecutive positions. It depends
only on nearby bytes, so identical passages have anchors at the same offsets. A phrase is the bytes
between consecutive anchors. An anchor's core is the shortest sequence of phrases that starts there
and spans ``core`` bytes. Every string of ``length`` bytes has an anchor in its first ``window``
bytes whose core is fully determined by that string.
"""

from dataclasses import dataclass

import numpy as np

from tripflow.llm.batches import run_starts

_MAX_BATCH_BYTES = 2**18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class AnchorSampling:
    """Anchor sampling scheme that covers every repeated substring of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("a repeat has two bytes or more")

    @property
    def gram(self) -> int:
        """The number of bytes hashed at each position."""
        return min(8, max(1, self.length // 8))

    @property
    def window(self) -> int:
        """The maximum gap between consecutive anchors, in bytes. The mean gap is half of this."""
        return max(1, self.length // 4)

    @property
    def core(self) -> int:
        """The minimum distance between the first and last anchor determined by ``length`` bytes."""
        return self.length - self.gram - 2 * (self.window - 1)

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the sorted anchor offsets of a text of at least ``length`` bytes."""
        overlap = self.window + self.gram - 2
        parts = [
            start + self._minimisers(text[start : start + _MAX_BATCH_BYTES + overlap])
            for start in range(0, len(text) - overlap, _MAX_BATCH_BYTES)
        ]
        return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))

    def periodic_runs(self, text: bytes, anchors: np.ndarray) -> list[tuple[int, int]]:
        """Return the first and last anchor index of each long run of a single repeated phrase."""
        boundaries = run_starts(np.diff(anchors))
        runs = []
        for run in np.flatnonzero(np.diff(anchors[boundaries]) > 5 * self.length):
            first, last = boundaries[run], boundaries[run + 1]
            if (
                text[anchors[first] : anchors[last - 1]]
                == text[anchors[first + 1] : anchors[last]]
            ):
                runs.append((first, last))
        return runs

    def _minimisers(self, text: bytes) -> np.ndarray:
        count = len(text) - self.gram + 1
        ngrams = np.ndarray(count, "<u8", text + bytes(8), strides=1) << 8 * (
            8 - self.gram
        )
        # Store the position in the low 32 bits so that hash ties resolve to the leftmost position.
        keys = (ngrams + 1) * _GOLDEN_RATIO & ~_LOW_32_MASK | np.arange(
            count, dtype=np.uint64
        )
        span = 1
        while span < self.window:
            step = min(span, self.window - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        return (keys[run_starts(keys)[:-1]] & _LOW_32_MASK).astype(np.int64)
