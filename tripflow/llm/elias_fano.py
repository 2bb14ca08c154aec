"""Elias-Fano encoding of sorted integers, with constant-time random access."""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

_HEADER_FORMAT = "<4sIIB"
_MAGIC = b"EF01"
_SAMPLE_STEP = 128
_MAX_COUNT = 2**30


@dataclass(frozen=True, eq=False)
class EliasFano:
    """Stores ``n`` sorted integers up to ``u`` in about ``2.25 + log2(u / n)`` bits each.

    The low ``low_width`` bits of each value are packed in ``lows``. The high bits of value ``i``
    are unary-coded by setting bit ``high + i`` of ``highs``. ``samples`` stores the position of
    every 128th set bit, so a select query only scans a few bytes.
    """

    count: int
    low_width: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) <= _MAX_COUNT or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                f"need 1 to {_MAX_COUNT} non-negative integers in ascending order"
            )
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(
            value_bytes, axis=1, count=low_width, bitorder="little"
        )
        positions = (values >> low_width) + np.arange(len(values))
        high_bits = np.zeros(positions[-1] + 1, np.uint8)
        high_bits[positions] = 1
        highs, lows = (
            np.packbits(bits, bitorder="little") for bits in (high_bits, low_bits)
        )
        return cls(
            len(values), low_width, positions[::_SAMPLE_STEP].astype("<u4"), highs, lows
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise the output of :meth:`to_bytes`."""
        magic, count, high_bytes, low_width = struct.unpack_from(_HEADER_FORMAT, data)
        sample_bytes = 4 * -(-count // _SAMPLE_STEP)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        if magic != _MAGIC or len(body) != sample_bytes + high_bytes + -(
            -count * low_width // 8
        ):
            raise ValueError("not a whole Elias-Fano code")
        samples, highs, lows = np.split(body, [sample_bytes, sample_bytes + high_bytes])
        return cls(count, low_width, samples.view("<u4"), highs, lows)

    def to_bytes(self) -> bytes:
        """Serialise as a 13-byte header, then samples, high bits and low bits (little-endian)."""
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.count, len(self.highs), self.low_width
        )
        return b"".join([header, self.samples, self.highs, self.lows])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        low = _read_bits(self.lows, index * self.low_width, self.low_width)
        return (self._select(index) - index) << self.low_width | low

    def _select(self, index: int) -> int:
        """Return the position of the ``index``-th set bit in ``highs``, counting from zero."""
        sample_idx, skip = divmod(index, _SAMPLE_STEP)
        position = int(self.samples[sample_idx])
        while (word := _read_bits(self.highs, position, 64)).bit_count() <= skip:
            if position > 8 * len(self.highs):
                raise ValueError("the Elias-Fano code is damaged")
            position = position + 64
            skip = skip - word.bit_count()
        for _ in range(skip):
            word &= word - 1
        return position + (word & -word).bit_length() - 1


def _read_bits(packed: np.ndarray, start: int, width: int) -> int:
    byte_slice = packed[start // 8 : (start + width + 7) // 8]
    return (
        int.from_bytes(byte_slice.tobytes(), "little") >> start % 8 & (1 << width) - 1
    )
