"""Elias-Fano encoding: stores n sorted integers up to u in about n (2 + log2(u / n)) bits, with random access."""

from __future__ import annotations

import struct

import numpy as np

# Sampling interval for set-bit positions in the high bit vector. The samples cost 1/8 bit per value.
SELECT_STEP = 256
MAX_VALUES = 2**30

# Header fields: value count and number of low bits per value.
_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing, non-negative integers as a header, select samples, low bits and high bits.

    The low bits of each value are stored verbatim. The high part of the i-th value, plus i, gives the position
    of the i-th set bit in the high bit vector.
    """
    values, count = values.astype(np.uint64), len(values)
    if count > MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(f"Expected at most {MAX_VALUES} values in ascending order")
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    bit_positions = (values >> width).astype(np.int64) + np.arange(count)
    high = np.zeros(bit_positions.max(initial=0) + 1, bool)
    high[bit_positions] = True
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :width]
    samples = bit_positions[::SELECT_STEP].astype("<u4")
    parts = (
        samples,
        np.packbits(low, bitorder="little"),
        np.packbits(high, bitorder="little"),
    )
    return struct.pack(_HEADER, count, width) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """An Elias-Fano encoded sequence that decodes only the requested values."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._width = struct.unpack_from(_HEADER, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // SELECT_STEP), _HEADER_BYTES
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, rank: int) -> int:
        return int(self.select(rank, rank + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from rank `start` (inclusive) to rank `stop` (exclusive)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"Ranks {start} to {stop} are not among {self._count} values"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        (start_sample, offset), stop_sample = divmod(start, SELECT_STEP), -(
            -stop // SELECT_STEP
        )
        begin = int(self._samples[start_sample])
        end = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._high)
        )
        bit_positions = (
            begin
            + np.flatnonzero(_unpack_bits(self._high, begin, end))[
                offset : offset + stop - start
            ]
        )
        low = _unpack_bits(self._low, start * self._width, stop * self._width).reshape(
            stop - start, self._width
        )
        high = (bit_positions - np.arange(start, stop)).astype(np.uint64)
        return high << self._width | low @ (
            1 << np.arange(self._width, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
