"""Vectorized functions that compute the hashes of concatenated texts from the hashes of their parts."""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np

# The five primes of xxhash64.
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def hash_key_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the xxhash64 of each pair of keys, encoded as sixteen little-endian bytes."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return (values << bits) | (values >> (64 - bits))

    state = _PRIME_5 + 16
    for lane in (left, right):
        state = (
            rotate_left(state ^ (rotate_left(lane * _PRIME_2, 31) * _PRIME_1), 27)
            * _PRIME_1
            + _PRIME_4
        )
    state = (state ^ (state >> 33)) * _PRIME_2
    state = (state ^ (state >> 29)) * _PRIME_3
    return state ^ (state >> 32)


def combine_crc32(
    left: np.ndarray, right: np.ndarray, right_byte_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of each concatenated pair. CRC-32 is linear, so only the left checksum needs shifting."""
    shifted = left.copy()
    for power in range(int(right_byte_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero((right_byte_lengths & (1 << power)) > 0)
        shifted[indices] = _shift_crc32(shifted[indices], power)
    return shifted ^ right


def _shift_crc32(checksums: np.ndarray, power: int) -> np.ndarray:
    byte0, byte1, byte2, byte3 = (
        table[(checksums >> 8 * n) & 255]
        for n, table in enumerate(_crc32_shift_table(power))
    )
    return byte0 ^ byte1 ^ byte2 ^ byte3


@cache
def _crc32_shift_table(power: int) -> np.ndarray:
    """Build the lookup table that shifts a checksum by ``2 ** power`` bytes, indexed by byte position and value."""
    values = np.arange(256) << 8 * np.arange(4)[:, None]
    if power:
        return _shift_crc32(_shift_crc32(values, power - 1), power - 1)
    return np.array(
        [
            [crc32(b"\0", value) ^ crc32(b"\0") for value in row]
            for row in values.tolist()
        ]
    )
