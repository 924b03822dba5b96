"""Small numpy helpers for hashing words, word windows and byte strings inside tasks.

All hashes are functions of the content alone, so every task on every machine
gives equal text the same number.
"""

from __future__ import annotations

import numpy as np
import xxhash

U64 = np.uint64


def mix64(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
        return h ^ (h >> U64(32))


def seeded(seed: int, count: int) -> np.ndarray:
    """``count`` odd 64-bit multipliers, the same ones for the same seed."""
    return mix64(np.arange(1, count + 1, dtype=U64) + U64(seed * 1_000_003)) | U64(1)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), U64, len(words))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for each run of ``size`` neighbouring codes; empty if there are fewer."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, U64)
    weights = seeded(size, size)
    with np.errstate(over="ignore"):
        total = codes[:n] * weights[0]
        for j in range(1, size):
            total += codes[j:n + j] * weights[j]
    return mix64(total)


_SHIFTS: list[np.ndarray] = []  # one table for each digit of a distance written in base 64


def _shift_table(digit: int) -> np.ndarray:
    """What each byte of a CRC-32 becomes after 0 to 63 times 64**digit zero bytes: 64 x 4 x 256 numbers, flat."""
    while len(_SHIFTS) <= digit:
        moved, table = np.uint32(1) << np.arange(32, dtype=np.uint32), np.zeros((64, 4, 256), np.uint32)
        for times in range(64):
            for bit in range(8):  # a byte's image is the sum of its bits' images
                table[times][:, (np.arange(256) >> bit & 1) == 1] ^= moved[bit::8, None]
            if not _SHIFTS:
                for _ in range(8):
                    moved = (moved >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (moved & np.uint32(1)))
            else:
                moved = _shift(_shift(moved, 63, len(_SHIFTS) - 1), 1, len(_SHIFTS) - 1)
        _SHIFTS.append(table.ravel())
    return _SHIFTS[digit]


def _shift(crcs: np.ndarray, times, digit: int) -> np.ndarray:
    table, base = _shift_table(digit), np.asarray(times, np.int64) * 1024
    return (table[base + (crcs & np.uint32(255))] ^ table[base + 256 + (crcs >> np.uint32(8) & np.uint32(255))]
            ^ table[base + 512 + (crcs >> np.uint32(16) & np.uint32(255))] ^ table[base + 768 + (crcs >> np.uint32(24))])


def shift_crcs(crcs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Move each CRC-32 over ``counts`` following bytes, a linear map over GF(2).

    For strings a and b, ``crc(a + b) == shift(crc(a), len(b)) ^ crc(b)``, so the
    CRC of b follows from those of a and a + b, and that of a + b from its parts.
    """
    crcs, counts, digit = np.asarray(crcs, np.uint32), np.asarray(counts, np.int64), 0
    while counts.any():
        crcs = _shift(crcs, counts & 63, digit)
        counts, digit = counts >> 6, digit + 1
    return crcs
