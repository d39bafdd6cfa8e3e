"""Vectorized XXH64 for many short byte ranges. Several times faster than calling `xxhash` once per range."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5

STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each `data[start:end]` to a signed 64-bit integer. Ranges of two or more stripes fall back to `xxhash`."""
    lanes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths, cursors = ends - starts, starts.copy()
    hashes = np.full(len(starts), (seed + PRIME_5) % 2**64, np.uint64)

    stripe_rows = np.flatnonzero(lengths >= STRIPE_BYTES)
    hashes[stripe_rows] = _hash_single_stripe(lanes, starts[stripe_rows], seed)
    cursors[stripe_rows] = ends[stripe_rows] - lengths[stripe_rows] % STRIPE_BYTES
    hashes += lengths.astype(np.uint64)

    for width, absorb in (
        (8, _absorb_8_bytes),
        (4, _absorb_4_bytes),
        (1, _absorb_1_byte),
    ):
        rows = np.flatnonzero(ends - cursors >= width)
        while len(rows):
            positions = cursors[rows]
            hashes[rows] = absorb(hashes[rows], lanes[positions])
            cursors[rows] = positions + width
            rows = rows[ends[rows] - positions >= 2 * width]

    hashes = (hashes ^ hashes >> 33) * PRIME_2
    hashes = (hashes ^ hashes >> 29) * PRIME_3
    hashes ^= hashes >> 32
    for row in np.flatnonzero(lengths >= 2 * STRIPE_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row] : ends[row]], seed)
    return hashes.view(np.int64)


def _hash_single_stripe(lanes: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    initial_states = (seed + PRIME_1 + PRIME_2, seed + PRIME_2, seed, seed - PRIME_1)
    states = [
        _mix(state % 2**64, lanes[starts + 8 * lane])
        for lane, state in enumerate(initial_states)
    ]
    hashes = sum(map(_rotate_left, states, (1, 7, 12, 18)))
    for state in states:
        hashes = (hashes ^ _mix(0, state)) * PRIME_1 + PRIME_4
    return hashes


def _absorb_8_bytes(hashes: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ _mix(0, lane), 27) * PRIME_1 + PRIME_4


def _absorb_4_bytes(hashes: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ (lane & 0xFFFF_FFFF) * PRIME_1, 23) * PRIME_2 + PRIME_3


def _absorb_1_byte(hashes: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ (lane & 0xFF) * PRIME_5, 11) * PRIME_1


def _mix(state: int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * PRIME_2, 31) * PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
