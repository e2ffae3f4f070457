"""Sets of hashed 5-word shingles, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
CHUNK = 250_000
"""Bytes of text hashed together; a longer text is a chunk of its own."""

_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_PLACES = np.random.default_rng(21).integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2^64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, CHUNK), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def _chunk_sets(data: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; text i is data[begins[i]:begins[i + 1]]."""
    filled = ~_SPACE[data]
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1]
    last[:-1] &= ~filled[1:]
    edges = begins[:-1][begins[:-1] < len(data)]  # words don't run on into the next text
    first[edges] = filled[edges]
    ends = begins[1:][begins[1:] > 0] - 1
    last[ends] = filled[ends]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power("up", len(data)), out=total[1:])
    word = mix((total[stop] - total[start]) * _power("down", len(data) + 1)[start])
    whole = np.zeros(max(0, len(word) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        whole += word[k : k + len(whole)] * _PLACES[k]
    whole = mix(whole)
    at = np.searchsorted(start, begins)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(whole[a : b - SHINGLE + 1]))
        elif b > a:
            out.append(mix((word[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text, in order: A-Z lower-cased, words split at ASCII white space.

    A text with one to four words has one shingle, its whole word sequence; null and blank texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + CHUNK, "right")) - 1)
        if at[j] == at[i]:
            yield from (np.zeros(0, np.uint64) for _ in range(j - i))
        else:
            yield from _chunk_sets(data[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


def set_key(shingles: np.ndarray) -> np.uint64:
    """A hash of the whole set; 0 is kept free."""
    return np.uint64(mix(shingles ^ np.uint64(_BASE)).sum(dtype=np.uint64) | np.uint64(1))
