"""64-bit hashes of the words and word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACES = b" \t\n\v\f\r"
#: Texts are hashed in slices of about this many bytes, so memory doesn't follow the batch.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers in which every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: np.uint64 = _STEP) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts) in runs of about SLICE_BYTES; a longer text is a run of its own."""
    first, size, run = 0, 0, []
    for i, t in enumerate(texts):
        if run and size + len(t) > SLICE_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(t)
        size += len(t) + 1
    if run:
        yield first, run


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, bytes in each word, first word of each text and, at the end, the number of words).

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z first.
    """
    buf = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    if lower:
        buf = _lower[buf]
    space = _is_space[buf]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), first
    length = ends - starts
    kept = np.flatnonzero(~space)
    within = kept - np.repeat(starts, length)
    terms = _BYTE[buf[kept]] * powers(int(length.max()))[within]
    return mix(np.add.reduceat(terms, np.cumsum(length) - length)), length, first


def shingles(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of ``width`` words; a shorter text that has words is one run of all of them."""
    h, _, first = word_hashes(texts)
    if not len(h):
        return h, np.zeros(0, np.int64)
    padded = np.concatenate([h, np.zeros(width - 1, np.uint64)])
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    end = first[1:][text]
    at = np.arange(len(h))
    total = np.zeros(len(h), np.uint64)
    for k, p in enumerate(powers(width, np.uint64(0xD6E8FEB86659FD93))):
        total += np.where(at + k < end, padded[k : k + len(h)] * p, np.uint64(0))
    keep = (at + width <= end) | (at == first[:-1][text])
    return mix(total[keep]), text[keep]
