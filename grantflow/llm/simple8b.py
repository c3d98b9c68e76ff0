"""Simple-8b coding of unsigned integers in 64-bit words, encoded and decoded with numpy.

A word's top four bits select how many values it holds and how wide they are. Selector 0 is an escape: the
word's lower bits are the index of a value too large for 60 bits, kept apart. Values are coded in blocks that
start at a word of their own, so a reader can decode from any block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values per word for selectors 1 to 14; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped values) of unsigned 64-bit values."""
    words, blocks, escaped = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    done, kept = 0, 0
    for k in range(0, len(values), 256 * BLOCK):  # few enough values at a time for the processor's cache
        w, b, e = _encode(values[k : k + 256 * BLOCK], kept)
        words.append(w)
        blocks.append(b + done)
        escaped.append(e)
        done, kept = done + len(w), kept + len(e)
    return np.concatenate(words), np.concatenate(blocks), np.concatenate(escaped)


def _encode(values: np.ndarray, escaped: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(values)
    blocks = -(-n // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint64)
    grid[:n] = values
    width = np.frexp(grid.astype(np.float64))[1].astype(np.uint8)  # from 2**53 on it may be one more, which still fits
    width[n:] = 255  # no word reaches past the end
    grid, width = grid.reshape(blocks, BLOCK), width.reshape(blocks, BLOCK)
    choice = np.zeros((blocks, BLOCK), np.uint8)
    widest = width
    for count in range(1, 61):
        if count > 1:
            widest = np.maximum(widest[:, :-1], width[:, count - 1 :])
        if count in COUNTS:
            selector = int(np.flatnonzero(COUNTS == count)[0])
            choice[:, : widest.shape[1]][widest <= BITS[selector]] = selector + 1
    step = np.concatenate([[1], COUNTS])
    at, live, found = np.zeros(blocks, np.int64), np.arange(blocks), []
    ends = np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    while len(live):  # one word further in every block at once
        selector = choice[live, at[live]]
        found.append((live, at[live], selector))
        at[live] += step[selector]
        live = live[at[live] < ends[live]]
    block, place, selector = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(block, kind="stable")
    block, place, selector = block[order], place[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat, start = grid.reshape(-1), block * BLOCK + place
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        held = np.arange(escaped, escaped + len(rows), dtype=np.uint64)
        if s:
            first = start[rows]
            held = flat[first]
            for j in range(1, COUNTS[s - 1]):
                held |= flat[first + j] << np.uint64(j * BITS[s - 1])
        words[rows] |= held
    return words, np.searchsorted(block, np.arange(blocks)), flat[start[selector == 0]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of whole blocks of words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = np.concatenate([[1], COUNTS])[selector]
    start = np.cumsum(held) - held
    out = np.zeros(int(held.sum()), np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s:
            mask = np.uint64((1 << int(BITS[s - 1])) - 1)
            first, packed = start[rows], words[rows]
            for j in range(COUNTS[s - 1]):
                out[first + j] = packed >> np.uint64(j * BITS[s - 1]) & mask
        else:
            out[start[rows]] = escaped[(words[rows] & np.uint64(2**60 - 1)).astype(np.int64)]
    return out
