"""Matrices from array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """(which rows hold a usable vector, these vectors as float64).

    Null and empty vectors and those that hold a null, an infinity or NaN are left out. Where lengths differ, the
    shorter vectors are filled up with zeros.
    """
    lengths = np.array([x or 0 for x in pa.compute.list_value_length(column).to_pylist()], np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    at = np.cumsum(lengths) - lengths
    full = np.zeros((len(column), int(lengths.max(initial=0))))
    row = np.repeat(np.arange(len(column)), lengths)
    full[row, np.arange(len(flat)) - at[row]] = flat
    usable = (lengths > 0) & np.isfinite(full).all(1)
    return usable, full[usable]


def widen(m: np.ndarray, columns: int) -> np.ndarray:
    """``m`` with zeros to the right up to ``columns``."""
    return np.pad(m, ((0, 0), (0, columns - m.shape[1]))) if m.shape[1] < columns else m
