"""Cutting the batches of a Python task into parts of bounded text length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def parts(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in parts of some ``longest`` characters of ``text``; a longer text is a part of its own.

    Null texts become empty ones.
    """
    for rows in batches:
        rows = rows.assign(text=rows["text"].fillna(""))
        before = rows["text"].str.len().cumsum().shift(fill_value=0)
        for _, part in rows.groupby(before // longest, sort=False):
            yield part.reset_index(drop=True)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, byte by byte, lowest first, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
