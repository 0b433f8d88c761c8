"""Vectorised 64-bit hashes of the words of a text."""

from __future__ import annotations

import numpy as np

_TABLE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x5851F42D4C957F2D)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def batch_word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blank-separated words of all texts, A-Z lower-cased, and where each text's words end."""
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(parts), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    last = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
    if not len(starts):
        return np.zeros(0, np.uint64), last
    sizes = ends - starts
    offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.multiply.accumulate(np.full(sizes.max(), _BASE, np.uint64))
    letters = _TABLE[data[inside[1:-1]]] * powers[offsets]
    return mix(np.add.reduceat(letters, np.cumsum(sizes) - sizes)), last


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per blank-separated word, with A-Z lower-cased."""
    return batch_word_hashes([text])[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + len(total)]
    return mix(total)
