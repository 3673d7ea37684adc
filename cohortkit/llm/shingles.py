"""Word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

WORDS = 5
_ODD = np.random.default_rng(5).integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes | None], slice_bytes: int = 1_000_000) -> Iterator[np.ndarray]:
    """The distinct 5-word shingles of each text, in order, hashed and sorted.

    A-Z count as lower case and words end at ASCII white space. A text of fewer
    words has its whole sequence as one shingle; a text without words has none.
    """
    start = 0
    while start < len(texts):
        words, sizes = [], []
        size = 0
        while start < len(texts) and (size < slice_bytes or not sizes):
            own = (texts[start] or b"").lower().split()
            size += len(texts[start] or b"") + 50
            words += own
            sizes.append(len(own))
            start += 1
        codes = pd.util.hash_array(np.array([*words, b""], dtype=object), categorize=False)[:-1]
        ends = np.cumsum(sizes)
        n = max(len(codes) - WORDS + 1, 0)
        whole = np.zeros(n, np.uint64)
        for k in range(WORDS):
            whole += codes[k:k + n] * _ODD[k]
        whole = _mix(whole)
        for end, count in zip(ends, sizes, strict=True):
            if count >= WORDS:
                yield np.unique(whole[end - count:end - WORDS + 1])
            elif count:
                yield _mix((codes[end - count:end] * _ODD[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield np.zeros(0, np.uint64)
