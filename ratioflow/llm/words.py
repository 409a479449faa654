"""Hashed words of many texts at once, for operators that compare word sequences.

Words are the runs between ASCII white space, with A-Z lower-cased and every
other character kept.  A batch of texts becomes one flat array of 64-bit word
hashes and the offsets of its documents, so later steps work on whole arrays
and hold no more than one batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that nearby or structured
    values spread over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes of all texts in order, offsets of length n + 1); a null
    text has no words."""
    split = [t.lower().split() if t else [] for t in texts.cast(pa.binary()).to_pylist()]
    offsets = np.zeros(len(split) + 1, dtype=np.int64)
    np.cumsum([len(w) for w in split], out=offsets[1:])
    flat = np.empty(offsets[-1], dtype=object)
    for words, start in zip(split, offsets):
        flat[start:start + len(words)] = words
    if not len(flat):
        return np.zeros(0, dtype=np.uint64), offsets
    return pd.util.hash_array(flat, categorize=False), offsets


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences: each left value followed by its right value."""
    return mix(left * _MULTIPLIER + right)


def small_batches(batches, max_bytes: int = 8 << 20, max_rows: int = 4096):
    """Cut Arrow batches so that each piece holds at most ``max_rows`` rows and,
    unless a single row is larger, about ``max_bytes`` of data."""
    for batch in batches:
        step = max(1, min(max_rows, int(batch.num_rows * max_bytes / max(1, batch.nbytes))))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


#: Bits kept of a shingle's hash beside the number of its document in the batch.
HASH_BITS = 51


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document numbers, shingle hashes) of the distinct runs of ``size``
    words of each document, sorted by both.  A document with fewer words has
    its whole sequence as its one shingle; one without words has none.  Takes
    up to 8,192 documents."""
    lengths = np.diff(offsets)
    document = np.repeat(np.arange(len(lengths)), lengths)
    start = np.flatnonzero(np.arange(len(hashes)) + size <= offsets[document + 1])
    shingle = hashes[start]
    for j in range(1, size):
        shingle = chain(shingle, hashes[start + j])
    keys = [_keys(document[start], shingle)]
    for length in range(1, size):
        short = np.flatnonzero(lengths == length)
        whole = np.full(len(short), length, dtype=np.uint64)
        for j in range(length):
            whole = chain(whole, hashes[offsets[short] + j])
        keys.append(_keys(short, whole))
    distinct = np.unique(np.concatenate(keys))
    return (distinct >> np.uint64(HASH_BITS)).astype(np.int64), distinct & np.uint64((1 << HASH_BITS) - 1)


def _keys(document: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    return (document.astype(np.uint64) << np.uint64(HASH_BITS)) | (shingle >> np.uint64(64 - HASH_BITS))
