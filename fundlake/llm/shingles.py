"""Hashed runs of words ("shingles") of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from fundlake.llm.words import gather, split_words

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in order, and where each text starts among them (one more at the end).

    A text with fewer than ``words`` words has one shingle of all its words, a
    text without a word none.
    """
    codes, starts, distinct = split_words(texts)
    hashed = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    h = np.concatenate([hashed[codes], np.zeros(words, np.uint64)]) if len(codes) else np.zeros(words, np.uint64)
    n = np.diff(starts)
    total = np.zeros(len(codes), np.uint64)
    for k in range(words):
        total = total * STEP + h[k:k + len(codes)]
    for few in range(1, words):
        first = starts[:-1][n == few]
        short = np.full(len(first), few, np.uint64)
        for k in range(few):
            short = short * STEP + h[first + k]
        total[first] = short
    count = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    return mix(gather(total, starts[:-1], count)), np.concatenate([[0], np.cumsum(count)])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, in frames that never cut a group in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch.to_pandas())
        if sum(map(len, held)) < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = np.ones(len(frame), bool)
        for key in keys:
            last &= (frame[key] == frame[key].iloc[-1]).to_numpy()
        cut = int(np.argmax(last))
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = [frame.iloc[cut:]]
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
