"""Words of many texts at once, as codes into a list of distinct words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes (one text at least).
PIECE_BYTES = 4_000_000


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``size`` bytes together.

    What the work on a slice has freed goes back to the system before the next one:
    workers outlive their tasks and would keep it beside all that runs after them.
    """
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for lo, hi in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(lo, hi - lo)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes in order, where each text starts among them, and the distinct words.

    Words are split at ASCII white space; a null text has none.  ``lower`` maps
    A-Z to a-z first.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    offsets = lists.offsets.to_numpy().astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(full)])[offsets - offsets[0]]
    coded = words.filter(pa.array(full)).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` at ``starts`` with ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(len(shift))]


def dealt_rows(key: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``key`` with the numbers of its rows, in order."""
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.diff(key[order], prepend=-1)).tolist()
    for lo, hi in zip(cuts, [*cuts[1:], len(key)]):
        yield int(key[order[lo]]), order[lo:hi]
