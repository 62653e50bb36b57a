"""Best-fit packing of token pieces into sequences, certified by lower bounds.

Pieces are dealt into groups, and each group is packed by best-fit decreasing.  A
dual-feasible function of the lengths bounds from below how many sequences a
group needs.  A group that meets its bound gives up only its emptiest sequence; a
group with gaps gives up every sequence with room left.  What was given up is
dealt into fewer groups, where pieces of different origin meet, and packed again.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read, saved
from fundlake.llm.tokens import token_pieces


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer sequences.

    For a threshold t up to half the capacity, lengths under t count nothing,
    those over capacity - t a whole sequence, all others themselves.
    """
    if not len(lengths):
        return 0
    x = np.sort(lengths)
    total = np.concatenate([[0], np.cumsum(x)])
    t = np.unique(np.concatenate([[0], x[x <= capacity // 2]]))
    low, high = np.searchsorted(x, t, "left"), np.searchsorted(x, capacity - t, "right")
    return int(np.max(-(-(total[high] - total[low] + (len(x) - high) * capacity) // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length: longest first, into the fullest that has room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, used = capacity, used, used + 1
        sequence[i], offset[i] = chosen, capacity - room
        by_room[room - n].append(chosen)
        rooms |= 1 << (room - n)
    return sequence, offset


def pack(rows: DataFrame, capacity: int = 4096, group_rows: int = 20_000, rounds: int = 3) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` up to ``capacity``.

    Rows with equal values may swap places between runs.  Groups are dealt by the
    rows' hash, so none holds many more than ``group_rows`` rows.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def filler(turn: int, last: bool):
        def fill(group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].to_numpy(np.int64)
            sequence, offset = best_fit(lengths, capacity)
            room = capacity - np.bincount(sequence, lengths).astype(np.int64)
            gaps = len(room) > lower_bound(lengths, capacity)
            given_up = room > 0 if gaps else (room > 0) & (room == room.max())
            first = (turn << 58) + (int(group["_group"].iloc[0]) << 24)
            return group.drop(columns="_group").assign(
                sequence_id=first + sequence, offset=offset, _open=given_up[sequence] & (not last))
        return fill

    done, left = None, rows
    for turn in range(rounds):
        groups = max(1, -(-left.count() // group_rows))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64(F.lit(turn), *rows.columns), F.lit(groups)))
        packed = saved(dealt.groupBy("_group").applyInPandas(
            filler(turn, turn == rounds - 1), f"{fields}, sequence_id long, offset long, _open boolean"), "packing")
        closed = packed.where("not _open").drop("_open")
        done = closed if done is None else done.unionByName(closed)
        left = packed.where("_open").select(*rows.columns)
    return done


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096.

    ``tokenizer`` is the path of a word-level tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return packed_plan(read(spark, root, "documents"), tokenizer)


def packed_plan(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = token_pieces(docs, path)
    return pack(saved(tokens.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))
