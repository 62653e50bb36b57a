"""Removes repeated passages: every 100-byte string that also starts earlier.

Sorting every suffix of a corpus is out of reach for code that runs in tasks, so
only places that can repeat are sorted.  An anchor is the place of the smallest
hash of 32 bytes within a 100-byte string: equal strings have equal anchors.  Each
anchor stands for the strings around it, its context.  Contexts that repeat an
earlier one are removed whole.  Where contexts of one anchor differ, their
100-byte strings are sorted and compared one offset at a time, which finds the
exact byte where a repetition begins and ends.  Anchors and contexts are dealt
over tasks by the anchor's hash, as arrays of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.shingles import STEP, mix
from fundlake.llm.tables import read, saved
from fundlake.llm.words import dealt_rows, pieces

LENGTH, KEY = 100, 32
BEFORE = LENGTH - KEY  # an anchor's strings start at most this far before it
WIDTH = BEFORE + LENGTH
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
INVERSE = np.uint64(pow(int(STEP), -1, 2**64))
INTS = np.dtype("<i4")
FOUND = "chunk int, places binary, unsure boolean"


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def running(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any substring follows, see ``span``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * powers(STEP, len(data)), dtype=np.uint64, out=out[1:])
    return out


def span(sums: np.ndarray, back: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings from ``start`` to ``end``; ``back`` are powers of ``INVERSE``."""
    return mix((sums[end] - sums[start]) * back[start])


def over_window(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place, key hash and context hash of all anchors.

    ``data`` are the bytes of texts one after another, ``bounds`` where each
    starts (one more at the end).  Strings never cross a bound.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    sums, back = running(data), powers(INVERSE, len(data) + 1)
    at = np.arange(len(data) - KEY + 1)
    keys = mix((sums[KEY:] - sums[:-KEY]) * back[:len(at)])
    value = (keys >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = over_window(value, BEFORE + 1, np.minimum)
    end = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    least[np.arange(len(least)) + LENGTH > end] = 0  # no whole string starts here
    edge = np.zeros(BEFORE, np.uint32)
    chosen = np.flatnonzero(value == over_window(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum))
    text = np.searchsorted(bounds, chosen, "right") - 1
    start, stop = np.maximum(chosen - BEFORE, bounds[text]), np.minimum(chosen + LENGTH, bounds[text + 1])
    clipped = ((chosen - start) * WIDTH + stop - chosen).astype(np.uint64)
    return text, chosen - bounds[text], keys[chosen], mix(span(sums, back, start, stop) + clipped)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pa.concat_arrays([texts.fill_null("")])
    bounds = np.frombuffer(texts.buffers()[1], INTS)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


#: A place in the corpus: document id (for the order), row hash (which row) and byte.
PLACE = np.dtype([("doc", "<i8"), ("row", "<i8"), ("at", "<i4")])
ANCHOR = np.dtype([("key", "<u8"), ("context", "<u8")])
CONTEXT = np.dtype([("left", "u1"), ("right", "u1"), ("bytes", "u1", WIDTH)])
INTERVAL = np.dtype([("row", "<i8"), ("start", "<i4"), ("end", "<i4")])


def columns(table: np.ndarray) -> bytes:
    """A structured array field by field, which compresses better than row by row."""
    return b"".join(np.ascontiguousarray(table[name]).tobytes() for name in table.dtype.names)


def restored(data: bytes, kind: np.dtype) -> np.ndarray:
    out, at = np.empty(len(data) // kind.itemsize, kind), 0
    for name in kind.names:
        size = kind[name].itemsize * len(out)
        out[name] = np.frombuffer(data[at:at + size], kind[name].base).reshape(out[name].shape)
        at += size
    return out


def joined(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(restored(x, kind) for x in column.to_pylist() if x is not None)])


def dealt(key: np.ndarray, *tables: np.ndarray) -> Iterator[tuple]:
    """For each value of ``key``: the value and the tables' rows with it, in their order."""
    for value, rows in dealt_rows(key):
        yield value, *(columns(t[rows]) for t in tables)


def repeats(place: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows repeat an earlier place with equal keys, and which are the first of theirs.

    Rows at the same byte of documents with the same id are not earlier than one another.
    """
    order = np.lexsort((place["at"], place["doc"], *keys[::-1]))
    new = np.ones(len(order), bool)
    if len(order) > 1:
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = (place["doc"][order] != place["doc"][first]) | (place["at"][order] != place["at"][first])
    leading = np.zeros(len(order), bool)
    leading[order[new]] = True
    return later, leading


def removed_intervals(docs: DataFrame, chunks: int) -> DataFrame:
    """``chunk`` and packed ``INTERVAL`` rows of all repeated strings.

    ``docs`` has ``doc_id`` (long), ``row`` (hash of id and text), ``chunk`` and
    ``text``; it is read twice.
    """
    spark = docs.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunk_of = lambda place: place["row"] % chunks  # as pmod

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, bounds = text_bytes(part["text"])
                text, at, key, context = anchors(data, bounds)
                place, anchor = np.empty(len(text), PLACE), np.empty(len(text), ANCHOR)
                ids = part["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                place["doc"], place["row"], place["at"] = ids[text], part["row"].to_numpy()[text], at
                anchor["key"], anchor["context"] = key, context
                # What repeats within these texts is settled here and not sent on.
                later, _ = repeats(place, key, context)
                rows = [(c, p, None) for c, p in dealt(chunk_of(place[later]), place[later])]
                rows += [(int(s), p, a) for s, p, a in dealt(
                    (key[~later] % np.uint64(slots)).astype(np.int64), place[~later], anchor[~later])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
                    if rows else [pa.array([], k) for k in (pa.int32(), pa.binary(), pa.binary())], ["slot", "places", "anchors"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if held is None or not len(held):
            return
        place, anchor = joined(held["places"], PLACE), joined(held["anchors"], ANCHOR)
        later, leading = repeats(place, anchor["key"], anchor["context"])
        _, group, count = np.unique(anchor["key"][leading], return_inverse=True, return_counts=True)
        unsure = place[leading][count[group] > 1]
        rows = [(c, p, False) for c, p in dealt(chunk_of(place[later]), place[later])]
        rows += [(c, p, True) for c, p in dealt(chunk_of(unsure), unsure)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.bool_()))],
                                             ["chunk", "places", "unsure"])

    first = saved(docs.select("doc_id", "row", "text").mapInArrow(find, "slot int, places binary, anchors binary"), "anchors")
    settled = saved(first.where("anchors is not null").repartition(slots, "slot").mapInArrow(settle, FOUND), "repeated-anchors")

    def contexts(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        kinds = pa.schema([("slot", pa.int32()), ("places", pa.binary()), ("contexts", pa.binary())])
        place = joined(wanted["places"], PLACE)
        if not len(place) or not len(texts):
            return kinds.empty_table()
        data, bounds = text_bytes(pa.concat_arrays(texts["text"].chunks))
        row = texts["row"].to_numpy()
        order = np.argsort(row, kind="stable")
        text = order[np.searchsorted(row[order], place["row"])]
        at = bounds[text] + place["at"]
        out = np.zeros(len(place), CONTEXT)
        out["left"] = np.minimum(place["at"], BEFORE)
        out["right"] = np.minimum(bounds[text + 1] - at, LENGTH)
        around = at[:, None] + np.arange(-BEFORE, LENGTH)
        inside = (np.arange(-BEFORE, LENGTH) >= -out["left"].astype(int)[:, None]) & (np.arange(-BEFORE, LENGTH) < out["right"].astype(int)[:, None])
        out["bytes"] = np.where(inside, data[np.clip(around, 0, len(data) - 1)], 0)
        key = np.zeros(len(place), np.uint64)
        for k in range(KEY):
            key = mix(key * STEP + BYTE[out["bytes"][:, BEFORE + k]])
        slot = (key % np.uint64(slots)).astype(np.int64)
        return pa.Table.from_pylist([{"slot": s, "places": p, "contexts": c} for s, p, c in dealt(slot, place, out)], kinds)

    unsure = settled.where("unsure").select("chunk", "places")
    around = docs.select("chunk", "row", "text").groupBy("chunk").cogroup(unsure.groupBy("chunk")).applyInArrow(
        contexts, "slot int, places binary, contexts binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held)
        place, context = joined(table["places"], PLACE), joined(table["contexts"], CONTEXT)
        scale, repeated = powers(STEP, LENGTH), np.zeros((len(place), BEFORE + 2), bool)
        sums = np.zeros(len(place), np.uint64)
        text = context["bytes"]
        for k in range(LENGTH):
            sums += BYTE[text[:, k]] * scale[k]
        for start in range(BEFORE + 1):  # the string from `start` on, for all contexts at once
            whole = np.flatnonzero((context["left"] >= BEFORE - start) & (context["right"] >= start + KEY))
            repeated[whole, start] = repeats(place[whole], sums[whole])[0]
            if start < BEFORE:
                sums = (sums - BYTE[text[:, start]]) * INVERSE + BYTE[text[:, start + LENGTH]] * scale[-1]
        edge = np.diff(np.pad(repeated, ((0, 0), (1, 0))).astype(np.int8), axis=1)
        row, start = np.nonzero(edge == 1)
        _, stop = np.nonzero(edge == -1)
        out = np.empty(len(row), INTERVAL)
        out["row"] = place["row"][row]
        out["start"] = place["at"][row] - BEFORE + start
        out["end"] = place["at"][row] - BEFORE + stop - 1 + LENGTH
        rows = list(dealt(chunk_of(out), out))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary()))], ["chunk", "intervals"])

    partly = saved(around.repartition(slots, "slot").mapInArrow(compare, "chunk int, intervals binary"), "repeated-strings")
    whole = first.where("anchors is null").select(F.col("slot").alias("chunk"), "places").unionByName(
        settled.where("not unsure").select("chunk", "places"))
    none = F.lit(None).cast("binary")
    return whole.select("chunk", "places", none.alias("intervals")).unionByName(
        partly.select("chunk", none.alias("places"), "intervals"))


def without_repeats(docs: DataFrame, carried: Sequence[str] = (), chunk_documents: int = 2000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte goes if any 100-byte string over it also starts earlier: in a document
    with a smaller id, or earlier in the same one.  Strings never cross documents.
    A null text is empty; a null id comes last.  Rows with the same id are not
    earlier than each other at the same byte, so exact copies of a row all stay.
    The columns named in ``carried`` come along.  ``docs`` is read several times.
    """
    chunks = max(1, docs.count() // chunk_documents)
    row = F.xxhash64("doc_id", "text")
    docs = docs.select("doc_id", "text", *carried)
    keyed = docs.withColumns({"row": row, "chunk": F.pmod(row, F.lit(chunks)).cast("int")})
    gone = removed_intervals(keyed, chunks)
    names = [c for c in docs.columns if c != "text"]

    def cut(texts: pa.Table, gone: pa.Table) -> pa.Table:
        data, bounds = text_bytes(pa.concat_arrays(texts["text"].chunks) if len(texts) else pa.array([], pa.string()))
        row = texts["row"].to_numpy()
        order = np.argsort(row, kind="stable")
        place, interval = joined(gone["places"], PLACE), joined(gone["intervals"], INTERVAL)
        owner = np.concatenate([place["row"], interval["row"]])
        start = np.concatenate([np.maximum(place["at"] - BEFORE, 0), interval["start"]]).astype(np.int64)
        end = np.concatenate([place["at"] + LENGTH, interval["end"]]).astype(np.int64)
        change = np.zeros(len(data) + 1, np.int32)
        low, high = np.searchsorted(row[order], owner, "left"), np.searchsorted(row[order], owner, "right")
        for copy in range(int((high - low).max(initial=0))):  # rows repeated in full share their intervals
            some = np.flatnonzero(low + copy < high)
            text = order[low[some] + copy]
            np.add.at(change, bounds[text] + start[some], 1)
            np.add.at(change, np.minimum(bounds[text] + end[some], bounds[text + 1]), -1)
        removed = np.cumsum(change[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        opens = removed & ~np.concatenate([[False], removed[:-1]])[:len(removed)]
        opens[bounds[:-1][bounds[:-1] < len(data)]] = removed[bounds[:-1][bounds[:-1] < len(data)]]
        spans = np.concatenate([[0], np.cumsum(opens)])
        kept, cuts = data[~removed], bounds - total[bounds]
        binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(INTS)), pa.py_buffer(kept)])
        counts = [np.diff(bounds), np.diff(total[bounds]), np.diff(spans[bounds])]
        return pa.table([*(texts[c] for c in names), *(pa.array(c, pa.int64()) for c in counts), binary],
                        [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return keyed.groupBy("chunk").cogroup(gone.groupBy("chunk")).applyInArrow(
        cut, f"{fields}, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with what is left of their texts; a character cut in part goes."""

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))

    left = without_repeats(docs, ["lang", "source"])
    return (left.select("doc_id", decoded("kept").alias("text"), "lang", "source")
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Digest of what is left of every document."""
    left = without_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
