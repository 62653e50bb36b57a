"""Texts with similar shingle sets, by a chosen-path join.

A run sends every set down a random path: at each step the sets that share a
sampled token stay together.  The token is the smallest of a set under a hash of
the run, so similar sets mostly choose alike.  Buckets with few sets are compared
by brute force; larger ones are split again, on one more sampled token and now
and then on two.  Runs are repeated until a similar pair has met in one of them
with near certainty.  Splitting does not separate many near copies of one text:
they are found by their likeness to one of them and compared once, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundlake.llm.components import components
from fundlake.llm.shingles import STEP, mix, shingles, whole_groups
from fundlake.llm.tables import read, saved
from fundlake.llm.words import pieces

#: Sampled tokens per set: enough for the runs, their splits and an estimate.
TOKENS = 64
#: With similarity 0.8, a pair fails to share any of 12 first tokens once in 10^8.
RUNS = 12
DEPTH = 4
BUCKET = 200
#: Pairs estimated below this are not compared exactly; 4 deviations under 0.8.
LEAST_ESTIMATE = 0.6
#: Share of sampled tokens that a near copy has in common with the centre of its crowd.
CLOSE = 0.5
#: Runs in which a centre must stand out, so that it meets all texts like its near copies.
CENTRE_RUNS = 10
#: Bits of the filter that rows pass before a join: 8 MB, whatever the input.
FILTER_BITS = 1 << 26


def sample_tokens(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, its smallest token under each of ``TOKENS`` hashes; no empty sets."""
    seeds = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * STEP) | np.uint64(1)
    out = np.empty((len(starts) - 1, TOKENS), np.uint32)
    for k, seed in enumerate(seeds):
        out[:, k] = np.minimum.reduceat((hashes * seed >> np.uint64(32)).astype(np.uint32), starts[:-1])
    return out


def text_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (equal for equal texts), ``sketch`` and first ``paths``.

    The last two are null for texts without a word.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, size=1_000_000):
                hashes, starts = shingles(part["text"])
                full = np.diff(starts) > 0
                sketches, paths = [None] * len(full), [None] * len(full)
                if full.any():
                    tokens = sample_tokens(hashes, starts[np.append(np.flatnonzero(full), len(full))])
                    runs = np.arange(1, RUNS + 1, dtype=np.uint64) << np.uint64(32)
                    first = mix(tokens[:, :RUNS].astype(np.uint64) + runs).view(np.int64)
                    for i, t, path in zip(np.flatnonzero(full), tokens, first):
                        sketches[i], paths[i] = t.tobytes(), path
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["copy"], pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                    ["doc_id", "copy", "sketch", "paths"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    return rows.mapInArrow(sketch, "doc_id long, copy long, sketch binary, paths array<long>")


def next_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Splits buckets on one sampled token, a quarter of them on a second one as well."""
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch["sketch"]), np.uint32).reshape(len(batch), TOKENS)
        path = batch["path"].to_numpy().view(np.uint64)
        for branch in (0, 1):
            pick = mix(path + np.uint64(branch))
            chosen = np.flatnonzero(pick % np.uint64(4) == 0) if branch else np.arange(len(batch))
            where = RUNS + (pick[chosen] >> np.uint64(8)) % np.uint64(TOKENS - RUNS)
            token = tokens[chosen, where.astype(np.int64)].astype(np.uint64)
            yield pd.DataFrame({"copy": batch["copy"].to_numpy()[chosen], "path": mix(pick[chosen] ^ mix(token + STEP)).view(np.int64)})


def likely_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Members of small buckets that have a partner by estimate."""
    for frame in whole_groups(batches, ["path"]):
        tokens = np.frombuffer(b"".join(frame["sketch"]), np.uint32).reshape(len(frame), TOKENS)
        path = frame["path"].to_numpy()
        likely = np.zeros(len(frame), bool)
        same, gap = np.arange(len(frame)), 0
        while True:  # rows that lie `gap` apart in one bucket
            gap += 1
            same = same[same + gap < len(frame)]
            same = same[path[same] == path[same + gap]]
            if not len(same):
                break
            near = same[(tokens[same] == tokens[same + gap]).mean(1) >= LEAST_ESTIMATE]
            likely[near] = likely[near + gap] = True
        yield frame.loc[likely, ["path", "copy"]]


@F.pandas_udf(DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of sampled tokens that two sketches have in common."""
    one, other = (np.frombuffer(b"".join(s), np.uint32).reshape(len(s), TOKENS) for s in (a, b))
    return pd.Series((one == other).mean(1))


def crowds(large: DataFrame, sketches: DataFrame) -> DataFrame:
    """``path``, ``copy``, ``size`` and ``close`` of the near copies in large buckets.

    Each bucket names the member whose buckets are largest in all.  One that is named
    in nearly all runs is a centre, and the texts ``close`` to it are its crowd.  The
    share of differing tokens obeys the triangle inequality, so whatever may be similar
    to a close text is not far from the centre either, and is listed with the crowd.
    """
    weights = large.groupBy("copy").agg(F.sum("size").alias("weight"))
    named = saved(large.join(weights, "copy").groupBy("path").agg(F.max(F.struct("weight", "copy"))["copy"].alias("centre")), "named")
    often = named.groupBy("centre").agg(F.count(F.lit(1)).alias("runs")).where(F.col("runs") >= CENTRE_RUNS)
    centres = saved(often.join(sketches, F.col("centre") == F.col("copy")).select("centre", F.col("sketch").alias("middle")), "centres")
    met = large.join(named.join(centres.select("centre"), "centre"), "path").select("copy", "centre").distinct()
    alike = met.join(sketches, "copy").join(centres, "centre").select("centre", "copy", agreement("sketch", "middle").alias("alike"))
    near = saved(alike.where(F.col("alike") >= CLOSE + LEAST_ESTIMATE - 1), "near-centres")
    close = F.col("alike") >= CLOSE
    full = near.groupBy("centre").agg(F.count(F.lit(1)).alias("size"), F.count_if(close).alias("crowd")).where(
        (F.col("crowd") > BUCKET) & (2 * F.col("crowd") >= F.col("size")))
    return near.join(full, "centre").select(F.xxhash64("centre").alias("path"), "copy", "size", close.alias("close"))


def candidate_buckets(distinct: DataFrame) -> DataFrame:
    """``path`` and ``copy`` of all buckets to be compared exactly."""
    sketches = distinct.select("copy", "sketch")

    def with_sizes(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        return saved(rows.join(sizes, "path").select("path", "copy", "size"), "paths")

    sized = with_sizes(distinct.select("copy", F.explode("paths").alias("path")))
    large = sized.where(F.col("size") > BUCKET)
    crowd = saved(crowds(large, sketches), "crowds")
    buckets = sized.where(F.col("size") <= BUCKET).unionByName(crowd.drop("close"))
    # All partners of a close text are in its crowd; only the others are split further.
    rows = large.join(crowd.where("close").select("copy").distinct(), "copy", "left_anti").select("copy", "path")
    for depth in range(1, DEPTH + 1):
        sized = with_sizes(rows)
        buckets = buckets.unionByName(sized.where(F.col("size") <= BUCKET) if depth < DEPTH else sized)
        if depth < DEPTH:
            large = sized.where(F.col("size") > BUCKET).join(sketches, "copy").select("copy", "path", "sketch")
            rows = large.mapInPandas(next_paths, "copy long, path long")
    few = buckets.where(F.col("size") <= BUCKET).join(sketches, "copy").select("path", "copy", "sketch")
    likely = few.repartition("path").sortWithinPartitions("path").mapInArrow(
        lambda batches: (pa.RecordBatch.from_pandas(f, preserve_index=False) for f in likely_members(batches)), "path long, copy long")
    members = saved(likely.unionByName(buckets.where(F.col("size") > BUCKET).select("path", "copy")), "buckets")
    # Similar sets meet in most runs: of buckets with the same members one is enough.
    alike = members.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("copy")).alias("all"), F.min("copy").alias("first"))
    once = alike.groupBy("size", "all", "first").agg(F.min("path").alias("path"))
    return saved(members.join(once.select("path", "size"), "path"), "distinct-buckets")


def compare_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, 4_000_000 // len(sets))
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[a:b], column[a:b] - lo] = 1
        common += held @ held.T
    together = sizes[:, None] + sizes[None, :] - common
    return (common >= threshold * together - 1e-4) & ~np.eye(len(sets), dtype=bool)


def link_buckets(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pd.DataFrame]:
    """Counts the links of each bucket's sets; a pair counts in its first common bucket only."""
    for frame in whole_groups(batches, ["path", "low", "high"], rows=2_000):
        keys = frame[["path", "low", "high"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(frame)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo < 2:
                continue
            group = frame.iloc[lo:hi]
            linked = compare_sets([np.frombuffer(s, np.uint64) for s in group["tokens"]], threshold)
            if group["low"].iloc[0] != group["high"].iloc[0]:
                block = group["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            if not linked.any():
                continue
            node, n, path = group["node"].to_numpy(), group["n"].to_numpy(), group["path"].iloc[0]
            lists = group["paths"].tolist()
            most = max(map(len, lists))
            held = np.array([np.pad(np.asarray(x, np.int64), (0, most - len(x)), mode="edge") for x in lists])
            a, b = np.nonzero(linked)
            links = np.zeros(len(group), np.int64)
            for at in range(0, len(a), 20_000):
                i, j = a[at:at + 20_000], b[at:at + 20_000]
                common = np.where((held[i][:, :, None] == held[j][:, None, :]).any(2), held[i], np.iinfo(np.int64).max).min(1)
                np.add.at(links, i[common == path], n[j[common == path]])
            far = np.flatnonzero(linked.any(1))
            yield pd.DataFrame({"node": node[far], "root": smallest_reached(linked, node)[far], "n_links": links[far]})


def smallest_reached(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For each row, the smallest node that links within the bucket lead to."""
    label, reach = node, linked | np.eye(len(node), dtype=bool)
    while True:
        new = np.where(reach, label[None, :], np.iinfo(np.int64).max).min(1)
        if (new == label).all():
            return label
        label = new


def probably_in(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """All ``rows`` that a join with ``keys`` needs, and a few others, found without a shuffle of ``rows``."""
    number = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS)) + 1
    bits = keys.select(F.bitmap_bucket_number(number).alias("part"), F.bitmap_bit_position(number).alias("bit"))
    held = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, some in bits.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        held[part - 1] = np.frombuffer(some, np.uint8)
    known = rows.sparkSession.sparkContext.broadcast(held.ravel())

    @F.pandas_udf("boolean")
    def is_known(numbers: pd.Series) -> pd.Series:
        at = numbers.to_numpy() - 1
        return pd.Series((known.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return rows.where(is_known(number))


def similar_documents(docs: DataFrame, threshold: float = 0.8, block_rows: int = 500) -> DataFrame:
    """``doc_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more; ``n_links`` counts them, copies included.
    ``component_id`` is the smallest id reachable by links, and only that document
    is ``kept``.  Null, empty and blank texts and rows without an id link with
    nothing.  Rows with one id and one text count as copies of each other.
    ``docs`` is read twice.
    """
    known = saved(text_sketches(docs), "sketches")
    distinct = saved(known.where("doc_id is not null and sketch is not null").groupBy("copy").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n"), F.first("sketch").alias("sketch"),
        F.first("paths").alias("paths")), "distinct-texts")
    buckets = candidate_buckets(distinct)
    # Each text travels once to be cut into tokens and once to every bucket that asks for it.
    count = F.ceil(F.col("size") / block_rows).cast("int")
    block = F.when(F.col("size") > block_rows, F.pmod(F.xxhash64("copy"), count).cast("int")).otherwise(0)
    meetings = F.transform(F.sequence(F.lit(0), count - 1), lambda other: F.struct(
        "path", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "block"))
    lists = buckets.withColumn("block", block).groupBy("copy").agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.flatten(F.collect_list(meetings)).alias("meetings"))
    wanted = saved(distinct.select(F.col("node").alias("doc_id"), "copy", "n").join(lists, "copy"), "compared-texts")

    def token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                hashes, starts = shingles(part["text"])
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
                names = ["doc_id", "n", "paths", "meetings"]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(sets, pa.binary())], [*names, "tokens"])

    same = ["doc_id", "copy"]
    texts = probably_in(docs.select("doc_id", "text", F.xxhash64("text").alias("copy")), wanted, same).join(wanted, same).dropDuplicates(same)
    sets = texts.mapInArrow(token_sets, "doc_id long, n long, paths array<long>, "
                            "meetings array<struct<path: long, low: int, high: int, block: int>>, tokens binary")
    full = sets.select(F.explode("meetings").alias("at"), F.col("doc_id").alias("node"), "n", "paths", "tokens").select(
        "at.*", "node", "n", "paths", "tokens")
    keys = ["path", "low", "high"]
    found = saved(full.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pandas(f, preserve_index=False) for f in link_buckets(batches, threshold)),
        "node long, root long, n_links long"), "text-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    summary = distinct.select("copy", "node", "n").join(counts, "node", "left").join(groups, "node", "left").select(
        "copy", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    usable = F.col("doc_id").isNotNull() & F.col("sketch").isNotNull()
    judged = known.select("doc_id", F.when(usable, F.col("copy")).alias("copy")).join(summary, "copy", "left")
    component = F.coalesce("component", "doc_id")
    return judged.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(read(spark, root, "documents").select("doc_id", "text"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies of smaller id; rows without an id stay."""
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    repeats = similar_documents(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
