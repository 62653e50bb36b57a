"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one tree per value of a column; the roots of these trees are
the leaves of one more.  A tree is built by time-forward processing: nodes are taken
in the order of their labels, level by level, from a priority queue in which every
node leaves its digest for its parent.  Sweeping back, every node hands its children
the rest of their proofs.  One task works on a subtree of a few thousand leaves;
between subtrees digests and proofs travel in tables keyed by label, which Spark sorts on
disk.  No task ever holds a tree, however many rows share one.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import saved

STEPS = "array<struct<left:string,right:string>>"


def record_digest(*values: Column | str) -> Column:
    """Hex SHA-256 of the values, each with its length in bytes; nulls differ from empty texts."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def proof_digest(proof: Column | str) -> Column:
    """Hex SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def swept(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node of a subtree by its label, (level, place), in order.

    Two nodes next to each other have one parent; the last may be alone.
    """
    queue = [(0, place, place, digest) for place, digest in enumerate(leaves)]
    nodes: dict[tuple[int, int], str] = {}
    while queue:
        label, found = queue[0][:2], []
        while queue and queue[0][:2] == label:
            found.append(heapq.heappop(queue)[3])
        nodes[label] = sha256("".join(found).encode()).hexdigest() if label[0] else found[0]
        if label[0] < levels:
            heapq.heappush(queue, (label[0] + 1, label[1] // 2, label[1], nodes[label]))
    return nodes


def proofs(nodes: dict[tuple[int, int], str], above: tuple | None) -> list[tuple | None]:
    """For each leaf its chain of ((left, right), rest), which ends in ``above``."""
    rests = {next(reversed(nodes)): above}
    for level, place in reversed(nodes):
        rest = rests.pop((level, place))
        if not level:
            rests[level, place] = rest
            continue
        left, right = (level - 1, 2 * place), (level - 1, 2 * place + 1)
        rests[left] = (("", nodes.get(right, "")), rest)
        if right in nodes:
            rests[right] = ((nodes[left], ""), rest)
    return [rests[0, place] for place in range(len(rests))]


def subtree(block: pa.Table, levels: int) -> dict[tuple[int, int], str]:
    """The nodes over a block sorted by place, up to ``levels`` or the root of its tree."""
    nodes = block["nodes"][0].as_py()
    return swept(block["digest"].to_pylist(), min(levels, (nodes - 1).bit_length()))


def block_root(block: pa.Table, levels: int) -> pa.Table:
    """The one node that a block of nodes comes down to."""
    block = block.sort_by("place")
    first, digest = block.slice(0, 1), next(reversed(subtree(block, levels).values()))
    return pa.table({
        "tree": first["tree"], "place": [first["place"][0].as_py() >> levels], "digest": [digest],
        "nodes": [-(-first["nodes"][0].as_py() // (1 << levels))]})


def with_proofs(block: pa.Table, parent: pa.Table, levels: int) -> pa.Table:
    """A block of nodes with ``above``: the proof from each node to the root, and the roots."""
    block = block.sort_by("place")
    above, rest = parent["above"][0].as_py(), None
    for step in reversed(above["proof"]):
        rest = ((step["left"], step["right"]), rest)
    left, right, ends = [], [], [0]
    for chain in proofs(subtree(block, levels), rest):
        while chain:
            (a, b), chain = chain
            left.append(a)
            right.append(b)
        ends.append(len(left))
    steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))
    same = lambda name: pa.array([above[name]] * len(block), pa.string())
    return block.append_column("above", pa.StructArray.from_arrays(
        [steps, same("subroot"), same("root")], ["proof", "subroot", "root"]))


def numbered(nodes: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 by ``key`` and digest within ``tree``, and the tree's number of ``nodes``.

    The rows are sorted in ranges, so that a large tree is spread over many tasks.
    """
    order = ["tree", "key", "digest"]
    ranges = saved(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "manifest-ranges")
    part = F.shiftright("at", 33)
    runs = ranges.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("of", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(Window.partitionBy("of")).alias("nodes"))
    return ranges.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "nodes")


def tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of blocks of these, up to one node a tree."""
    kind = leaves.schema["tree"].dataType.simpleString()
    found = [leaves]
    while (found[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        found.append(saved(found[-1].select("tree", "place", "digest", "nodes").groupBy(
            "tree", F.shiftright("place", levels)).applyInArrow(
            lambda block: block_root(block, levels), f"tree {kind}, place long, digest string, nodes long"), "manifest-tier"))
    return found


def delivered(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves with ``above``, handed down tier by tier from each tree's root."""
    for tier in reversed(tiers):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tier.schema)
        above = tier.groupBy("tree", F.shiftright("place", levels)).cogroup(above.groupBy("tree", "place")).applyInArrow(
            lambda block, parent: with_proofs(block, parent, levels), f"{fields}, above struct<proof:{STEPS},subroot:string,root:string>")
    return above


def dataset_manifest(rows: DataFrame, columns: Sequence[str], *, tree: str = "lang", key: str = "doc_id",
                     keep: Sequence[str] = (), levels: int = 12) -> DataFrame:
    """``key``, the columns in ``keep``, and each row's ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the digest of ``columns``.  The leaves of one value of ``tree`` (null is
    a value of its own) are ordered by ``key``, nulls first and equal keys by their
    digests; their root is ``subroot``.  Subroots ordered by ``tree`` have the one
    ``root``.  ``proof`` lists, from the leaf up, what stands to the ``left`` and
    ``right`` of the node on the way: both are empty where it has no neighbour.  Equal
    rows are leaves of their own, and an empty table has no root.  Texts are read once
    and not shuffled, unless ``keep`` names them.  A task builds subtrees of so many
    ``levels``; this changes no digest.
    """
    others = [c for c in dict.fromkeys([key, *keep])]
    leaves = saved(rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), record_digest(*columns).alias("digest"),
                               F.struct(*others).alias("row")), "manifest-leaves")
    lower = tiers(saved(numbered(leaves), "manifest-places"), levels)
    subroots = lower[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest")
    upper = tiers(saved(numbered(subroots), "manifest-subroots"), levels)
    start = lambda top, proof, subroot, root: top.select("tree", F.lit(0).cast("long").alias("place"), F.struct(
        proof.alias("proof"), subroot.alias("subroot"), root.alias("root")).alias("above"))
    roots = delivered(upper, start(upper[-1], F.array().cast(STEPS), F.lit(None).cast("string"), F.col("digest")), levels)
    roots = saved(roots.select(F.col("key").alias("tree"), "digest", "above"), "manifest-roots")
    found = delivered(lower, start(roots, F.col("above.proof"), F.col("digest"), F.col("above.root")), levels)
    return found.select(*[F.col("row")[c].alias(c) for c in others], F.col("digest").alias("leaf"),
                        "above.subroot", "above.root", "above.proof")
