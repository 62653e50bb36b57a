"""Near-duplicate embeddings: spherical k-means cells, cosines within cells.

Equal vectors are collapsed first.  Each distinct vector belongs to the cell of
its closest centre and visits the neighbouring cells in which a vector close to
it may live.  A cell's own vectors and its visitors are both cut into blocks, and
each pair of blocks is multiplied by itself, so that no task holds a whole hot
cell, and no pairs leave a task: only counts and one link per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.components import components
from fundlake.llm.tables import read, saved


#: What tells cells apart: centres are numbered anew for each vector length.
CELL = ["label", "size", "cell"]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cell_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over unit vectors; starts from the first ``cells`` of them."""
    centres = vectors[:cells].copy()
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = unit(sums[filled])
    return centres


def block_pairs(visits: DataFrame, block_rows: int) -> DataFrame:
    """Every vector of a cell once for each pair of blocks that it belongs to.

    ``own`` numbers the blocks of vectors at home in the cell, ``other`` those of
    all that visit it; ``mine`` tells on which side of the pair a row stands.
    Blocks have about ``block_rows`` vectors, however many the cell has.
    """
    blocks = lambda n: F.ceil(n / block_rows).cast("int")
    sizes = visits.groupBy(*CELL).agg(blocks(F.count_if("at_home")).alias("owns"), blocks(F.count(F.lit(1))).alias("others"))
    rows = visits.join(sizes.where("owns > 0"), CELL)
    block = lambda n: F.pmod(F.xxhash64("copy"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    mine = rows.where("at_home").withColumns({"own": block("owns"), "mine": F.lit(True)}).withColumn("other", each("others"))
    theirs = rows.withColumns({"other": block("others"), "mine": F.lit(False)}).withColumn("own", each("owns"))
    return mine.unionByName(theirs).drop("owns", "others", "at_home")


def link_vectors(rows: DataFrame, threshold: float = 0.93, *, cell_rows: int = 1000, most_cells: int = 4096,
                 sample_rows: int = 20_000, reach: float = 0.5, block_rows: int = 1000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; only vectors of equal,
    non-null label and equal length are compared.  Vectors that are null, zero,
    or hold a null or non-finite number link with nothing, nor do those without
    an id.  Repeated rows count as vectors of their own.

    Centres are fitted on ``sample_rows`` vectors, picked by hash, as many as give
    the largest label cells of about ``cell_rows`` vectors.  A vector
    visits a cell if it lies within ``reach`` times the longest possible distance
    of a linked vector from the border between that cell and its own: at 1 no
    link can be missed, at 0.5 only one whose whole difference points across a
    border.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    known = saved(rows.select("vec_id", "label", "embedding", usable.alias("usable"),
                              F.xxhash64("label", "embedding").alias("copy")), "vectors")
    distinct = saved(known.where("usable").groupBy("copy").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")), "distinct-vectors")

    cells = {}
    largest = distinct.groupBy("size", "label").count().groupBy("size").agg(F.max("count"))
    for size, n in largest.collect():
        some = distinct.where(F.col("size") == size).orderBy(F.xxhash64("copy")).limit(sample_rows).select("embedding").toPandas()
        sample = unit(np.stack(some["embedding"]).astype(np.float64))
        cells[size] = cell_centres(sample, min(most_cells, len(sample), max(1, round(n / cell_rows))))
    longest = reach * math.sqrt(2 - 2 * threshold)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                centres = cells[size]
                closeness = unit(np.stack(part["embedding"]).astype(np.float64)) @ centres.T
                home = closeness.argmax(1)
                behind = closeness[np.arange(len(home)), home][:, None] - closeness
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
                row, cell = np.nonzero(behind <= longest * apart + 1e-12)
                yield part.iloc[row].assign(cell=cell, at_home=cell == home[row])

    schema = "copy long, node long, n long, label {}, embedding {}, size int".format(
        *(distinct.schema[c].dataType.simpleString() for c in ("label", "embedding")))
    visits = saved(distinct.mapInPandas(visit, schema + ", cell int, at_home boolean"), "cell-visits")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.stack(group["embedding"]).astype(np.float64))
        nodes, n, side = group["node"].to_numpy(), group["n"].to_numpy(), group["mine"].to_numpy()
        mine, theirs = np.flatnonzero(side), np.flatnonzero(~side)
        same = nodes[mine][:, None] == nodes[theirs]
        linked = (vectors[mine] @ vectors[theirs].T >= threshold) | same
        root, none = nodes.copy(), np.iinfo(np.int64).max
        while True:  # the smallest node reached by links within this pair of blocks
            new = root.copy()
            new[mine] = np.minimum(root[mine], np.where(linked, root[theirs], none).min(1, initial=none))
            new[theirs] = np.minimum(root[theirs], np.where(linked, new[mine][:, None], none).min(0, initial=none))
            if (new == root).all():
                break
            root = new
        links = np.zeros(len(nodes), np.int64)
        links[mine] = linked @ n[theirs] - same.any(1)
        some = (links > 0) | (root != nodes)
        return pd.DataFrame({"node": nodes[some], "root": root[some], "n_links": links[some]})

    found = saved(block_pairs(visits, block_rows).groupBy(*CELL, "own", "other").applyInPandas(compare, "node long, root long, n_links long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    summary = distinct.select("copy", "node").join(counts, "node", "left").join(groups, "node", "left").select(
        "copy", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component"))
    component = F.coalesce(F.when(F.col("usable"), F.col("component")), F.col("vec_id"))
    return known.join(summary, "copy", "left").select(
        "vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return link_vectors(read(spark, root, "embeddings"))
