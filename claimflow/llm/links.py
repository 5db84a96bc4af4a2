"""Similarity joins within cells, and connected components of the links they find.

A join first sends every row to the cells in which it can have partners. Cells are compared
independently, each in pieces of bounded size, and report one row per member (its number of
links and the smallest row it is connected with), never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import written

Pairs = tuple[np.ndarray, np.ndarray]


def linked_rows(rows: DataFrame, find: Callable[[pa.Table], Pairs], limit: int, loads: DataFrame | None = None) -> DataFrame:
    """Compare the rows of each cell with each other; ``(id, n_links, root)`` per linked row and piece.

    ``rows``: ``cell`` (any type), ``id`` long, ``home`` boolean, ``weight`` long (how many equal
    rows it stands for), ``load`` long (its share of ``limit``) and payload columns for ``find``,
    which returns the linked pairs of a piece as positions. Two rows that are both guests in a
    cell are not compared there. A cell above ``limit`` is cut into chunks, and every two chunks
    meet in a piece of their own, so no task holds more than two chunks. ``loads``: ``cell`` and ``load`` of
    the rows, for payloads that are costly to compute twice.
    """
    large = (rows if loads is None else loads).groupBy("cell").agg(F.sum("load").alias("total")).filter(F.col("total") > limit)
    large = large.select(F.col("cell").alias("big"), F.ceil(F.col("total") / limit).cast("int").alias("chunks"))
    # These are few. Written, so that Spark knows that, and does not move the payloads to join them.
    large = written(large, "large_cells")
    placed = rows.join(large, rows.cell.eqNullSafe(F.col("big")), "left").drop("big")
    placed = placed.withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    placed = placed.withColumn("other", other)
    placed = placed.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))

    def compare(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("id")
        ids, weight, home, chunk = (piece[c].to_numpy() for c in ("id", "weight", "home", "chunk"))
        left, right = find(piece)
        keep = (home[left] | home[right]) & (ids[left] != ids[right])
        if len(chunk) and piece["low"][0] != piece["high"][0]:
            keep &= chunk[left] != chunk[right]
        left, right = left[keep], right[keep]
        n = len(ids)
        links = np.bincount(left, weight[right], n) + np.bincount(right, weight[left], n)
        linked = np.flatnonzero(links)
        roots = ids[smallest_connected(left, right, n)]
        return pa.table({"id": ids[linked], "n_links": links[linked].astype(np.int64), "root": roots[linked]})

    return placed.groupBy("cell", "low", "high").applyInArrow(compare, "id long, n_links long, root long")


def smallest_connected(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` positions, the smallest one reachable over the given pairs."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(before, root):
            break
    return root


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (two long columns ``a`` and ``b``).

    The component is its smallest id. Each round hangs the neighbours of every node below the
    smallest of them (first the larger ones, then the smaller ones), until each component is a
    star; the number of rounds grows with the logarithm of the longest path. Rounds are cut with
    checkpoints.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        low = low.select("n", F.least("n", "m").alias("m"))
        large = both.filter("b > a").join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        joined = large.join(low, F.col("a") == F.col("n"))
        small = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.*").filter("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
