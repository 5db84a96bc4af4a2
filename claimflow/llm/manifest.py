"""Manifest of a document collection: a Merkle tree with a proof of inclusion for every document.

Every document is a leaf. The leaves of a source form a tree, and the roots of the sources form
another, whose root stands for the whole collection. Leaves are dealt out in aligned blocks, each of
which hashes its own subtree. The blocks then exchange what they have in a butterfly: in each round
the blocks that differ in one digit of their number (``FANOUT`` at most) swap their roots, and each of
them computes the common parent for itself. After the last round every block knows the root and all
siblings on the way there, so nothing has to be sent back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.ranks import ordered_places
from claimflow.session import ensure_importable

FANOUT = 3
BLOCK_LEVELS = 7

PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its byte count, a colon and its text, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path; it equals the manifest's if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def ascend(nodes: list[str], total: int, levels: int) -> tuple[list[list[tuple[str, str]]], str]:
    """Hash the nodes of one block upwards: per level, what stands left and right of each node in its run, and the last node.

    ``total``: nodes of the whole tree on this level; hashing ends where the tree has a single one.
    """
    sides = []
    while total > 1 and len(sides) < levels:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        sides.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        total = -(-total // FANOUT)
    return sides, nodes[0]


def _exchanged(blocks: DataFrame, levels: int) -> DataFrame:
    """``(tree, block, node, path)`` after all rounds: the tree's root and each block's siblings on the way to it.

    ``blocks``: tree, block, total (leaves of the tree), node (root of the block). A tree is filled up to a
    power of ``FANOUT`` with blocks without a node, which pass on what their neighbours need.
    """
    most = blocks.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0] + 1
    rounds = 0
    while FANOUT**rounds < most:
        rounds += 1
    width = F.ceil(F.col("total") / FANOUT**levels)
    full = F.coalesce(*[F.when(width <= FANOUT**r, F.lit(FANOUT**r)) for r in range(rounds + 1)])
    state = blocks.select("tree", "block", width.alias("width"), "node", F.array().cast(PATH).alias("path"))
    sized = blocks.filter("block = 0").select("tree", width.alias("width"), full.alias("full")).filter("full > width")
    filling = sized.select("tree", F.explode(F.sequence(F.col("width"), F.col("full") - 1)).alias("block"), "width", F.lit(None).cast("string").alias("node"), F.array().cast(PATH).alias("path"))
    state = state.unionByName(filling)
    for r in range(rounds):
        digit = F.floor(F.col("block") / FANOUT**r) % FANOUT
        met = state.withColumn("digit", digit).groupBy("tree", "width", (F.col("block") - digit * FANOUT**r).alias("group"))
        met = met.agg(F.sort_array(F.collect_list(F.struct("digit", "block", "node", "path"))).alias("members"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("members", keep), lambda m: m["node"]), "")

        met = met.withColumn("parent", F.when(F.col("members")[0]["node"].isNotNull(), F.sha2(joined(lambda m: F.lit(True)), 256)))
        met = met.withColumn("own", F.explode("members"))
        step = F.struct(joined(lambda m: m["digit"] < F.col("own.digit")).alias("left"), joined(lambda m: m["digit"] > F.col("own.digit")).alias("right"))
        more = F.col("width") > 1
        state = met.select(
            "tree", "own.block", F.ceil(F.col("width") / FANOUT).alias("width"), F.when(more, F.col("parent")).otherwise(F.col("own.node")).alias("node"),
            F.when(more, F.concat("own.path", F.array(step))).otherwise(F.col("own.path")).alias("path"),
        )
    return state.select("tree", "block", "node", "path")


def _hashed(spark: SparkSession, leaves: DataFrame, order: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (tree, digest and more) with their block, and ``(tree, block, node, path)`` of the blocks after their exchange."""

    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        _, root = ascend(block["digest"].to_pylist(), block["total"][0].as_py(), levels)
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "total": block["total"][:1], "node": [root]})

    placed = ordered_places(spark, leaves, "tree", order).withColumn("block", F.floor(F.col("place") / FANOUT**levels))
    grouped = placed.select("tree", "block", "place", "total", "digest").groupBy("tree", "block")
    blocks = grouped.applyInArrow(block_root, "tree string, block long, total long, node string").checkpoint()
    return placed, _exchanged(blocks, levels).join(blocks.select("tree", "block"), ["tree", "block"], "left_semi").checkpoint()


def _with_paths(placed: DataFrame, above: DataFrame, kept: list[str], levels: int) -> DataFrame:
    """Per leaf its ``kept`` columns, the siblings on the way to the root (``path``), and what else ``above`` has for its block."""
    shared = [c for c in above.columns if c not in ("tree", "block", "path")]

    def climb(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        sides, _ = ascend(block["digest"].to_pylist(), block["total"][0].as_py(), levels)
        rest = upper["path"][0].as_py()
        left = [x[0] for level in sides for x in level] + [x["left"] for x in rest]
        right = [x[1] for level in sides for x in level] + [x["right"] for x in rest]
        # Steps of a leaf: its node on each level of the block, then the steps that all leaves share.
        first = np.cumsum([0] + [len(level) for level in sides])
        steps = [first[r] + np.arange(block.num_rows) // FANOUT**r for r in range(len(sides))]
        steps += [np.full(block.num_rows, first[-1] + r) for r in range(len(rest))]
        steps = np.stack(steps, axis=1) if steps else np.zeros((block.num_rows, 0), np.int64)
        taken = [pa.array(x, pa.string()).take(pa.array(steps.ravel())) for x in (left, right)]
        path = pa.ListArray.from_arrays(pa.array(np.arange(block.num_rows + 1, dtype=np.int32) * steps.shape[1]), pa.StructArray.from_arrays(taken, ["left", "right"]))
        out = block.select(kept).append_column("path", path)
        for name in shared:
            out = out.append_column(name, pa.array([upper[name][0].as_py()] * block.num_rows, pa.string()))
        return out

    types = ", ".join(f"`{c}` {placed.schema[c].dataType.simpleString()}" for c in kept)
    pairs = placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return pairs.applyInArrow(climb, ", ".join([types, f"path {PATH}", *[f"{name} string" for name in shared]]))


def document_manifest(spark: SparkSession, documents: DataFrame, also: dict[str, Column] | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, roots and proof of inclusion of every document.

    ``documents``: ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``; these values make the leaf. ``also``: more
    columns to compute from a document and keep with its row, such as the leaf of a copy that is to be
    verified. ``levels``: levels of the tree that a block hashes by itself, with ``FANOUT`` to that power leaves;
    it does not change the result. Returns ``doc_id``, ``leaf``, ``subroot`` (of the document's source), ``root`` (of the collection), ``path``
    (per level the digests left and right of the document's node) and the columns of ``also``.

    Within a source leaves ascend by ``doc_id``, equal ids by leaf; sources ascend by their bytes. Nulls are
    values of their own and come first. Repeated rows are separate leaves, a source of one document has
    its leaf as subroot, other columns are ignored and an empty table gives an empty result.
    """
    ensure_importable(spark)
    also = also or {}
    # The first character sorts a null source before all others.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    digest = leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    leaves = documents.select(tree.alias("tree"), "doc_id", digest.alias("digest"), *[c.alias(f"also_{name}") for name, c in also.items()])
    placed, above = _hashed(spark, leaves, ["doc_id", "digest"], levels)

    subroots = above.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("node").alias("digest"))
    sources = _with_paths(*_hashed(spark, subroots, ["of"], levels), ["of", "digest"], levels)
    sources = sources.select("of", F.col("digest").alias("subroot"), F.col("node").alias("root"), F.col("path").alias("last"))
    above = above.join(sources, F.col("tree") == F.col("of")).select("tree", "block", "subroot", "root", F.concat("path", "last").alias("path"))

    found = _with_paths(placed, above, ["doc_id", "digest", *[f"also_{name}" for name in also]], levels)
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col(f"also_{name}").alias(name) for name in also])
