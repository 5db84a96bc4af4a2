"""Near-duplicate vectors: an exact range join in metric space.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart, so the similarity threshold is a
distance. Vectors are sorted by label and nearest pivot and packed into blocks, and each block knows how near to
and how far from every pivot its vectors lie. By the triangle inequality, two blocks can hold a
link only if these ranges come within the threshold of each other for every pivot. Such blocks are compared as
matrices. They are read where they are stored, so what is shuffled and written grows with the number of vectors,
not of their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.links import components, smallest_connected
from claimflow.session import ensure_importable, written

# Vectors per pivot aimed at, the most pivots, bytes of a block and the rows of it that are multiplied at once.
PIVOT_VECTORS = 8192
MAX_PIVOTS = 64
BLOCK_BYTES = 1 << 20
STRIP = 512


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _gaps(units: np.ndarray, pivots: dict[int, np.ndarray]) -> np.ndarray:
    """Distance of each vector to each pivot of its length."""
    centres = pivots.get(units.shape[1], np.zeros((1, units.shape[1])))
    return np.sqrt(np.maximum(0, 1 + (centres**2).sum(1) - 2 * units @ centres.T))


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links of vectors with equal labels and cosine ``>= threshold``, one row per vector.

    ``vectors``: ``vec_id`` long (unique), ``label``, ``embedding`` array of float or double. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether that is the vector itself). Vectors that are
    null, empty, zero or hold a null or non-finite component, and those without a label, link
    with nothing; so do vectors of different length. Equal vectors are compared once. Other
    columns are ignored, an empty table gives an empty result.
    """
    ensure_importable(spark)
    vectors = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.filter(usable)

    found = written(_linked(_blocks(valid), threshold), "vector-links")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # Two hashes stand for a vector, so that vectors need not be shuffled again to meet their equals.
    key = ["label", "hash", "other_hash"]
    members = valid.select("vec_id", "label", F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("other_hash"))
    equal = members.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    summary = equal.join(links, "id", "left").join(groups, "id", "left").select(
        *key, (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = members.join(summary, key).select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _blocks(valid: DataFrame) -> DataFrame:
    """The distinct vectors in blocks of equal length and neighbouring labels and pivots.

    ``block`` (its smallest id), ``size``, ``low`` and ``high`` (first and last label), ``near`` and ``far`` (by pivot),
    ``ids``, ``weights`` (how many equal vectors each stands for), ``labels`` and ``vectors`` in their stored precision.
    """
    pivots = _pivots(valid)
    label = valid.schema["label"].dataType.simpleString()
    stored = np.dtype(np.float32 if valid.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64)

    def place(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = np.array([len(x) for x in batch["embedding"]])
            for size in np.unique(lengths):
                own = table.filter(pa.array(lengths == size))
                raw = own["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(stored).reshape(-1, size)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(raw.itemsize * int(size)), len(raw), [None, pa.py_buffer(raw.tobytes())])
                own = own.drop_columns(["embedding"]).append_column("size", pa.array(np.full(len(raw), size, np.int32)))
                own = own.append_column("pivot", pa.array(_gaps(_units(raw), pivots).argmin(1).astype(np.int32)))
                yield from own.append_column("vector", packed.cast(pa.binary())).to_batches()

    def pack(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                run = np.flatnonzero(sizes == size)
                for rows in np.array_split(run, -(-len(run) * int(size) * stored.itemsize // BLOCK_BYTES)):
                    if not len(rows):
                        continue
                    own = batch.slice(rows[0], len(rows))
                    data = b"".join(own["vector"].to_pylist())
                    gaps = _gaps(_units(np.frombuffer(data, stored).reshape(len(rows), -1)), pivots)
                    ids, labels = own["id"].to_numpy(), own["label"]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids.min()]), pa.array([size], pa.int32()), labels[:1], labels[-1:], pa.array([gaps.min(0)]), pa.array([gaps.max(0)]),
                         pa.array([ids.tobytes()]), pa.array([own["weight"].to_numpy().tobytes()]), pa.ListArray.from_arrays([0, len(rows)], labels), pa.array([data])],
                        ["block", "size", "low", "high", "near", "far", "ids", "weights", "labels", "vectors"],
                    )

    distinct = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    placed = distinct.select("id", "weight", "label", "embedding").mapInArrow(place, f"id long, weight long, label {label}, size int, pivot int, vector binary")
    order = ["size", "label", "pivot", "id"]
    packed = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack,
        f"block long, size int, low {label}, high {label}, near array<double>, far array<double>, ids binary, weights binary, labels array<{label}>, vectors binary",
    )
    return written(packed, "vector-blocks")


def _linked(blocks: DataFrame, threshold: float) -> DataFrame:
    """Compare all blocks that can hold a link; ``(id, n_links, root)`` per linked vector and pair of blocks."""
    stored = F.octet_length("vectors") / (F.octet_length("ids") / 8) / F.col("size")
    blocks = blocks.withColumn("bytes", stored.cast("int"))
    a, b = (blocks.select(F.struct("*").alias(side)) for side in "ab")
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6)

    def within(near, far):
        return F.forall(F.zip_with(near, far, lambda x, y: x <= y + reach), lambda x: x)

    same_labels = (F.col("a.low") <= F.col("b.high")) & (F.col("b.low") <= F.col("a.high"))
    close = within(F.col("a.near"), F.col("b.far")) & within(F.col("b.near"), F.col("a.far"))
    pairs = a.join(b.hint("shuffle_replicate_nl"), (F.col("a.block") <= F.col("b.block")) & (F.col("a.size") == F.col("b.size")) & same_labels & close)
    columns = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "ab" for name in ("block", "bytes", "ids", "weights", "labels", "vectors")]

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield _compared(*({name: batch[f"{side}_{name}"][i] for name in ("block", "bytes", "ids", "weights", "labels", "vectors")} for side in "ab"), threshold)

    return pairs.select(*columns).mapInArrow(compare, "id long, n_links long, root long")


def _compared(a: dict, b: dict, threshold: float) -> pa.RecordBatch:
    """Links between two blocks, or within one if both are the same."""
    same = a["block"] == b["block"]
    sides = [a] if same else [a, b]
    ids, weights = (np.concatenate([np.frombuffer(x[name].as_buffer(), np.int64) for x in sides]) for name in ("ids", "weights"))
    labels = pa.chunked_array([x["labels"].values for x in sides]).combine_chunks().dictionary_encode().indices.to_numpy()
    units = []
    for x in sides:
        raw = np.frombuffer(x["vectors"].as_buffer(), f"f{x['bytes'].as_py()}")
        units.append(_units(raw.reshape(len(x["ids"].as_buffer()) // 8, -1)))
    begin = 0 if same else len(units[0])
    order = np.argsort(ids)
    rank = np.argsort(order)
    links, near, roots = np.zeros(len(ids)), [], []
    for start in range(0, len(units[0]), STRIP):
        left, right = np.nonzero(units[0][start : start + STRIP] @ units[-1].T >= threshold)
        left, right = left + start, right + begin
        linked = (labels[left] == labels[right]) & (left < right)
        left, right = left[linked], right[linked]
        if len(left):
            links += np.bincount(left, weights[right], len(ids)) + np.bincount(right, weights[left], len(ids))
            # Of the links of a strip, only what they connect is kept.
            root = smallest_connected(rank[left], rank[right], len(ids))
            near.append(np.flatnonzero(root != np.arange(len(ids))))
            roots.append(root[near[-1]])
    linked = np.flatnonzero(links)
    none = np.zeros(0, np.int64)
    root = smallest_connected(np.concatenate([none, *near]), np.concatenate([none, *roots]), len(ids))
    return pa.record_batch({"id": ids[linked], "n_links": links[linked].astype(np.int64), "root": ids[order][root[rank[linked]]]})


def _pivots(valid: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors chosen by a hash of their id, by vector length; at most ``MAX_PIVOTS`` in all."""
    wanted = min(MAX_PIVOTS, valid.count() // PIVOT_VECTORS + 1)
    by_size: dict[int, list] = {}
    for row in valid.orderBy(F.xxhash64("vec_id")).select("embedding").limit(wanted).collect():
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    return {size: _units(np.array(rows)) for size, rows in by_size.items()}
