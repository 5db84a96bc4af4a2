"""Near-duplicate documents: a Jaccard join on word shingles through a MinHash LSH forest.

Every document gets one path per tree of the forest: a sequence of MinHash values. Sorted by
path, documents that share a prefix lie next to each other. The shared prefix asked for starts at
the full depth and is shortened until pairs at the similarity threshold are found with the target
recall. Documents connected by shared prefixes form candidate groups; inside them the exact
Jaccard similarity of all shingle sets is computed, in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import text as tx
from claimflow.llm.links import components, linked_rows
from claimflow.session import ensure_importable, new_run_dir

# The forest: a path is one 64-bit number, the tree in its top bits and then DEPTH hash values.
TREES, TREE_BITS = 16, 4
DEPTH, HASH_BITS = 5, 12

# Shingles compared at once; a text counts as MIN_LOAD shingles at least, to bound the rows too.
PIECE_SHINGLES, MIN_LOAD = 1 << 18, 256

# A shingle in at most this many texts of a piece is counted pair by pair, others by matrix product.
RARE = 16


def shared_depth(similarity: float, recall: float) -> int:
    """Longest prefix at which a pair of this similarity shares one with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` lower-case words of each text, where each text's begin, and its word count.

    A shorter text has one shingle, of all its words; a text without words has none.
    """
    words = tx.words(pa.compute.utf8_lower(texts))
    counts = np.diff(words.starts)
    hashed = np.concatenate([tx.hashes(words.distinct)[words.codes], np.zeros(n, np.uint64)])
    owner = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words.codes))
    end = words.starts[1:][owner]
    first = position[(position + n <= end) | (position == words.starts[:-1][owner])]
    end = words.starts[1:][owner[first]]
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        out = tx.mixed(out + np.where(first + k < end, hashed[first + k], np.uint64(0)) + np.uint64(k))
    return out, np.searchsorted(first, words.starts), counts


def _signatures(n: int):
    rng = np.random.default_rng(20)
    factors = rng.integers(1 << 62, 1 << 63, size=(TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.slices(batches, limit=tx.SLICE_BYTES // 16):
            values, starts, counts = shingles(texts, n)
            place = np.arange(len(values)) - np.repeat(starts[:-1], np.diff(starts))
            ordered = tx.mixed(values + place.astype(np.uint64))
            text_key = tx.per_text(np.add, ordered, starts), tx.per_text(np.add, tx.mixed(ordered), starts)
            paths = np.zeros((batch.num_rows, TREES), np.uint64)
            for tree in range(TREES):
                path = np.full(batch.num_rows, tree, np.uint64)
                for factor in factors[tree]:
                    low = tx.per_text(np.minimum, values * factor, starts)
                    path = (path << np.uint64(HASH_BITS)) | (tx.mixed(low) >> np.uint64(64 - HASH_BITS))
                paths[:, tree] = path
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n": counts.astype(np.int64),
                    "key1": text_key[0].view(np.int64),
                    "key2": text_key[1].view(np.int64),
                    "paths": pa.ListArray.from_arrays(pa.array(np.arange(0, paths.size + 1, TREES, dtype=np.int32)), pa.array(paths.view(np.int64).ravel())),
                }
            )

    return signatures


def _neighbours(depth: int):
    """Link every document to the first of its run of equal prefixes in a sorted partition.

    The first and the last row of a partition are also returned (with their path), since a run
    may go on in the next one.
    """
    rest = np.uint64(HASH_BITS * (DEPTH - depth))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_prefix = head_id = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            path, ids = batch["path"].to_numpy(), batch["doc_id"].to_numpy()
            prefix = path.view(np.uint64) >> rest
            new = np.concatenate([[prefix[0] != head_prefix], prefix[1:] != prefix[:-1]])
            heads = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
            head = np.where(heads < 0, ids[0] if head_id is None else head_id, ids[heads])
            linked = head != ids
            ends = [0] if last is None else []
            yield pa.record_batch(
                {
                    "a": np.concatenate([ids[linked], ids[ends]]),
                    "b": np.concatenate([head[linked], ids[ends]]),
                    "path": pa.array([None] * int(linked.sum()) + path[ends].tolist(), pa.int64()),
                }
            )
            head_prefix, head_id, last = prefix[-1], head[-1], (int(ids[-1]), int(path[-1]))
        if last:
            yield pa.record_batch({"a": [last[0]], "b": [last[0]], "path": pa.array([last[1]], pa.int64())})

    return neighbours


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.slices(batches, limit=tx.SLICE_BYTES // 16):
            values, starts, _ = shingles(texts, n)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            order = np.lexsort((values, owner))
            values, owner = values[order], owner[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
            values, sizes = values[new], np.bincount(owner[new], minlength=batch.num_rows)
            raw = pa.BinaryArray.from_buffers(
                pa.binary(), batch.num_rows,
                [None, pa.py_buffer(np.concatenate([[0], np.cumsum(8 * sizes)]).astype(np.int32)), pa.py_buffer(values)],
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": raw})

    return sets


def overlaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` sets share (``n`` by ``n``)."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    often = np.bincount(column) > RARE
    shared = np.zeros(n * n, np.float32)
    rare = ~often[column]
    column_r, owner_r = column[rare], owner[rare]
    for gap in range(1, RARE):
        same = column_r[gap:] == column_r[:-gap]
        if not same.any():
            break
        a, b = owner_r[:-gap][same], owner_r[gap:][same]
        shared += np.bincount(np.minimum(a, b) * n + np.maximum(a, b), minlength=n * n)
    shared = shared.reshape(n, n)
    shared += shared.T
    place = np.cumsum(often) - 1
    column_o, owner_o = place[column[~rare]], owner[~rare]
    for start in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(column_o, [start, start + 4096]))
        table = np.zeros((n, 4096), np.float32)
        table[owner_o[part], column_o[part] - start] = 1
        shared += table @ table.T
    return shared


def near_documents(
    spark: SparkSession, documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5, recall: float = 0.9995
) -> DataFrame:
    """Links of documents whose sets of word shingles have Jaccard similarity ``>= similarity``.

    ``documents``: ``doc_id`` long (unique) and ``text``. Returns one row per document:
    ``doc_id``, ``class_id`` (smallest document with the same words), ``n_links`` (documents linked
    directly, copies included), ``component_id`` (smallest document reachable over links) and
    ``kept`` (whether that is the document itself). Words are lower-case runs without white space.
    A text of fewer words than a shingle is one shingle; a null text, or one without words, links
    with nothing. Other columns are ignored; an empty table gives an empty result.
    """
    ensure_importable(spark)
    documents = documents.select("doc_id", "text")
    path = f"{new_run_dir(spark, 'shingles')}/signatures"
    documents.mapInArrow(_signatures(shingle_words), "doc_id long, n long, key1 long, key2 long, paths array<long>").write.parquet(path)
    signed = spark.read.parquet(path)
    full = signed.filter("n > 0")
    classes = full.groupBy("key1", "key2").agg(F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("n").alias("n"))

    firsts = full.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    forest = firsts.select("doc_id", F.explode("paths").alias("path"))
    forest = forest.repartitionByRange("path", "doc_id").sortWithinPartitions("path", "doc_id")
    depth = shared_depth(similarity, recall)
    near = forest.mapInArrow(_neighbours(depth), "a long, b long, path long").checkpoint()
    groups = components(near.filter("path is null").select("a", "b").unionByName(_across(spark, near, depth)))

    # Written, so that Spark knows their size: most texts have no partner, and need not be moved to find that out.
    path = f"{new_run_dir(spark, 'shingles')}/members"
    groups.join(classes, "id").select("id", "component", "weight", F.greatest("n", F.lit(MIN_LOAD)).alias("load")).write.parquet(path)
    members = spark.read.parquet(path)
    totals = members.groupBy("component").agg(F.sum("load").alias("total"))
    bins = int((totals.agg(F.sum("total")).first()[0] or 0) // PIECE_SHINGLES) + 1
    # Small groups share a piece; texts of different groups are never similar.
    small = F.when(F.col("total") < PIECE_SHINGLES // 2, F.pmod(F.xxhash64("component"), F.lit(bins)))
    cells = totals.select("component", F.struct(small.alias("shared"), F.when(small.isNull(), F.col("component")).alias("own")).alias("cell"))
    sets = documents.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = sets.mapInArrow(_sets(shingle_words), "doc_id long, shingles binary").withColumnRenamed("doc_id", "id")
    placed = members.join(cells, "component").drop("component")
    rows = placed.join(sets, "id").withColumn("home", F.lit(True))

    def find(piece: pa.Table):
        data = piece["shingles"].to_pylist()
        sizes = np.array([len(x) // 8 for x in data])
        values = np.frombuffer(b"".join(data), np.uint64)
        shared = overlaps(values, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
        return np.nonzero(np.triu(shared / (sizes[:, None] + sizes - shared) >= similarity, 1))

    found = linked_rows(rows, find, PIECE_SHINGLES, placed).checkpoint()
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    summary = classes.join(links, "id", "left").join(joined, "id", "left").select(
        "key1", "key2", F.col("id").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = signed.filter("n = 0").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("component_id")
    )
    linked = full.join(summary, ["key1", "key2"]).select("doc_id", "class_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _across(spark: SparkSession, near: DataFrame, depth: int) -> DataFrame:
    """Links between the last document of a partition and the first of the next: two rows per partition."""
    rest = HASH_BITS * (DEPTH - depth)
    ends = near.filter("path is not null").select("path", "a").orderBy("path", "a").collect()
    pairs = [(x.a, y.a) for x, y in zip(ends, ends[1:]) if x.path >> rest == y.path >> rest]
    return spark.createDataFrame(pairs, "a long, b long")
