import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimflow.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root of the nodes, and per node the digests beside it on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for k in under[i]:
                    paths[k].append([nodes[j] for j in run if j != i])
        nodes, under = [digest("".join(nodes[i] for i in run)) for run in runs], [[k for i in run for k in under[i]] for run in runs]
    return nodes[0], paths


def expected(rows):
    """One row after the other: doc_id, leaf, subroot, root and all siblings, as sorted tuples."""
    sources = sorted({r[1] for r in rows}, key=lambda s: b"" if s is None else b"1" + s.encode())
    trees = {s: sorted((-1 if r[0] is None else r[0], leaf(r)) for r in rows if r[1] == s) for s in sources}
    found = {s: tree([x[1] for x in leaves]) for s, leaves in trees.items()}
    root, tops = tree([found[s][0] for s in sources])
    return sorted(
        (i, own, found[s][0], root, "".join(x for level in [*path, *top] for x in level))
        for s, top in zip(sources, tops) for (i, own), path in zip(trees[s], found[s][1])
    )


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_hashing_one_by_one(spark, levels):
    rng = random.Random(levels)
    names = ["hot"] * 60 + ["b", "ä", "", None, "alone"] * 4
    rows = [(i, rng.choice(names), rng.choice(["en", None]), rng.choice([None, 7]), rng.choice(["x\ny", "", None, "é" * 5000])) for i in range(230)]
    rows += [(1000, "single", "en", 1, "t"), (5, "hot", "en", 1, "t"), (5, "hot", "en", 1, "t"), (None, "hot", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr("*", "1 tree", "2 block", "'x' root")
    got = manifest.document_manifest(spark, table, {"copy": F.lit("altered")}, levels)
    got = got.withColumn("again", manifest.folded_root(F.col("leaf"), F.col("path"))).withColumn("other", manifest.folded_root(F.col("copy"), F.col("path"))).collect()
    flat = [(-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, "".join(p["left"] + p["right"] for p in r.path)) for r in got]
    assert sorted(flat) == expected(rows)
    assert all(r.again == r.root != r.other for r in got)


def test_manifest_of_no_or_one_document(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.document_manifest(spark, empty).count() == 0
    row = (3, None, None, None, None)
    only = manifest.document_manifest(spark, spark.createDataFrame([row], empty.schema)).first()
    assert (only.leaf, only.subroot, only.root, only.path) == (leaf(row), leaf(row), leaf(row), [])
