import math
import random

import numpy as np
from pyspark.sql import functions as F

from claimflow.llm import vector_links
from claimflow.llm.links import components, linked_rows
from claimflow.llm.shingle_links import near_documents, overlaps, shared_depth
from claimflow.llm.vector_links import near_vectors


def groups(pairs, ids):
    """Smallest id reachable from each id, one link at a time."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_payloads_are_moved_once_to_be_compared(spark):
    rows = [(i % 3, i, True, 1, 1, i // 30) for i in range(90)]
    rows = spark.createDataFrame(rows, "cell long, id long, home boolean, weight long, load long, value long")
    equal = lambda piece: np.nonzero(np.triu(np.equal.outer(*[piece["value"].to_numpy()] * 2), 1))
    linked = linked_rows(rows, equal, 20, rows.select("cell", "load"))
    assert linked._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    links = {}
    for r in linked.collect():
        links[r.id] = links.get(r.id, 0) + r.n_links
    assert links == {i: 9 for i in range(90)}


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {i for a, b in pairs if a != b for i in (a, b)}
    want = groups(pairs, {i for pair in pairs for i in pair})
    assert got == {i: want[i] for i in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    rows = [(i, i % 3, (base[i % 40] + rng.normal(size=8) * 0.08).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[1][2]) for i in range(30)]  # equal vectors
    rows += [(500, None, rows[0][2]), (501, 0, None), (502, 0, [0.0] * 8), (503, 0, [float("nan")] * 8), (504, 0, [1.0, None] * 4), (505, 0, []), (506, 0, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x")).withColumn("cell", F.lit(1))
    got = {r.vec_id: r for r in near_vectors(spark, table, threshold=0.95).collect()}
    pairs = []
    for i, label, x in rows[:430]:
        for j, other, y in rows[:430]:
            if i < j and label == other and np.dot(x, y) / math.sqrt(np.dot(x, x) * np.dot(y, y)) >= 0.95:
                pairs.append((i, j))
    root = groups(pairs, [r[0] for r in rows])
    links = {r[0]: sum(r[0] in p for p in pairs) for r in rows}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (links[i], root[i], root[i] == i) for i in links}
    assert near_vectors(spark, table.limit(0)).count() == 0


def test_near_documents_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(30):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "One ", "two words", texts[0].upper().replace(" ", "\t\n"), " ".join(word() for _ in range(30_000))]
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("path", F.lit(0)).withColumn("n", F.lit("clash"))
    got = {r.doc_id: r for r in near_documents(spark, table).collect()}

    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8]
    root = groups(pairs, sets)
    links = {i: sum(i in p for p in pairs) for i in sets}
    assert sum(links.values()) > 50
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (links[i], root[i], root[i] == i) for i in links}
    assert near_documents(spark, table.limit(0)).count() == 0


def test_overlaps_counts_rare_and_frequent_values():
    rng = np.random.default_rng(4)
    sets = [set(rng.choice(60, 25, replace=False).tolist()) | {1000 + i // 2} for i in range(50)]
    values = np.array([v for s in sets for v in sorted(s)], np.uint64)
    owner = np.repeat(np.arange(50), [len(s) for s in sets])
    got = overlaps(values, owner, 50)
    assert all(got[i, j] == len(sets[i] & sets[j]) for i in range(50) for j in range(50) if i != j)


def test_shared_prefix_gets_shorter_for_more_recall():
    depths = [shared_depth(0.8, recall) for recall in (0.5, 0.99, 0.9999, 0.99999999)]
    assert depths == sorted(depths, reverse=True) and depths[0] > depths[-1]


def test_vectors_are_compared_in_place(spark, monkeypatch):
    """Many blocks: all links are found, and no vector is copied to meet the others."""
    monkeypatch.setattr(vector_links, "BLOCK_BYTES", 2048)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 8))
    points = base[np.arange(600) % 150] + rng.normal(size=(600, 8)) * 0.05
    table = spark.createDataFrame([(i, i % 2, x.tolist()) for i, x in enumerate(points)], "vec_id long, label int, embedding array<double>")
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = (units @ units.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    got = {r.vec_id: r.n_links for r in near_vectors(spark, table).collect()}
    assert got == {i: int(n) - 1 for i, n in enumerate(hits.sum(1))}
    blocks = vector_links._blocks(table)
    assert blocks.count() > 15 and blocks.agg(F.sum(F.octet_length("ids") / 8)).first()[0] == 600
    assert "CartesianProduct" in vector_links._linked(blocks, 0.98)._jdf.queryExecution().executedPlan().toString()
