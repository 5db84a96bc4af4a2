import random
import zlib

from claimflow.llm.mixture import document_copies
from claimflow.llm.sharding import best_fit, even_shards, shard_documents


def test_best_fit_equals_placing_one_by_one():
    rng = random.Random(6)
    for _ in range(50):
        sizes = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 80))]
        counts = sorted(((s, sizes.count(s)) for s in set(sizes)), reverse=True)
        free = []
        for size in sorted(sizes, reverse=True):
            fits = [i for i, f in enumerate(free) if f >= size]
            if fits:
                free[min(fits, key=lambda i: free[i])] -= size
            else:
                free.append(100 - size)
        placed = best_fit(counts, 100)
        used = {}
        for size, first, last, shard in placed:
            used[shard] = used.get(shard, 0) + size * (last - first + 1)
        assert sorted(used.values()) == sorted(100 - f for f in free)


def test_a_group_above_an_equal_share_leaves_the_rest_even():
    placed = even_shards([(1000, 1), (10, 70)], 8)
    used = {}
    for size, first, last, shard in placed:
        used[shard] = used.get(shard, 0) + size * (last - first + 1)
    assert sorted(used.values()) == [100] * 7 + [1000]
    assert even_shards([], 8) == []


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(7)
    texts = ["é" * rng.randrange(300) for _ in range(900)] + ["same text"] * 200 + [None, "", "x" * 20_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 part", "'a' total", "3 shard")
    rows = shard_documents(spark, table).collect()
    assert len(rows) == len(texts)
    shards, homes = {}, {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        shards.setdefault(r.shard, []).append(r)
        homes.setdefault(raw, set()).add(r.shard)
    assert all(len(x) == 1 for x in homes.values()) and set(shards) == set(range(8))
    totals = [sum(r["size"] for r in x) for x in shards.values()]
    assert max(totals) - min(totals) <= 0.02 * sum(totals)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in shards.values())
    assert shard_documents(spark, table.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", "e", None]), "w " * rng.choice([1, 5, 30, 200, 900])) for i in range(3000)]
    rows += [(3000, "a", None), (3001, "b", ""), (3002, "empty", " ")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 size", "2 rate", "'k' key")
    got = document_copies(spark, table).collect()
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    weights = dict(zip(sorted(filter(None, sizes)) + [None], [5, 2, 1] * 3))
    target = {s: 0.0 for s in sizes}
    left, open_ = 1.5 * sum(sizes.values()), {s for s in sizes if sizes[s]}
    while left > 1e-6:  # share by weight, again and again, what caps leave over
        total = sum(weights[s] for s in open_)
        for s in list(open_):
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] > 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    taken = {}
    for r in got:
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r["size"]
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) <= 1e-6 * max(1, target[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 1 for s in sizes)
    again = document_copies(spark, table.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)
    assert document_copies(spark, table.limit(0)).count() == 0


def test_mixture_meets_its_targets_with_texts_in_place(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", "e", None]), "w " * rng.choice([1, 5, 30, 200, 900])) for i in range(3000)]
    rows += [(3000, "a", None), (3001, "b", ""), (3002, "empty", " "), (3003, "one", "w " * 10)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 size", "2 rate", "'k' key")
    got = document_copies(spark, table, whole_rows=True).collect()
    assert len(got) == len(rows) and got[0].row.asDict().keys() == set(table.columns)
    assert {r.row.doc_id: r.row.text for r in got} == {i: text for i, _, text in rows}
    plain = {r.doc_id: r for r in document_copies(spark, table).collect()}
    taken, target = {}, {}
    for r in got:
        same = plain[r.doc_id]
        assert (r.source, r["size"], r.source_size, r.target, r.rate) == (same.source, same["size"], same.source_size, same.target, same.rate)
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r["size"] and (r["size"] or r.copies == 1)
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 450.001 for s in target)  # half of the largest document
