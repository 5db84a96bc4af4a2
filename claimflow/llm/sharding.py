"""Shards of near-equal size from groups that must stay together: best-fit decreasing.

Groups enter the shards from the largest to the smallest, each into the shard whose remaining
capacity is the tightest that still holds it. Groups of equal size are interchangeable, so the
packing runs over the distinct sizes with their counts; for ``T`` bytes there are at most
``sqrt(2 T)`` of those. Which group of a size goes where is settled by its rank, in Spark.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.ranks import with_rank
from claimflow.session import new_run_dir

Placement = tuple[int, int, int, int]  # size, first rank, last rank, shard


def best_fit(sizes: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[Placement] | None:
    """Pack ``(size, count)`` pairs, largest first, into shards of ``capacity``.

    Open shards are kept in order of remaining capacity, so the tightest fit is a binary search.
    None if more than ``most`` shards are needed.
    """
    open_shards: list[tuple[int, int]] = []
    placed, shards = [], 0
    for size, count in sizes:
        rank = 0
        while rank < count:
            at = bisect_left(open_shards, (size, -1))
            if at == len(open_shards):
                if shards == most or size > capacity:
                    return None
                free, shard = capacity, shards
                shards += 1
            else:
                free, shard = open_shards.pop(at)
            take = min(count - rank, free // size)
            placed.append((size, rank, rank + take - 1, shard))
            rank += take
            insort(open_shards, (free - take * size, shard))
    return placed


def even_shards(sizes: list[tuple[int, int]], shards: int) -> list[Placement]:
    """Best fit with the smallest capacity at which ``shards`` shards suffice.

    A group above an equal share of what is left gets a shard of its own; the others are then
    spread evenly over the remaining shards.
    """
    sizes = [list(x) for x in sorted(sizes, reverse=True)]
    total, alone, taken = sum(s * n for s, n in sizes), [], {}
    while sizes and len(alone) < shards - 1 and sizes[0][0] * (shards - len(alone)) > total:
        size = sizes[0][0]
        rank = taken.get(size, 0)
        alone.append((size, rank, rank, len(alone)))
        taken[size] = rank + 1
        total -= size
        sizes[0][1] -= 1
        if not sizes[0][1]:
            sizes.pop(0)
    left = shards - len(alone)
    low, high = max([-(-total // left), *(s for s, _ in sizes[:1])]), max(1, 2 * total)
    best = best_fit(sizes, high, left) or []
    while low < high:
        middle = (low + high) // 2
        found = best_fit(sizes, middle, left)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    return alone + [(size, a + taken.get(size, 0), b + taken.get(size, 0), shard + len(alone)) for size, a, b, shard in best]


def shard_documents(spark: SparkSession, documents: DataFrame, shards: int = 8, capacity: int | None = None) -> DataFrame:
    """Assign every document to a shard; documents with equal texts stay together.

    The size of a document is the number of UTF-8 bytes of its text plus one. Without ``capacity``
    there are ``shards`` shards of near-equal size; with it, as few shards of that size as best-fit
    decreasing needs (a larger group is an error). Returns ``doc_id`` (unique), ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, 2 ... within the shard). A null text counts as an
    empty one. Other columns are ignored; an empty table gives an empty result.
    """
    run = new_run_dir(spark, "shards")
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    measured = documents.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.sha2(raw, 256).alias("content"))
    measured.write.parquet(f"{run}/measured")
    measured = spark.read.parquet(f"{run}/measured")
    groups = measured.groupBy("content").agg(F.sum("size").alias("total")).checkpoint()
    counts = [(r.total, r.n) for r in groups.groupBy("total").agg(F.count("*").alias("n")).collect()]
    if capacity is None:
        placed = even_shards(counts, shards)
    else:
        placed = best_fit(sorted(counts, reverse=True), capacity)
        if placed is None:
            raise ValueError(f"a group of equal texts is larger than a shard of {capacity} bytes")
    table = spark.createDataFrame(placed, "total long, first long, last long, shard int")
    ranked = with_rank(groups, "total", "content", "rank", sum(n for _, n in counts))
    homes = ranked.join(table, "total").filter(F.col("rank").between(F.col("first"), F.col("last"))).select("content", "shard")
    placed_documents = measured.join(homes, "content").select("doc_id", "size", "text_crc32", "shard")
    return with_rank(placed_documents, "shard", "doc_id", "slot", measured.count())
