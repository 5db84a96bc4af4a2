"""Gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import new_run_dir

# Rows that one task ranks together, on average.
RANKED_ROWS = 50_000


def with_rank(rows: DataFrame, by: str, order: str, name: str, n_rows: int) -> DataFrame:
    """Add ``name``: ranks 0, 1, 2 ... of the rows that share ``by``.

    Groups are divided by a hash of ``order`` (unique within a group), so that a large group is
    ranked by many tasks, each from the offset that the counts of the parts before it give.
    ``n_rows``: about how many rows there are; with few, ranks follow ``order``.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(order), F.lit(n_rows // RANKED_ROWS + 1))).checkpoint()
    sizes = rows.groupBy(by, "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(F.col(by).alias("of"), F.col("part").alias("at"), F.coalesce(before, F.lit(0)).alias("offset")).checkpoint()
    local = rows.withColumn("local", F.row_number().over(Window.partitionBy(by, "part").orderBy(order)) - 1)
    ranked = local.join(offsets, (F.col(by) == F.col("of")) & (F.col("part") == F.col("at")))
    return ranked.withColumn(name, F.col("offset") + F.col("local")).drop("part", "local", "offset", "of", "at")


def ordered_places(spark: SparkSession, rows: DataFrame, by: str, order: list[str]) -> DataFrame:
    """Add ``place``: 0, 1, 2 ... in ascending ``order`` among the rows that share ``by``, and ``total``, their number.

    Rows are dealt out by ranges of ``(by, order)``, so that a large group spreads over many tasks; how
    many rows of a group lie in the ranges before gives each range its offset. Nulls come first.
    """
    path = f"{new_run_dir(spark, 'places')}/sorted"
    dealt = rows.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    dealt.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    # The upper bits of these ids are the number of the range.
    dealt = spark.read.parquet(path).withColumn("span", F.shiftright("at", 33))
    spans = dealt.groupBy(F.col(by).alias("span_by"), F.col("span").alias("span_at")).agg(F.min("at").alias("span_first"), F.count("*").alias("span_size"))
    own = Window.partitionBy("span_by")
    before = F.sum("span_size").over(own.orderBy("span_at").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("span_by", "span_at", (F.coalesce(before, F.lit(0)) - F.col("span_first")).alias("span_shift"), F.sum("span_size").over(own).alias("total"))
    placed = dealt.join(spans, (F.col("span") == F.col("span_at")) & F.col(by).eqNullSafe(F.col("span_by")))
    return placed.withColumn("place", F.col("at") + F.col("span_shift")).drop("at", "span", "span_by", "span_at", "span_shift")
