"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Within a source, documents get the rates (how often the
mix takes them, at most ``cap``) that meet the target and otherwise stay closest to taking every
document once, in relative entropy. The optimal rates are an exponential tilt of document size,
with one dual variable per source; the dual is convex and solved by Newton steps whose gradient
and curvature Spark sums over all documents. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import new_run_dir, written

# Documents whose rates are rounded together, on average.
ROUNDED_TOGETHER = 256

# Ways in which the documents of one source are divided when they meet the source's solution.
SPREAD = 64

# Steps in which rates are rounded where the documents are stored.
STEPS = 1 << 12

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: words per source.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``cap`` times its source; what is above is shared among the others by
    weight. That is one level for all: a source takes ``weight * level``, or its cap.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("most", cap * F.col("source_size"))
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    # The level if this source and all after it stay below their caps; it holds from the first that does.
    rows = rows.withColumn("level", (share * everything - before) / open_weight)
    ratio = F.col("most") / F.col("weight")
    fits = F.when(F.col("level") <= ratio, F.struct(ratio.alias("ratio"), "level"))
    level = F.coalesce(F.min(fits).over(Window.partitionBy())["level"], F.lit(float("inf")))
    return rows.withColumn("target", F.least("most", F.col("weight") * level)).select("source", "source_size", "target")


def _rate(tilt: Column, size: Column, cap: float) -> Column:
    """Rate of a document of this relative size; 1 without a tilt, always between 0 and ``cap``."""
    return cap / (1 + (cap - 1) * F.exp(-tilt * size))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float, steps: int = 60) -> DataFrame:
    """Add ``mean`` and ``tilt`` to ``targets``; ``sizes``: ``(source, size, n)``, how many documents have a size.

    Newton's steps start from no tilt and approach the solution from one side for ``cap`` 2, since
    the rates are concave above 0 and convex below; their length is limited for other caps. The
    tilt is null where it would be infinite: where the target is at the cap.
    """
    mean = sizes.groupBy(F.col("source").alias("key")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    free = F.when(F.col("target") < cap * F.col("source_size") * (1 - 1e-9), F.lit(0.0))
    state = targets.join(mean, F.col("source").eqNullSafe(F.col("key"))).select("source", "source_size", "target", "mean", free.alias("tilt"))
    state = state.checkpoint()
    x = F.col("size") / F.col("mean")
    rate = _rate(F.col("tilt"), x, cap)
    for _ in range(steps):
        now = state.filter("tilt is not null").select(F.col("source").alias("key"), "mean", "tilt")
        sums = sizes.join(now, F.col("source").eqNullSafe(F.col("key"))).groupBy("key").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / cap)).alias("slope"),
        )
        step = F.when(F.col("slope") > 0, (F.col("target") - F.col("words")) / F.col("slope")).otherwise(0.0)
        moved = state.join(sums, F.col("source").eqNullSafe(F.col("key")), "left").select(
            "source", "source_size", "target", "mean",
            (F.col("tilt") + F.greatest(F.least(step, F.lit(8.0)), F.lit(-8.0))).alias("tilt"),
            (F.abs(F.col("target") - F.col("words")) / F.greatest("target", F.lit(1.0))).alias("gap"),
        ).checkpoint()
        state = moved.drop("gap")
        if (moved.agg(F.max("gap")).first()[0] or 0) < 1e-7:
            break
    # The last digits of a sum depend on its order; rounding makes reruns agree.
    return state.withColumn("tilt", F.round("tilt", 6))


def _document_rate(cap: float) -> Column:
    """Rate of a document from its ``size`` and the solution of its source; 1 without words."""
    x = F.when(F.col("mean") > 0, F.col("size") / F.col("mean")).otherwise(0.0)
    return F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(_rate(F.col("tilt"), x, cap), F.lit(float(cap))))


def document_copies(
    spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: int = 2,
    source: Column | str = "source", whole_rows: bool = False,
) -> DataFrame:
    """How often the mix takes each document.

    ``documents``: ``doc_id`` (unique), ``source`` and ``text``; the size of a document is its number
    of words. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (words of its source
    in the mix), ``rate`` (before rounding), ``copies`` (0 to ``cap``) and ``taken`` (words of all its
    copies). Documents without words, null texts included, are taken once. Null is a source like any
    other. Other columns are ignored; an empty table gives an empty result. ``source`` may be any expression.

    With ``whole_rows``, each result also has its document as the struct ``row``. Rates are then rounded where
    the documents are stored, so that no join has to move the texts. That takes other documents, and comes less
    close to the targets: within about half a document of each, which shows in sources of few documents.
    """
    run = new_run_dir(spark, "mixture")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    columns = ["doc_id", (F.col(source) if isinstance(source, str) else source).alias("source"), size.alias("size")]
    documents.select(*columns).write.parquet(f"{run}/sizes")
    measured = spark.read.parquet(f"{run}/sizes")
    sizes = measured.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    solved = solve_tilts(sizes, source_targets(totals, list(weights), share, cap), cap)
    if whole_rows:
        return _copies_in_place(documents.select(*columns, F.struct("*").alias("row")), measured, solved, cap)
    solved = solved.join(totals.select(F.col("source").alias("key"), "documents"), F.col("source").eqNullSafe(F.col("key"))).drop("key")
    solved = solved.withColumnRenamed("source", "key").withColumn("spread_key", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))

    measured = measured.withColumn("spread", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    own = F.col("source").eqNullSafe(F.col("key")) & (F.col("spread") == F.col("spread_key"))
    rated = measured.join(solved, own).withColumn("rate", _document_rate(cap))
    rated = rated.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.floor(F.col("documents") / ROUNDED_TOGETHER) + 1))
    own = F.struct((-F.col("size")).alias("order"), "doc_id", "size", "rate")
    parts = rated.groupBy("source", "part").agg(
        F.array_sort(F.collect_list(own)).alias("rows"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    # Rounding goes from the largest document to the smallest and hands on the words that it owes,
    # so the words of a part come within about half of its smallest document.
    taken = parts.withColumn("copies", F.aggregate("rows", F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies")), _round(cap), lambda s: s.copies))
    rows = taken.select("source", "source_size", "target", F.explode(F.arrays_zip("rows", "copies")).alias("row"))
    rows = rows.select("source", "source_size", "target", "row.rows.*", "row.copies")
    return rows.select("doc_id", "source", "size", "source_size", "target", "rate", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _round(cap: int):
    def step(state: Column, row: Column) -> Column:
        due = row.rate * row["size"] + state.owed
        nearest = F.floor(due / row["size"] + 0.5)
        copies = F.when(row["size"] == 0, F.lit(1)).otherwise(F.greatest(F.lit(0), F.least(F.lit(cap), nearest))).cast("int")
        return F.struct((due - copies * row["size"]).alias("owed"), F.array_append(state.copies, copies).alias("copies"))

    return step


def _copies_in_place(rows: DataFrame, measured: DataFrame, solved: DataFrame, cap: int) -> DataFrame:
    """Round the rates of ``rows`` by what their sources have in common, which is small enough to be sent to all tasks.

    A number drawn from its id decides whether a document's rate is rounded up or down. The numbers of a source's large
    documents are shifted alike, so that their words come close to what is due; those of the others then make up for
    the rest of the target.
    """
    solved = written(solved.withColumnRenamed("source", "key"), "mixture")
    own, large = F.col("source").eqNullSafe(F.col("key")), F.col("size") > F.col("mean")
    level = F.floor(F.col("rate") * STEPS) + F.pmod(F.xxhash64("doc_id"), F.lit(STEPS))

    def shifted(solved: DataFrame, which: Column, wanted: Column, name: str) -> DataFrame:
        free = measured.join(solved.filter("tilt is not null"), own).filter((F.col("size") > 0) & which)
        free = free.withColumn("rate", _document_rate(cap)).withColumn("level", level).withColumn("wanted", wanted)
        found = solved.join(_shifts(free, cap), F.col("key").eqNullSafe(F.col("of")), "left")
        return written(found.select(*solved.columns, F.col("end.shift").alias(name), F.col("end.taken").alias(f"{name}_words")), "mixture")

    solved = shifted(solved, large, F.lit(None).cast("double"), "large")
    solved = shifted(solved, ~large, F.col("target") - F.coalesce("large_words", F.lit(0)), "small")
    rated = rows.join(solved, own).withColumn("rate", _document_rate(cap))
    shift = F.when(large, F.col("large")).otherwise(F.col("small"))
    nearest = F.greatest(F.lit(0), F.least(F.lit(cap), F.floor((level + shift) / STEPS)))
    copies = F.when(F.col("size") == 0, 1).when(F.col("tilt").isNull(), cap).otherwise(nearest).cast("int")
    rated = rated.withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
    return rated.select("doc_id", "source", "size", "source_size", "target", "rate", "copies", "taken", "row")


def _shifts(free: DataFrame, cap: int) -> DataFrame:
    """``(of, end)``: the shift at which whole copies come nearest to ``wanted`` words, or to the sum of the rates if that is null."""
    # The nth copy is taken from this shift on.
    nth = free.select("key", "wanted", "size", "rate", "level", F.explode(F.sequence(F.lit(1), F.lit(cap))).alias("nth"))
    steps = nth.groupBy("key", "wanted", (F.col("nth") * STEPS - F.col("level")).alias("shift")).agg(
        F.sum("size").alias("words"), F.sum(F.col("rate") * F.col("size") / cap).alias("due")
    )
    source = Window.partitionBy("key")
    steps = steps.withColumn("taken", F.sum("words").over(source.orderBy("shift")))
    steps = steps.withColumn("wanted", F.coalesce("wanted", F.round(F.sum("due").over(source), 3)))
    end = lambda taken, shift: F.struct(F.abs(taken - F.col("wanted")).alias("gap"), shift.alias("shift"), taken.alias("taken"))
    ends = F.array(end(F.col("taken"), F.col("shift")), end(F.col("taken") - F.col("words"), F.col("shift") - 1))
    return steps.groupBy(F.col("key").alias("of")).agg(F.min(F.array_min(ends)).alias("end"))
