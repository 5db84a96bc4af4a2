"""Passages of benchmark items in documents, found with a positional inverted index.

The index holds a posting (word, document, position) for every word of the documents that an item
also has. Items are looked for window by window. The rarest word of a window gives the places where
the window could begin; these are intersected with the postings of its next rarest words, moved by their offset
in the window. What is left is compared with the texts word by word, so matches are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import new_run_dir

WINDOW = 10
LISTS = 3  # posting lists intersected before texts are compared, from the rarest word on
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and anything beyond ASCII, lower-cased for A to Z."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), lambda word: word != "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(item_id, at, words)``: every ``size`` consecutive words of each item; a shorter item is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("all")).filter(F.size("all") > 0)
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0))))
    return words.withColumn("at", first).select("item_id", "at", F.slice("all", F.col("at") + 1, size).alias("words"))


def index_words(spark: SparkSession, documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, position)`` of the words in ``vocabulary`` (a column ``term``), sorted by term in each part.

    A term is a 64-bit hash of its word. Each part of the index covers the documents that one task read, so
    building it moves no posting between machines.
    """
    path = f"{new_run_dir(spark, 'word-index')}/postings"
    found = documents.select("doc_id", F.posexplode(F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word))).alias("position", "term"))
    found.join(vocabulary, "term", "left_semi").select("term", "doc_id", "position").sortWithinPartitions("term").write.parquet(path)
    return spark.read.parquet(path)


def item_matches(spark: SparkSession, documents: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where windows of items occur in documents: ``(doc_id, item_id, at, length, start, distance)``.

    ``documents``: ``doc_id`` (unique), ``text``; ``items``: ``item_id``, ``text``. ``at`` is the window's first word in the item,
    ``length`` its number of words, ``start`` where it begins among the document's words. ``distance`` 0 is an exact phrase. With ``slack``,
    also passages count whose words lie up to so many places from where the window's rarest word (fewest
    occurrences in the documents, then the first) lets one expect them; ``distance`` is the largest such shift.
    Null and empty texts match nothing. Items that are equal match alike; other columns are ignored.
    """
    run = new_run_dir(spark, "item-matches")
    item_windows(items, size).withColumn("window", F.monotonically_increasing_id()).write.parquet(f"{run}/windows")
    windows = spark.read.parquet(f"{run}/windows")
    terms = windows.select("window", F.posexplode("words").alias("offset", "word")).select("window", "offset", F.xxhash64("word").alias("term"))
    postings = index_words(spark, documents, terms.select("term").distinct())

    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("window").orderBy("n", "offset")
    # A window with a word that no document has cannot occur.
    whole = F.count("n").over(Window.partitionBy("window")) == F.count("*").over(Window.partitionBy("window"))
    ranked = terms.join(counts, "term", "left").withColumn("whole", whole).withColumn("list", F.row_number().over(rarest)).filter("whole")
    ranked.filter(F.col("list") <= LISTS).select("window", "offset", "term", "list").write.parquet(f"{run}/lists")
    lists = spark.read.parquet(f"{run}/lists")

    first = lists.filter("list = 1").select("window", "term", "offset")
    starts = postings.join(first, "term").select("window", "doc_id", (F.col("position") - F.col("offset")).alias("start"))
    for number in range(2, LISTS + 1):
        # Windows of fewer words have no such list and pass.
        own = lists.filter(F.col("list") == number).select("window", "term", "offset")
        awaited = starts.join(own, "window", "left").withColumn("place", F.col("start") + F.col("offset"))
        near = F.explode_outer(F.sequence(F.col("place") - slack, F.col("place") + slack)) if slack else F.col("place")
        awaited = awaited.withColumn("position", near)
        needed = postings.join(own.select("term").distinct(), "term", "left_semi")
        met = awaited.filter("term is not null").join(needed, ["term", "doc_id", "position"], "left_semi")
        starts = met.unionByName(awaited.filter("term is null")).select("window", "doc_id", "start")
        starts = starts.distinct() if slack else starts

    candidates = starts.join(windows, "window").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "at", "words", "start")).alias("windows"))
    texts = documents.select("doc_id", "text").join(candidates, "doc_id").select("doc_id", words_of(F.col("text")).alias("all"), "windows")

    def shift(window: Column) -> Column:
        """Largest distance of a word from its place; null if one is not within reach."""
        if not slack:
            same = (window["start"] >= 0) & (F.slice("all", F.greatest(window["start"], F.lit(0)) + 1, F.size(window["words"])) == window["words"])
            return F.when(same, F.lit(0))
        nearest = F.transform(
            window["words"],
            lambda word, k: F.array_min(F.transform(F.filter(F.sequence(F.lit(-slack), F.lit(slack)), lambda d: F.get("all", window["start"] + k + d) == word), F.abs)),
        )
        return F.when(~F.exists(nearest, F.isnull), F.array_max(nearest))

    matches = F.transform("windows", lambda w: F.struct(w["item_id"].alias("item_id"), w["at"].alias("at"), F.size(w["words"]).alias("length"), w["start"].alias("start"), shift(w).alias("distance")))
    return texts.select("doc_id", F.explode(F.filter(matches, lambda m: m["distance"].isNotNull())).alias("match")).select("doc_id", "match.*")


def contaminated_documents(spark: SparkSession, documents: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """What every document shares with benchmark items, word for word.

    Takes the tables of :func:`item_matches`. Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    window that occurs) and ``item_ids`` (ascending as strings). A null text has no words; an empty table gives an empty result.
    """
    matches = item_matches(spark, documents, items, size)
    spans = F.transform(F.collect_set(F.struct("start", "length")), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    hits = matches.groupBy("doc_id").agg(F.size(F.array_distinct(F.flatten(spans))).alias("n_hit"), ids.alias("item_ids"))
    counted = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
