"""Hidden Markov language model of a text collection.

The model emits one symbol per token. Common words are symbols of their own; all other words
share a symbol with those of the same ending, within which a word has a fixed probability from
its count. So what tasks need in memory is bounded, while every word of the collection is counted.
States start from a sample; then Baum-Welch goes through all training texts in slices and adds up the
expected counts of every partition, with a new model after each slice. How probable a slice is before the model
has seen it tells whether another sweep is worth it. The scaled forward recursion gives the exact
probability of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import text as tx
from claimflow.llm.chains import run_chains
from claimflow.session import ensure_importable, new_run_dir

STATES = 6
COMMON_WORDS = 1 << 17  # words with a symbol of their own, at most
ENDINGS = 1 << 13  # symbols that other words share by their last letters
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_ROUNDS = 400, 20_000, 20
SLICES = 8  # parts of the training texts after each of which the model is updated
LEAST_RISE = 0.05  # rise of the gain per token, within a sweep and from sweep to sweep, for which another sweep follows
SHARED = 5.0  # occurrences with which each word starts that belong to all states alike

END = 0  # key of the token that ends each text


class Symbols(NamedTuple):
    keys: np.ndarray  # sorted keys of the common words
    counts: np.ndarray  # and their counts
    rest: np.ndarray  # per ending: tokens and distinct words that are not common (two columns)


class Model(NamedTuple):
    emit: np.ndarray  # symbols by states
    move: np.ndarray
    begin: np.ndarray


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key and ending of each distinct word, the running words with an end after each text, and where texts begin.

    Words are lower-cased for A to Z only. The end is the last of the distinct entries.
    """
    words = tx.words(pc.ascii_lower(texts))
    keys = tx.hashes(words.distinct) | np.uint64(1)
    raw, bounds = tx.buffers(words.distinct.cast(pa.large_string()))
    first, last = bounds[:-1], bounds[1:]
    code = np.zeros(len(first), np.uint64)
    for k in range(1, 4):
        code = code << np.uint64(8) | np.where(last - k >= first, raw[np.maximum(last - k, 0)] if len(raw) else 0, 0).astype(np.uint64)
    endings = (tx.mixed(code) % np.uint64(ENDINGS)).astype(np.int64)
    counts = np.diff(words.starts)
    starts = words.starts + np.arange(len(words.starts))
    codes = np.full(len(words.codes) + len(counts), len(keys))
    codes[np.arange(len(words.codes)) + np.repeat(np.arange(len(counts)), counts)] = words.codes
    return np.append(keys, np.uint64(END)).view(np.int64), np.append(endings, 0), codes, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in tx.slices(batches):
        keys, endings, codes, _ = tokens(texts)
        yield pa.record_batch({"key": keys, "ending": endings, "n": np.bincount(codes, minlength=len(keys))})


def symbols_of(keys: np.ndarray, endings: np.ndarray, symbols: Symbols) -> np.ndarray:
    """Symbol of each distinct word: its place among the common words, or after them its ending."""
    at = np.minimum(np.searchsorted(symbols.keys, keys), max(len(symbols.keys) - 1, 0))
    common = symbols.keys[at] == keys if len(symbols.keys) else np.zeros(len(keys), bool)
    return np.where(common, at, len(symbols.keys) + endings)


def fit(expected: np.ndarray, moves: np.ndarray, begin: np.ndarray, symbols: Symbols) -> Model:
    """Probabilities from expected counts.

    The share that a state has in a word counts as far as the word is frequent; a rare one is nearly as
    probable in all states.
    """
    overall = np.concatenate([symbols.counts, symbols.rest[:, 0]]) + 1.0
    size = expected.sum(0) + 1.0
    seen = expected.sum(1, keepdims=True)
    emit = overall[:, None] * (expected + SHARED * size / size.sum()) / (seen + SHARED)
    moves = moves + 1.0
    return Model(emit / emit.sum(0), moves / moves.sum(1, keepdims=True), begin)


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Baum-Welch: how often each state emits each symbol, and moves to each state."""
    chain = run_chains(model.emit[symbols], starts, model.move, model.begin, posteriors=True)
    return np.stack([np.bincount(symbols, p, size) for p in chain.states.T], axis=1), chain.moves


def first_model(texts: pa.Array, symbols: Symbols) -> Model:
    """States fitted to a sample, from a random state for each text."""
    keys, endings, codes, starts = tokens(texts)
    running = symbols_of(keys, endings, symbols)[codes]
    size = len(symbols.keys) + ENDINGS
    owner = np.random.default_rng(5).integers(0, STATES, len(texts))[np.repeat(np.arange(len(texts)), np.diff(starts))]
    expected = np.stack([np.bincount(running[owner == k], minlength=size) for k in range(STATES)], axis=1)
    moves = np.full((STATES, STATES), 1.0) + np.eye(STATES) * 20 * STATES
    begin = np.full(STATES, 1 / STATES)
    model = fit(expected, moves, begin, symbols)
    for _ in range(SAMPLE_ROUNDS if len(running) else 0):
        model = fit(*expected_counts(model, running, starts, size), begin, symbols)
    return model


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of encoded batches with their running symbols and where texts begin there."""
    for batch in batches:
        column = batch["symbols"].cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + tx.SLICE_BYTES // 4, side="right")))
            piece = column.slice(row, stop - row)
            raw = b"".join(piece.to_pylist())
            lengths = pc.binary_length(piece).to_numpy(zero_copy_only=False) // 4
            yield batch.slice(row, stop - row), np.frombuffer(raw, np.int32), np.concatenate([[0], np.cumsum(lengths)])
            row = stop


def _learned(spark: SparkSession, encoded: DataFrame, symbols: Symbols, model: Model) -> tuple[np.ndarray, float]:
    """Baum-Welch over encoded texts: expected counts, moves after them, and the gain per token.

    That is how much more probable (as a logarithm) ``model`` finds the texts than their single words are.
    """
    size = len(symbols.keys) + ENDINGS
    overall = np.concatenate([symbols.counts, symbols.rest[:, 0]]) + 1.0
    sent = spark.sparkContext.broadcast((model, np.log(overall / overall.sum())))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, alone = sent.value
        total, moves, gain = np.zeros((size, STATES)), np.zeros((STATES, STATES)), 0.0
        for _, running, starts in _arrays(batches):
            chain = run_chains(model.emit[running], starts, model.move, model.begin, posteriors=True)
            total += np.stack([np.bincount(running, p, size) for p in chain.states.T], axis=1)
            moves += chain.moves
            gain += chain.log_weight.sum() - alone[running].sum()
        # Moves follow the symbols, one row for each state that is left; the last row is the gain.
        rows = np.concatenate([total, moves, np.full((1, STATES), gain)])
        used = np.flatnonzero(rows.any(1))
        yield pa.record_batch({"symbol": used, **{f"s{k}": rows[used, k] for k in range(STATES)}})

    sums = [F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]
    gathered = encoded.select("symbols").mapInArrow(learn, "symbol long, " + ", ".join(f"s{k} double" for k in range(STATES)))
    table = gathered.groupBy("symbol").agg(*sums).toArrow()
    sent.destroy()
    rows = np.zeros((size + STATES + 1, STATES))
    for k in range(STATES):
        rows[table["symbol"].to_numpy(), k] = table[f"s{k}"].to_numpy()
    return rows[:-1], float(rows[-1, 0]) / max(rows[:size].sum(), 1.0)


def learned_model(spark: SparkSession, encoded: DataFrame, symbols: Symbols, model: Model) -> Model:
    """``model`` after sweeps through the slices of the training texts, one at least.

    Each slice is judged before the model learns from it. Another sweep follows only if the later slices of this one gained
    clearly more than the earlier ones, and this sweep more than the one before.
    """
    size = len(symbols.keys) + ENDINGS
    begin = np.full(STATES, 1 / STATES)
    gathered: dict[int, np.ndarray] = {}
    previous = -np.inf
    while True:
        found = []
        for number in range(SLICES):
            gathered[number], gain = _learned(spark, encoded.filter(F.col("slice") == number), symbols, model)
            found.append(gain)
            total = sum(gathered.values())
            model = fit(total[:size], total[size:], begin, symbols)
        within = np.mean(found[SLICES // 2 :]) - np.mean(found[: SLICES // 2])
        if min(within, np.mean(found) - previous) <= LEAST_RISE:
            return model
        previous = np.mean(found)


def scored_documents(spark: SparkSession, documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows that ``training`` selects.

    ``documents``: ``doc_id`` long (unique) and ``text``. Tokens are the words, lower-cased for A to Z, and
    one end per text. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (each token alone, by its training count plus one) and ``score`` (the hidden Markov
    model). A null text counts as an empty one and is scored for its end. Other columns are
    ignored; an empty table gives an empty result, and without training rows all words are unseen.
    """
    ensure_importable(spark)
    run = new_run_dir(spark, "language-model")
    learned = documents.filter(training).select("text")
    counted = learned.mapInArrow(_count, "key long, ending long, n long").groupBy("key", "ending").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{run}/words")
    words = spark.read.parquet(f"{run}/words")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    symbols = _symbols(words)
    chosen = documents.filter(training & F.col("text").isNotNull()).select("doc_id", F.left("text", F.lit(SAMPLE_CHARS)).alias("text"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).collect()
    model = first_model(tx.text_array(pa.array([r.text for r in chosen], pa.string())), symbols)
    unseen = np.log10(n_tokens + n_words + 1)
    known = spark.sparkContext.broadcast(symbols)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Symbols of every text, and what of its scores doesn't depend on the states."""
        symbols = known.value
        common = len(symbols.keys)
        within = np.concatenate([np.zeros(common), np.log10(symbols.rest.sum(1) + 1)])
        alone = np.concatenate([np.log10(symbols.counts + 1.0), np.zeros(ENDINGS)])
        for batch, texts in tx.slices(batches, limit=tx.SLICE_BYTES // 4):
            keys, endings, codes, starts = tokens(texts)
            running = symbols_of(keys, endings, symbols)[codes]
            rare = running >= common
            places = np.concatenate([[0], np.cumsum(rare)])[starts]
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(4 * starts.astype(np.int64)), pa.py_buffer(running.astype(np.int32))])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "slice": batch["slice"],
                    "n_tokens": np.diff(starts),
                    "n_common": tx.per_text(np.add, (~rare).astype(np.int64), starts),
                    "base": tx.per_text(np.add, alone[running], starts) - np.diff(starts) * unseen,
                    "within": tx.per_text(np.add, within[running], starts),
                    "rare": pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(keys[codes[rare]])),
                    "symbols": raw.cast(pa.binary()),
                }
            )

    # Texts that are not learned from have no slice.
    part = F.when(training, F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).cast("int")
    schema = "doc_id long, slice int, n_tokens long, n_common long, base double, within double, rare array<long>, symbols binary"
    documents.select("doc_id", "text", part.alias("slice")).mapInArrow(encode, schema).write.partitionBy("slice").parquet(f"{run}/encoded")
    encoded = spark.read.schema(schema).parquet(f"{run}/encoded")
    known.destroy()
    final = spark.sparkContext.broadcast(learned_model(spark, encoded, symbols, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = final.value
        for batch, running, starts in _arrays(batches):
            chain = run_chains(model.emit[running], starts, model.move, model.begin)
            yield pa.record_batch({"doc_id": batch["doc_id"], "model": chain.log_weight / np.log(10)})

    modelled = encoded.select("doc_id", "symbols").mapInArrow(score, "doc_id long, model double")
    seen = encoded.select("doc_id", F.explode("rare").alias("key")).join(words.select("key", "n"), "key")
    seen = seen.groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    n_rare, gain = F.coalesce("n_rare", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return encoded.drop("rare", "symbols").join(modelled, "doc_id").join(seen, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + n_rare).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + gain).alias("base_score"), (F.col("model") - F.col("within") + gain).alias("score"),
    )


def _symbols(words: DataFrame) -> Symbols:
    """The most common words, and what is left for each ending.

    How many words share a count tells from which count on no more than ``COMMON_WORDS`` are left, so
    only those come to the driver.
    """
    least, room = None, COMMON_WORDS
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect():
        room -= row.words
        if room < 0:
            break
        least = row.n
    top = words.filter(F.col("n") >= F.lit(least)).select("key", "ending", "n").toArrow().sort_by("key")
    keys, counts = top["key"].to_numpy(), top["n"].to_numpy()
    rest = np.zeros((ENDINGS, 2), np.int64)
    for row in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        rest[row.ending] = row.n, row.words
    np.subtract.at(rest, top["ending"].to_numpy(), np.stack([counts, np.ones_like(counts)], axis=1))
    return Symbols(keys, counts, rest)
