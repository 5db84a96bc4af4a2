"""Language of texts whose words may switch language: a linear-chain conditional random field.

Each word is described by its affixes, its character n-grams and its entry in a lexicon of common
words. The field weighs these together with learned transitions between languages, and the
forward-backward recursion gives every word its language probabilities in context. A text gets
the language with the largest share over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm import text as tx
from claimflow.llm.chains import run_chains
from claimflow.session import ensure_importable

# Training sample: rows per language (about), and characters taken from each at most.
TRAINING_ROWS, TRAINING_CHARS = 150, 20_000

# Training sequences are put together from pieces of so many words, so that languages switch.
PIECE_WORDS, SEQUENCE_WORDS = 32, 320

BUCKETS = 1 << 16  # hashed features
LEXICON_COUNT = 3  # times that a word occurs in the sample to enter the lexicon
STEPS = 25

UNDETERMINED = "und"


class Features(NamedTuple):
    grams: np.ndarray  # feature of each character n-gram, word after word
    starts: np.ndarray  # where the n-grams of each word begin, plus the end
    fixed: np.ndarray  # per word: its affixes and its lexicon entry


class Field(NamedTuple):
    languages: list[str]
    lexicon: np.ndarray  # sorted hashes of common words
    weights: np.ndarray
    moves: np.ndarray


def word_features(words: pa.Array, lexicon: np.ndarray) -> Features:
    """Features of lower-case words; n-grams of three bytes include marks for both ends."""
    start, end, nothing = (pa.scalar(x, pa.large_string()) for x in ("^", "$", ""))
    raw, bounds = tx.buffers(pc.binary_join_element_wise(start, words, end, nothing))
    code = raw.astype(np.uint64)
    three = np.zeros(len(raw), np.uint64)
    three[:-2] = code[:-2] | code[1:-1] << np.uint64(8) | code[2:] << np.uint64(16)
    inside = np.ones(len(raw), bool)
    inside[bounds[1:] - 1] = inside[bounds[1:] - 2] = False
    counts = np.diff(bounds) - 2
    slot = lambda value, kind: (tx.mixed(value * np.uint64(8) + np.uint64(kind)) >> np.uint64(48)).astype(np.int64)
    first, last = bounds[:-1], bounds[1:]
    at = lambda place: code[np.clip(place, first, last - 1)]
    prefix = at(first + 1) | at(first + 2) << np.uint64(8) | at(first + 3) << np.uint64(16)
    suffix = at(last - 4) | at(last - 3) << np.uint64(8) | at(last - 2) << np.uint64(16)
    longer = suffix | at(last - 5) << np.uint64(24)
    hashed = tx.hashes(words)
    entry = np.minimum(np.searchsorted(lexicon, hashed), max(len(lexicon) - 1, 0))
    known = lexicon[entry] == hashed if len(lexicon) else np.zeros(len(words), bool)
    listed = np.where(known, BUCKETS + 1 + entry, BUCKETS)
    fixed = np.stack([slot(prefix, 1), slot(suffix, 2), slot(longer, 3), listed], axis=1)
    return Features(slot(three[inside], 0), np.concatenate([[0], np.cumsum(counts)]), fixed)


def _scores(features: Features, weights: np.ndarray) -> np.ndarray:
    grams = np.add.reduceat(weights[features.grams], features.starts[:-1]) if len(features.grams) else 0
    return grams + weights[features.fixed].sum(1)


def train(texts: list[str], labels: list[str]) -> Field:
    """Fit the field to texts of known language by gradient steps on the whole sample."""
    languages = sorted(set(labels))
    words = tx.words(pc.utf8_lower(tx.text_array(pa.array(texts, pa.string()))))
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    lexicon = np.sort(tx.hashes(words.distinct)[counts >= LEXICON_COUNT])
    features = word_features(words.distinct, lexicon)
    owner = np.repeat(np.searchsorted(languages, labels), np.diff(words.starts))

    piece = np.arange(len(words.codes)) // PIECE_WORDS
    order = np.argsort(np.random.default_rng(7).permutation(piece.max(initial=0) + 1)[piece], kind="stable")
    codes, truth = words.codes[order], np.eye(len(languages))[owner[order]]
    starts = np.append(np.arange(0, len(codes), SEQUENCE_WORDS), len(codes))

    weights = np.zeros((BUCKETS + 1 + len(lexicon), len(languages)))
    moves = np.zeros((len(languages), len(languages)))
    seen, moves_seen = np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)
    within = np.ones(len(codes), bool)
    within[starts[:-1]] = False
    actual = truth[:-1][within[1:]].T @ truth[1:][within[1:]]
    word = np.repeat(np.arange(len(words.distinct)), np.diff(features.starts))
    begin = np.ones(len(languages))
    for _ in range(STEPS if len(codes) else 0):
        score = _scores(features, weights)[codes]
        chain = run_chains(np.exp(score - score.max(1, keepdims=True)), starts, np.exp(moves), begin, posteriors=True)
        missing = truth - chain.states
        for k in range(len(languages)):
            by_word = np.bincount(codes, missing[:, k], len(words.distinct)) / len(codes)
            slope = np.bincount(features.grams, by_word[word], len(weights))
            for column in features.fixed.T:
                slope += np.bincount(column, by_word, len(weights))
            slope -= 1e-7 * weights[:, k]
            seen[:, k] += slope**2
            weights[:, k] += 0.3 * slope / np.sqrt(seen[:, k])
        slope = (actual - chain.moves) / len(codes)
        moves_seen += slope**2
        moves += 0.3 * slope / np.sqrt(moves_seen)
    return Field(languages, lexicon, weights.astype(np.float32), moves)


def predict(field: Field, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language of each text, and its share of the words that have a letter."""
    words = tx.words(pc.utf8_lower(texts))
    n = len(texts)
    if not field.languages or not len(words.codes):
        return [UNDETERMINED] * n, np.zeros(n)
    letters = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False)
    score = _scores(word_features(words.distinct, field.lexicon), field.weights)[words.codes].astype(np.float64)
    emit = np.exp(score - score.max(1, keepdims=True))
    chain = run_chains(emit, words.starts, np.exp(field.moves), np.ones(len(field.languages)), posteriors=True)
    counted = letters[words.codes].astype(float)
    share = np.stack([tx.per_text(np.add, p * counted, words.starts) for p in chain.states.T], axis=1)
    total = tx.per_text(np.add, counted, words.starts)
    best = share.argmax(1)
    names = [field.languages[b] if t else UNDETERMINED for b, t in zip(best, total)]
    return names, np.clip(share.max(1) / np.maximum(total, 1), 0, 1)


def training_sample(documents: DataFrame, usable: Column) -> DataFrame:
    """About ``TRAINING_ROWS`` labelled texts per language, chosen by a hash of their id.

    Of a longer text, the words of a window of ``TRAINING_CHARS`` characters anywhere in it are taken.
    """
    labelled = documents.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    begin = F.pmod(F.xxhash64("doc_id", F.lit("window")), F.length("text") - TRAINING_CHARS + 1).cast("int") + 1
    window = F.regexp_replace(F.substring(F.col("text"), begin, F.lit(TRAINING_CHARS)), r"^\S*+\s|\s\S*+$", "")
    text = F.when(F.length("text") <= TRAINING_CHARS, F.col("text")).otherwise(window).alias("text")
    counts = labelled.groupBy("lang").count().collect()
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], TRAINING_ROWS / r["count"])))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return labelled.filter(chance < shares[F.col("lang")]).select("lang", text) if counts else labelled.select("lang", text)


def identified_languages(spark: SparkSession, documents: DataFrame, usable: Column, whole_rows: bool = False) -> DataFrame:
    """Predict the language of every whole text with a field trained on labelled rows.

    ``documents``: ``doc_id`` long, ``text``, ``lang``; ``usable`` says which rows may be learned from (those
    without ``lang`` are left out). Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the share of
    that language over the words). A null text, or one without letters, is ``und`` with score 0, and
    so is every text if no row is labelled. Other columns are ignored, repeated rows are kept; an
    empty table gives an empty result. With ``whole_rows``, each result also has its document as the struct ``row``,
    so that no join has to move the texts.
    """
    ensure_importable(spark)
    sample = sorted(training_sample(documents, usable).collect())
    field = spark.sparkContext.broadcast(train([r.text for r in sample], [r.lang for r in sample]))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch["row"]
            yield pa.record_batch({"doc_id": row.field("doc_id"), "text": row.field("text"), "row": row})

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.slices(opened(batches) if whole_rows else batches, limit=tx.SLICE_BYTES // 8):
            names, share = predict(field.value, texts)
            found = {"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": share}
            yield pa.record_batch(found | {"row": batch["row"]} if whole_rows else found)

    schema = T.StructType().add("doc_id", "long").add("lang_pred", "string").add("score", "double")
    if whole_rows:
        return documents.select(F.struct("*").alias("row")).mapInArrow(identify, schema.add("row", documents.schema))
    return documents.select("doc_id", "text").mapInArrow(identify, schema)
