"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by looking at neighbouring symbols only: deterministic coin tossing
shrinks the alphabet until local maxima are close together, and each maximum starts a phrase.
Phrases get names from their content, and the names are parsed again, level by level. Equal
passages are therefore parsed into the same phrases wherever they stand, apart from a few at their
ends. The fingerprint keeps the smallest names of the last two levels, as a sample of the phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import text as tx
from claimflow.session import ensure_importable

LEVELS = 3  # a phrase of the last level is some dozens of characters long
NAMES = 64  # names in a fingerprint
DIGITS = 8  # hexadecimal digits of each: names are 32-bit numbers

PARSED_BYTES = 1 << 18  # text parsed at once; its arrays fit a processor's cache


def _toss_table() -> np.ndarray:
    """Deterministic coin tossing for symbols of one byte: the new label by the symbol before and the symbol.

    A label says at which bit a symbol first differs from the one before it, and what that bit is. So
    labels of neighbours still differ where the symbols do, and each round shrinks the alphabet to
    about twice the logarithm of its size.
    """
    before, symbol = np.meshgrid(np.arange(256), np.arange(256), indexing="ij")
    differ = before ^ symbol
    place = np.bitwise_count((differ & -differ) - 1)
    return np.where(differ, 2 * place + (symbol >> np.minimum(place, 8) & 1), 16).astype(np.uint8).ravel()


TOSS = _toss_table()
# Random odd factors by place in a phrase, and a random number for each byte.
FACTORS = np.random.default_rng(3).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = np.random.default_rng(4).integers(0, 1 << 63, 256, dtype=np.uint64)


def _toss(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Small labels after three rounds of coin tossing; a text's first symbol counts as different."""
    label = symbols
    if label.dtype != np.uint8:
        before = np.concatenate([label[:1], label[:-1]])
        before[begins] = ~label[begins]
        differ = label ^ before
        lowest = differ & (~differ + np.uint64(1))
        label = 2 * np.bitwise_count(lowest - np.uint64(1)) + ((symbols & lowest) != 0)
    for _ in range(3 if label is symbols else 2):
        before = np.concatenate([label[:1], label[:-1]]).astype(np.uint16)
        before[begins] = ~label[begins]
        label = TOSS[before << np.uint16(8) | label]
    return label


def parse(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each text, and where each text begins in them.

    ``symbols``: bytes, or names of a lower level. A phrase begins with a text, at a local maximum
    of the labels, and where a run of equal symbols starts or ends.
    """
    if not len(symbols):
        return symbols.astype(np.uint64), starts
    begins = starts[:-1][starts[:-1] < starts[1:]]
    label = _toss(symbols, begins)
    first = np.zeros(len(symbols), bool)
    after = np.append(label[1:], np.uint8(0))
    after[starts[1:][starts[1:] > starts[:-1]] - 1] = 0  # a text ends there, whatever comes next
    first[1:] = (label[1:] > label[:-1]) & (label[1:] >= after[1:])
    same = np.zeros(len(symbols) + 1, bool)
    same[1:-1] = symbols[1:] == symbols[:-1]
    same[begins] = False
    first |= same[1:] != same[:-1]
    first[same[:-1] & same[1:]] = False
    first[begins] = True
    at = np.flatnonzero(first)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(np.append(at, len(symbols))))
    values = BYTES[symbols] if symbols.dtype == np.uint8 else symbols
    return tx.mixed(np.add.reduceat(values * FACTORS[place & 63], at)), np.searchsorted(at, starts)


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text: its smallest phrase names of the last two levels, in order."""
    raw, starts = tx.buffers(texts)
    names, kept, owners = raw, [], []
    for level in range(1, LEVELS + 1):
        names, starts = parse(names, starts)
        if level >= LEVELS - 1:
            kept.append(tx.mixed(names + np.uint64(level)))
            owners.append(np.repeat(np.arange(len(texts)), np.diff(starts)))
    values, owner = np.concatenate(kept) >> np.uint64(64 - 4 * DIGITS), np.concatenate(owners)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, starts = values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
    digits = values.astype(">u4").tobytes().hex()
    return [digits[DIGITS * a : DIGITS * min(b, a + NAMES)] for a, b in zip(starts.tolist(), starts[1:].tolist())]


def likeness(one: str, other: str) -> float:
    """Estimated share of phrases that two texts have in common, from their fingerprints (0 to 1)."""
    if one == other:
        return 1.0
    a, b = ({x[i : i + DIGITS] for i in range(0, len(x), DIGITS)} for x in (one, other))
    # A fingerprint of fewer names is complete; two of those are compared as a whole.
    smallest = sorted(a | b)[: NAMES if max(len(a), len(b)) >= NAMES else None]
    return sum(x in a and x in b for x in smallest) / max(1, len(smallest))


def fingerprinted_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text; equal texts have equal fingerprints.

    A null text counts as an empty one, whose fingerprint is empty. Repeated rows are kept, other
    columns are dropped; an empty table gives an empty result.
    """
    ensure_importable(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.slices(batches, limit=PARSED_BYTES):
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(fingerprints(texts), pa.string())})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def spliced_fingerprints(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Compare every text with the next one by ``doc_id``, and with a splice of the two.

    The splice has the last half of the text (rounded down) replaced by as many characters from
    the start of the next text, or all it has; the first text follows the last. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256`` of the splice, ``fingerprint`` and ``edited_fingerprint``, and how
    like the text's fingerprint is to the splice's (``near_edited``) and the next text's (``near_next``).

    Ranges of ids are handled in parallel. Each range also gets a copy of the first row of the
    range after it. ``doc_id`` must be unique; a null text counts as an empty one, and an empty
    table gives an empty result.
    """
    ensure_importable(spark)
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = documents.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(cuts or [])

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch["doc_id"].to_numpy())
            part, first = np.unique(np.searchsorted(cuts, ids), return_index=True)
            yield pa.record_batch({"part": part, "first": ids[first]})

    first_ids = documents.select("doc_id").mapInArrow(lowest, "part long, first long").groupBy("part").agg(F.min("first").alias("first"))
    first_ids = sorted(first_ids.collect())
    firsts = np.array([r.first for r in first_ids], np.int64)
    range_before = np.roll([r.part for r in first_ids], 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.slices(batches):
            ids = batch["doc_id"].to_numpy()
            again = np.flatnonzero(np.isin(ids, firsts))
            row = np.concatenate([np.arange(len(ids)), again])
            part = np.concatenate([np.searchsorted(cuts, ids), range_before[np.searchsorted(firsts, ids[again])]])
            copy = np.arange(len(row)) >= len(ids)
            yield pa.record_batch({"part": part, "copy": pa.array(copy), "doc_id": ids[row], "text": texts.take(pa.array(row)).cast(pa.string())})

    placed = documents.select("doc_id", "text").mapInArrow(place, "part long, copy boolean, doc_id long, text string")
    placed = placed.repartitionById(ranges, F.col("part").cast("int")).sortWithinPartitions("part", "copy", "doc_id")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return placed.mapInArrow(_splice, schema)


def _splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a range in order; the last one of each range is the copy that only serves as a next text."""
    last: list[tuple] = []
    for batch, texts in tx.slices(batches, limit=PARSED_BYTES):
        rows = last + list(zip(batch["part"].to_pylist(), batch["copy"].to_pylist(), batch["doc_id"].to_pylist(), texts.to_pylist()))
        last = rows[-1:]
        plain = fingerprints(tx.text_array(pa.array([r[3] for r in rows], pa.string())))
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
        edited = []
        for i in pairs:
            text, after = rows[i][3], rows[i + 1][3]
            half = len(text) // 2
            edited.append(text[: len(text) - half] + after[:half])
        changed = fingerprints(tx.text_array(pa.array(edited, pa.string())))
        yield pa.record_batch(
            {
                "doc_id": pa.array([rows[i][2] for i in pairs], pa.int64()),
                "n_chars": pa.array([len(rows[i][3]) for i in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                "fingerprint": pa.array([plain[i] for i in pairs], pa.string()),
                "edited_fingerprint": pa.array(changed, pa.string()),
                "near_edited": pa.array([likeness(plain[i], x) for i, x in zip(pairs, changed)], pa.float64()),
                "near_next": pa.array([likeness(plain[i], plain[i + 1]) for i in pairs], pa.float64()),
            }
        )
