"""Byte-pair encoding of whole texts with content-defined chunks.

A rolling hash over the last bytes decides at which few places a text is cut, so equal passages are
cut alike in every document, whatever stands before them. A chunk is a passage of some dozens of
words; those that a worker process has met before are not encoded again, and of the others only
the words that are new. Cuts lie before white space,
where the tokenizers' own pre-tokenization also starts anew; a long run without white space is cut
as well, and there neighbouring chunks are encoded again together until they agree with their
separate encodings.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimflow.llm import text as tx
from claimflow.session import ensure_importable

# Places before white space at which a text is cut: one in so many. It is about the number of words in a chunk.
CUT_ONE_IN = 32

# Characters of a run without white space from which it is cut, and about the length of its pieces.
LONG_RUN, RUN_PIECE = 4096, 1024

# Bytes that a worker process takes for the encoded passages it remembers, and for words, before it starts to
# forget; it holds twice as much at most. ENTRY is what the dictionary itself needs for each.
REMEMBERED, ENTRY = 12 << 20, 100

# Rows that Spark hands to a worker at once. Spark and the worker both hold a batch as a whole, though only a slice of
# it is encoded at a time.
BATCH_ROWS = 1000


def chunks(texts: pa.Array, one_in: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct chunks, the running chunks as indexes into them, and where each text begins there.

    Texts are cut at one in ``one_in`` places before white space; this is a power of two.
    """
    raw, bounds = tx.buffers(texts)
    space = tx.SPACE[raw]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    rolling = sum(raw[np.maximum(at - k, 0)].astype(np.uint64) << np.uint64(8 * k) for k in range(1, 5))
    long = np.diff(np.concatenate([[0], at, [len(raw)]])) >= LONG_RUN
    at = at[long[1:] | long[:-1] | (tx.mixed(rolling) >> np.uint64(32) & np.uint64(one_in - 1) == 0)]
    # A long run is a chunk of its own, whatever the hash says.
    begins = np.zeros(len(raw), dtype=bool)
    begins[at] = begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(begins)
    coded = tx.strings(raw, np.diff(np.append(starts, len(raw)))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.searchsorted(starts, bounds)


def running_ids(ids: list[bytes], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the running chunks one after the other, and where each text begins in them."""
    lengths = np.array([len(x) for x in ids], np.int64) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    own = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(own)])
    first = np.cumsum(lengths) - lengths
    return flat[np.repeat(first[codes] - ends[:-1], own) + np.arange(ends[-1])], ends[starts]


class Memory:
    """Ids of chunks, as bytes; those not met for long are forgotten first."""

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.room = REMEMBERED

    def get(self, chunk: str) -> bytes | None:
        ids = self.recent.get(chunk)
        if ids is None and (ids := self.older.get(chunk)) is not None:
            self.add(chunk, ids)
        return ids

    def add(self, chunk: str, ids: bytes) -> None:
        size = sys.getsizeof(chunk) + sys.getsizeof(ids) + ENTRY
        self.room -= size
        if self.room < 0:
            self.recent, self.older, self.room = {}, self.recent, REMEMBERED - size
        if self.room >= 0:
            self.recent[chunk] = ids


def run_pieces(run: str) -> list[str]:
    """A long run cut where a rolling hash over four characters says so."""
    codes = np.array([ord(c) for c in run], np.uint64)
    rolling = codes[3:] + codes[2:-1] * np.uint64(31) + codes[1:-2] * np.uint64(961) + codes[:-3] * np.uint64(29791)
    cuts = [0]
    for hit in (np.flatnonzero(tx.mixed(rolling) % np.uint64(RUN_PIECE) == 0) + 4).tolist():
        if hit - cuts[-1] >= 64 and len(run) - hit >= 64:
            cuts.append(hit)
    return [run[a:b] for a, b in zip(cuts, [*cuts[1:], len(run)])]


class Encoder:
    """Encodes chunks with a tokenizer, each distinct one once while it is remembered."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.passages, self.words = Memory(), Memory()

    def plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def long_run(self, run: str) -> list[int]:
        """Ids of a run without white space; joins of its pieces are repaired until all agree."""
        pieces = run_pieces(run)
        ids = self.plain(pieces)
        while len(pieces) > 1:
            together = self.plain([a + b for a, b in zip(pieces, pieces[1:])])
            agrees = [x == a + b for x, a, b in zip(together, ids, ids[1:])]
            if all(agrees):
                break
            merged = [pieces[0]]
            for piece, agreed in zip(pieces[1:], agrees):
                if agreed:
                    merged.append(piece)
                else:
                    merged[-1] += piece
            pieces, ids = merged, self.plain(merged)
        return [x for part in ids for x in part]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with the white space before it."""
        found = [self.words.get(x) for x in words]
        new = [place for place, ids in enumerate(found) if ids is None]
        short = iter(self.plain([words[i] for i in new if len(words[i]) < LONG_RUN]))
        for i in new:
            found[i] = np.array(next(short) if len(words[i]) < LONG_RUN else self.long_run(words[i]), np.uint32).tobytes()
            self.words.add(words[i], found[i])
        return found

    def encode(self, passages: pa.Array) -> list[bytes]:
        """Ids of distinct passages."""
        texts = passages.to_pylist()
        found = [self.passages.get(x) for x in texts]
        new = [place for place, ids in enumerate(found) if ids is None]
        words, codes, starts = chunks(passages.take(pa.array(new, pa.int64())), 1)
        ids, bounds = running_ids(self.encode_words(words.to_pylist()), codes, starts)
        raw, bounds = ids.tobytes(), (4 * bounds).tolist()
        for i, a, b in zip(new, bounds, bounds[1:]):
            found[i] = raw[a:b]
            self.passages.add(texts[i], found[i])
        return found


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``BATCH_ROWS`` rows at once to Python; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this worker process, which its tasks share one after the other."""
    return Encoder(definition)


def encoded_documents(spark: SparkSession, documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    ``documents``: ``doc_id`` and ``text``; ``tokenizer_file``: a definition of the ``tokenizers``
    library. Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, as
    that library gives them without added special tokens, truncation or padding; strings of
    special tokens in a text are encoded as those tokens. A null text counts as an empty one.
    Repeated rows are kept, other columns are dropped; an empty table gives an empty result.
    The result is computed when it is used, so the session's Arrow batches stay bounded (``bound_batches``).
    """
    ensure_importable(spark)
    bound_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        names = None
        if encoder.tokenizer.decoder is None:
            size = encoder.tokenizer.get_vocab_size()
            names = pa.array([encoder.tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())
        for batch, texts in tx.slices(batches, limit=tx.SLICE_BYTES // 8):
            distinct, codes, starts = chunks(texts, CUT_ONE_IN)
            running, bounds = running_ids(encoder.encode(distinct), codes, starts)
            if names is None:
                decoded = encoder.tokenizer.decode_batch([running[a:b].tolist() for a, b in zip(bounds, bounds[1:])], skip_special_tokens=False)
                decoded = pa.array(decoded, pa.string())
            else:  # without a decoder the library puts a blank between tokens
                decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names.take(pa.array(running))), " ")
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(4 * bounds), pa.py_buffer(running)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": raw.cast(pa.binary()), "decoded": decoded})
        pa.default_memory_pool().release_unused()

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
